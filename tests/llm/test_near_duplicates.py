"""Check near-duplicate classes against a brute-force pairwise comparison."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from grantcast.functions.state import create_small_df
from grantcast.llm import jobs
from grantcast.llm.components import connected_components
from grantcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from grantcast.llm.weighted_minhash import BandSampler, weighted_intersection
from tests.llm.support import (
    by_id,
    documents,
    generate_prose,
    sample_texts,
    split_words,
    table,
)


def reference_classes(texts):
    def count_shingles(text):
        words = split_words((text or "").lower())
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    doc_frequency = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )
    idf = {
        s: 0.5 + 0.5 * math.log(len(texts) / n, len(texts))
        for s, n in doc_frequency.items()
    }
    totals = {
        doc_id: sum(n * idf[s] for s, n in shingles.items())
        for doc_id, shingles in counts.items()
    }
    classes = {doc_id: doc_id for doc_id in texts}
    for (a, counts_a), (b, counts_b) in combinations(counts.items(), 2):
        intersection = sum(
            min(counts_a[s], counts_b[s]) * idf[s]
            for s in counts_a.keys() & counts_b.keys()
        )
        if intersection >= 0.8 * (totals[a] + totals[b] - intersection):
            low, high = sorted([classes[a], classes[b]])
            classes = {
                doc_id: low if label == high else label
                for doc_id, label in classes.items()
            }
    return classes


def collect_class_ids(result):
    return {doc_id: row["class_id"] for doc_id, row in by_id(result).items()}


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for i in rng.choice(len(words), n_edits, replace=False):
        words[i] = f"edit{rng.integers(1 << 30)}"
    return words


def test_near_duplicate_classes_match_brute_force(tables):
    expected = reference_classes(sample_texts(tables))
    assert collect_class_ids(tables.run(jobs.near_duplicate_classes)) == expected
    assert len(set(expected.values())) < len(expected)


def test_chains_large_groups_and_edge_cases_with_small_task_size(
    spark, random, many_partitions
):
    original, chain_words, shared_prefix, long_doc = (
        generate_prose(random, size) for size in (150, 900, 60, 30_000)
    )
    word_lists = [original] * 20 + [
        apply_random_edits(random, original, i % 7) for i in range(60)
    ]
    word_lists += [chain_words[start : start + 200] for start in range(0, 700, 12)]
    word_lists += [shared_prefix + generate_prose(random, 40) for _ in range(20)]
    word_lists += [
        long_doc,
        apply_random_edits(random, long_doc, 200),
        long_doc[:15_000],
        ["echo"] * 100,
        ["echo"] * 50,
    ]
    texts = [" ".join(word_lists[i]) for i in random.permutation(len(word_lists))]
    texts += [
        None,
        "",
        " \n",
        "two words",
        "Two\twords ",
        "two other",
        "ñ 😀 a b c",
        "Ñ 😀 a b c",
    ]
    expected = reference_classes(dict(enumerate(texts)))
    result = find_near_duplicates(documents(spark, texts), task_bytes=20_000)
    assert collect_class_ids(result) == expected
    assert max(Counter(expected.values()).values()) >= 59


def test_deduplication_keeps_one_row_per_class(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (3, "c"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    docs = table(spark, rows, "doc_id bigint, text string")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in deduplicated_df.collect()) == Counter(
        [1, 3, None, 4]
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [8, 3000])
def test_minhash_collision_rate_matches_weighted_jaccard(random, size):
    keys = np.sort(random.integers(0, 1 << 64, size, np.uint64))
    weights_a = random.uniform(0.5, 3, size).astype(np.float32)
    weights_b = weights_a * random.uniform(0.4, 1.8, size).astype(np.float32)
    similarity = (
        weighted_intersection(keys, weights_a, keys, weights_b)
        / np.maximum(weights_a, weights_b).sum()
    )
    sampler = BandSampler(200, 5, seed=1)
    collision_rate = np.mean(
        sampler.samples(keys, weights_a) == sampler.samples(keys, weights_b)
    )
    assert collision_rate == pytest.approx(similarity, abs=0.045)


def test_minhash_collision_rate_matches_weighted_jaccard_for_long_texts(random):
    shared_keys = random.integers(0, 1 << 64, 1_000_000, np.uint64)
    # Each set has one unique key that holds the total weight of its unshared shingles.
    weights = np.append(np.ones(len(shared_keys)), len(shared_keys) / 8).astype(
        np.float32
    )
    sampler = BandSampler(25, 5, seed=1)
    unique_keys = random.integers(0, 1 << 64, 4, np.uint64)
    samples = [
        sampler.samples(np.append(shared_keys, key), weights) for key in unique_keys
    ]
    collision_rate = np.mean([a == b for a, b in combinations(samples, 2)])
    assert collision_rate == pytest.approx(0.8, abs=0.06)


def test_connected_components_of_sorted_chain_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(12)] + [(99, leaf) for leaf in range(50, 80)]
    result = by_id(
        connected_components(create_small_df(spark, edges, "a bigint, b bigint")),
        "node",
    )
    assert sorted(Counter(row["component"] for row in result.values()).values()) == [
        13,
        31,
    ]


def get_size_estimate_units(df, capsys):
    """Return the units of Spark's size estimates for the checkpoints in a DataFrame's plan."""
    df.explain("cost")
    return set(
        re.findall(r"LogicalRDD.*sizeInBytes=[\d.]+ ?([^,)]+)", capsys.readouterr().out)
    )


def test_size_estimates_do_not_compound_across_iterations(spark, capsys):
    components_df = connected_components(
        spark.range(6).selectExpr("id AS a", "id + 1 AS b")
    )
    assert get_size_estimate_units(components_df, capsys) in ({"B"}, {"KiB"})


def test_class_labels_have_realistic_size_estimates(spark, random, capsys):
    original = generate_prose(random, 150)
    texts = [" ".join(apply_random_edits(random, original, 1)) for _ in range(3)]
    result = find_near_duplicates(documents(spark, texts))
    units = get_size_estimate_units(result, capsys)
    assert units and units <= {"B", "KiB"}
    assert collect_class_ids(result) == {0: 0, 1: 0, 2: 0}
