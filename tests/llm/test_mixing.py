"""Compare source mixing against a sequential simulation of weighted fair queuing."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import explode, lit

from grantcast.conventions import DEFAULT_SEED
from grantcast.functions.numeric import random_bits
from grantcast.functions.state import create_small_df
from grantcast.llm import jobs
from grantcast.llm.mixing import plan_mix
from tests.llm.support import by_id, split_words, table

SCHEMA = "doc_id bigint, source string, text string"


def cycled_weights(sources):
    sorted_sources = sorted(set(sources), key=lambda source: (source is None, source))
    return {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}


def reference_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: scale * weight for source, weight in uncapped.items()
            } | capped
        capped |= newly_capped


def assert_near_targets(rows, result):
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, source, text in rows:
        assert result[doc_id]["size"] == len(split_words(text))
        assert result[doc_id]["taken"] in [
            copies * result[doc_id]["size"] for copies in range(4)
        ]
        source_sizes[source] += result[doc_id]["size"]
        sampled_sizes[source] += result[doc_id]["taken"]
    targets = reference_targets(source_sizes, cycled_weights(source_sizes))
    max_doc_size = max(row["size"] for row in result.values())
    for doc_id, source, _ in rows:
        assert result[doc_id]["source_size"] == source_sizes[source]
        assert result[doc_id]["target"] == pytest.approx(targets[source])
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_size
    assert abs(sampled_sizes.total() - source_sizes.total()) <= max_doc_size / 2


def test_source_mix_is_within_tolerance_of_targets(tables):
    rows = [
        (r["doc_id"], r["source"], r["text"])
        for r in tables.arrow("documents").to_pylist()
    ]
    assert_near_targets(rows, by_id(tables.run(jobs.source_mix)))


def test_order_matches_weighted_fair_queuing(spark, random, many_partitions):
    sources = ["A"] * 3 + ["b"] * 150 + ["\uffff", "😀", None] * 40
    rows = [
        (doc_id, source, "w " * random.integers(1, 9))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(900, "b", None), (901, "blank", " ")]
    docs = table(spark, rows, SCHEMA)
    mix = jobs.standard_mix(docs)
    assert_near_targets(rows, by_id(mix.summary()))

    sort_keys_df = docs.select("doc_id", explode(lit([1, 2, 3])).alias("epoch")).select(
        "epoch", random_bits(DEFAULT_SEED, "mix", "doc_id", "epoch"), "doc_id"
    )
    doc_metadata = {
        doc_id: (source, len(split_words(text))) for doc_id, source, text in rows
    }
    weights = cycled_weights([*sources, "blank"])
    cumulative_sizes = defaultdict(int)
    candidates = []
    for epoch, _, doc_id in sorted(sort_keys_df.collect()):
        source, size = doc_metadata[doc_id]
        cumulative_sizes[source] += size
        candidates += [
            (cumulative_sizes[source] / weights[source], doc_id, epoch, size)
        ] * (size > 0)
    remaining_budget = sum(size for _, size in doc_metadata.values())
    expected = []
    for _, doc_id, _, size in sorted(candidates):
        expected += [doc_id] * (size / 2 <= remaining_budget)
        remaining_budget -= size
    mixed_df = mix.arrange(docs)
    assert mixed_df.columns == docs.columns
    assert [row["doc_id"] for row in mixed_df.collect()] == expected


def test_unweighted_sources_duplicate_rows_and_budget_exceeding_available_data(spark):
    rows = [(1, "a", "x y")] * 2 + [
        (2, "b", "x"),
        (3, "c", "x " * 50_000),
        (None, "a", "x"),
    ]
    weight_rows = [("a", 0.3), ("b", None), ("z", 1.0)]
    weights_df = create_small_df(spark, weight_rows, "source string, weight double")
    result = by_id(plan_mix(table(spark, rows, SCHEMA), weights_df).summary())
    actual = {doc_id: (row["target"], row["taken"]) for doc_id, row in result.items()}
    assert actual == {1: (12, 12), 2: (0, 0), 3: (0, 0)}


def test_empty_input(spark):
    assert jobs.standard_mix(table(spark, [], SCHEMA)).summary().collect() == []
