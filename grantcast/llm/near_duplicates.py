"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Two texts are connected by an edge if they share an LSH band and their exact weighted Jaccard
similarity meets the threshold. Clusters are the connected components of that graph. Bucket sizes
are not capped and candidate pairs are never materialized; a pair is skipped only if its texts are
already connected or their weights rule out a match.

1. Deduplicate exact matches.
2. Compare each text with its pivot, the lowest-rarity text that it shares a band with. This alone
   connects most of a cluster, regardless of its size.
3. In buckets that still contain multiple clusters, compare the texts outside the largest cluster
   with all others, in tiles of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, lit, struct, when

from grantcast.functions.memory import release_memory_after_task
from grantcast.llm.batches import from_lists
from grantcast.llm.components import connected_components, map_nodes_to_components
from grantcast.llm.groups import broadcast_if_small, with_group_totals
from grantcast.llm.text_profiles import SimilarityConfig, profile_texts
from grantcast.llm.weighted_minhash import weighted_intersection
from grantcast.storage import (
    checkpoint,
    checkpoint_with_shuffle_cleanup,
    checkpoint_with_size_stats,
)

TASK_BYTES = 8 << 20


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` (its cluster's smallest id) for rows with a non-null id.

    Full texts are compared, ignoring case and whitespace. A text shorter than one shingle matches
    only its exact duplicates, and null, empty and blank texts form one cluster. The similarity
    threshold is inclusive. Repeated rows count as duplicates, and rows that share an id are assumed
    to have the same text. Other columns are ignored. Each task holds about ``task_bytes`` of texts
    or shingle sets at a time; this setting does not affect the result.
    """
    profiles = checkpoint_with_shuffle_cleanup(profile_texts(docs, config, task_bytes))
    representatives = profiles.filter("fingerprint IS NOT NULL")
    text_ids = with_group_totals(
        representatives.select("first_id", "fingerprint"),
        "fingerprint",
        "first_id",
        text_id=(F.min, "first_id"),
    )
    text_ids = checkpoint(
        text_ids.groupBy("first_id").agg(F.min("text_id").alias("text_id"))
    )
    banded_profiles = representatives.filter("size(bands) > 0").withColumnRenamed(
        "first_id", "text_id"
    )
    distinct_profiles = banded_profiles.join(
        text_ids.filter("first_id = text_id"), "text_id", "left_semi"
    )
    labels = _label_texts(
        _bucket_members(distinct_profiles), banded_profiles, config, task_bytes
    )
    clusters = with_group_totals(
        labels, "label", "text_id", component=(F.min, "text_id")
    )
    cluster_ids = map_nodes_to_components(
        text_ids, ["text_id"], clusters.withColumnRenamed("text_id", "node")
    )
    return (
        profiles.select("doc_id", "first_id")
        .join(cluster_ids, "first_id")
        .selectExpr("doc_id", "text_id AS class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster.

    All columns are preserved. Rows with a null id are not clustered and are always kept.
    """
    duplicates = checkpoint(
        find_near_duplicates(docs, config)
        .groupBy("doc_id")
        .agg(count("*").alias("rows"), F.min("class_id").alias("class_id"))
        .filter("doc_id != class_id OR rows > 1")
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_canonical_ids = duplicates.filter("doc_id = class_id").select("doc_id")
    if not repeated_canonical_ids.isEmpty():
        deduplicated = deduplicated.union(
            docs.join(repeated_canonical_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduplicated.to(docs.schema)


def _label_texts(
    members: DataFrame, profiles: DataFrame, config: SimilarityConfig, task_bytes: int
) -> DataFrame:
    """Return each member's ``text_id`` and a ``label`` identifying its connected component."""
    pivots = checkpoint(
        members.groupBy("text_id").agg(
            F.min("pivot")["text_id"].alias("pivot"), F.max("bytes").alias("bytes")
        )
    )
    shingle_sets = profiles.join(pivots, "text_id", "left_semi").drop(
        "doc_id", "fingerprint", "rarity"
    )
    shingle_sets = checkpoint_with_shuffle_cleanup(shingle_sets)
    hub_expr = "explode(array_distinct(array(pivot, text_id))) AS hub"
    pivot_groups = pivots.selectExpr("text_id", "text_id AS label", "bytes", hub_expr)
    tiles = _assign_tiles(
        _plan_tile_grids(
            pivot_groups.withColumn("probe", expr("hub = text_id")), task_bytes
        )
    )
    parents = _find_verified_edges(tiles, shingle_sets, config).selectExpr(
        "a AS text_id", "b AS parent"
    )
    labels = pivots.join(parents, "text_id", "left")
    labels = labels.selectExpr("text_id", "coalesce(parent, text_id) AS label")

    prev_grid_rows = math.inf
    while True:
        labels = checkpoint_with_size_stats(labels)
        grids = _plan_tile_grids(_find_unresolved_texts(members, labels), task_bytes)
        grid_rows = grids.agg(F.max("rows")).first()[0]
        if grid_rows is None:
            return labels
        # One row of tiles often merges enough clusters that most remaining rows can be skipped.
        is_final_pass = grid_rows == 1 or 2 * grid_rows > prev_grid_rows
        tiles = _assign_tiles(grids, every_row=is_final_pass)
        labels = map_nodes_to_components(
            labels,
            ["label"],
            connected_components(_find_verified_edges(tiles, shingle_sets, config)),
        )
        if is_final_pass:
            return checkpoint_with_size_stats(labels)
        prev_grid_rows = grid_rows


def _bucket_members(profiles: DataFrame) -> DataFrame:
    """Assign texts to LSH buckets, pruning singleton buckets and texts ruled out by weight."""
    size_expr = "12 * size(keys) + 8 * size(bands) AS bytes"
    columns = (
        "text_id",
        "total",
        "reach",
        "rarity",
        size_expr,
        "explode(bands) AS bucket",
    )
    members = with_group_totals(
        profiles.selectExpr(*columns),
        "bucket",
        "text_id",
        texts=(F.sum, lit(1)),
        lightest=(F.min, "total"),
        pivot=(F.min, struct("rarity", "text_id")),
    )
    candidates = members.filter("texts > 1 AND reach >= lightest")
    return checkpoint(candidates.select("bucket", "text_id", "bytes", "pivot"))


def _find_unresolved_texts(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the texts in multi-cluster buckets, keyed by each bucket's largest cluster (``hub``)."""
    labels_with_sizes = with_group_totals(
        labels, "label", "text_id", class_size=(F.sum, lit(1))
    )
    buckets = with_group_totals(
        members.drop("pivot").join(labels_with_sizes, "text_id"),
        "bucket",
        "text_id",
        lowest=(F.min, "label"),
        highest=(F.max, "label"),
        largest=(F.max, struct("class_size", "label")),
    )
    return (
        buckets.filter("lowest != highest")
        .selectExpr("largest.label AS hub", "text_id", "label", "bytes")
        .distinct()
        .withColumn("probe", expr("label != hub"))
    )


def _plan_tile_grids(candidates: DataFrame, task_bytes: int) -> DataFrame:
    """Size each hub's tile grid: probes are split across ``rows``, all texts across ``columns``."""
    task_fraction = col("bytes") / task_bytes
    grids = with_group_totals(
        checkpoint(candidates),
        "hub",
        "text_id",
        texts=(F.sum, lit(1)),
        rows=(F.sum, when(col("probe"), task_fraction)),
        columns=(F.sum, task_fraction),
    )
    grid_dimensions = {"rows": ceil("rows"), "columns": ceil("columns")}
    return checkpoint(
        grids.filter("texts > 1 AND rows > 0").withColumns(grid_dimensions)
    )


def _assign_tiles(grids: DataFrame, every_row: bool = True) -> DataFrame:
    """Replicate each text to all tiles in its grid column, and each probe to all in its row too."""
    n_rows_expr = "rows" if every_row else "1"
    tile_ids_expr = f"""
        array_union(
            transform(sequence(0L, {n_rows_expr} - 1), other -> other * columns + column),
            if(probe AND row < {n_rows_expr}, sequence(row * columns, (row + 1) * columns - 1), array()))
    """
    with_coordinates = grids.selectExpr(
        "*",
        "pmod(xxhash64(1, text_id), rows) AS row",
        "pmod(xxhash64(2, text_id), columns) AS column",
    )
    return with_coordinates.withColumn("tile", explode(expr(tile_ids_expr))).selectExpr(
        "hub", "tile", "text_id", "label", "probe AND tile DIV columns = row AS probe"
    )


def _find_verified_edges(
    tiles: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges from label ``a`` to probe label ``b``, at most one per text and tile."""
    min_overlap = config.least_overlap

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        release_memory_after_task()
        labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
        total_weight = tile["total"].to_numpy()
        max_match_weight = tile["reach"].to_numpy()
        keys = [signed_keys.view(np.uint64) for signed_keys in from_lists(tile["keys"])]
        weights = from_lists(tile["weights"])
        bands = np.array(from_lists(tile["bands"]))
        roots = np.arange(len(labels))
        pending = np.ones(len(tile), bool)
        for probe in np.flatnonzero(tile["probe"].to_numpy()):
            pending[probe], probe_root = False, roots[label_indices[probe]]
            within_bounds = (total_weight <= max_match_weight[probe]) & (
                max_match_weight >= total_weight[probe]
            )
            candidates = np.flatnonzero(
                pending & within_bounds & (roots[label_indices] != probe_root)
            )
            for candidate in candidates[
                (bands[candidates] == bands[probe]).any(axis=1)
            ]:
                if roots[label_indices[candidate]] != probe_root:
                    intersection = weighted_intersection(
                        keys[probe], weights[probe], keys[candidate], weights[candidate]
                    )
                    if intersection >= min_overlap * (
                        total_weight[probe] + total_weight[candidate]
                    ):
                        roots[roots == roots[label_indices[candidate]]] = probe_root
        relabelled = labels != labels[roots]
        return pa.table({"a": labels[relabelled], "b": labels[roots][relabelled]})

    tiles_with_shingles = tiles.join(shingle_sets, "text_id")
    return tiles_with_shingles.groupBy("hub", "tile").applyInArrow(
        find_tile_edges, "a bigint, b bigint"
    )
