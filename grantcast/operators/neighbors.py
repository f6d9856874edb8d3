"""A k-nearest-neighbour join that avoids comparing all pairs.

The corpus is partitioned into cells. Each query first searches its own cell, which bounds its
k-th distance, and then probes only the other cells within that radius. The result is exact.
Rows are shuffled as packed batches, and duplicate queries within a task are searched once.

A corpus with too many cells for one cell map is first partitioned into regions in the same way.
Regions are searched sequentially, each with its own map, so map and cell sizes stay bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from grantcast.functions.arrow import (
    from_matrix,
    enable_allocator_reuse,
    map_features,
    group_indices_by_key,
    split_batch,
    to_matrix,
)
from grantcast.operators.cell_search import (
    TIE_SCALE,
    CellSearch,
    distinct_points,
    limit_duplicate_points,
    find_other_leaves_in_radius,
)
from grantcast.operators.cells import (
    CellMap,
    make_cell_id,
    count_by_split,
    get_layout_id,
    cogroup_by_cell,
)
from grantcast.operators.codebook import (
    REPEATED_VALUES_SCHEMA,
    Codebook,
    repeated_values,
)
from grantcast.operators.parcels import (
    PACKED_BATCH_SCHEMA,
    AddressedBatches,
    Batches,
    BatchSerializer,
    PackedBatches,
    rebatch_by_split,
)
from grantcast.operators.unbaked import FeatureRows, resolve_features
from grantcast.session import SMALL_BATCH_SETTING, held_setting
from grantcast.storage import (
    checkpoint,
    checkpoint_with_shuffle_cleanup,
    scratch_folder,
)

CELL_ROWS = 32_768
# Cells per region if all were full. Its map, sent to every task, has about twice as many.
REGION_CELLS = 100_000

# Fraction of a query's radius within which other regions are probed. At 0.5, every returned
# neighbour is at most twice as far as the true one, and nearly all are the true neighbours.
EXACT = 1.0
APPROXIMATE = 0.5

_QUERIES_PER_SHARD = (1024, 32_768)
# Queries are distributed across a cell's shards in packed batches of this size.
_QUERIES_PER_BATCH = 512
_PAIRS_PER_MERGE = 131_072
_QUERIES_PER_OUTPUT_BATCH = 4096
_SEARCH_COLUMNS = ("features", "cell", "_radius")
# Kinds of packed batch emitted by searching the queries' own cells: queries, pairs and probes.
_VISITORS, _PAIRS, _PROBES = range(3)

# Maps a split ID and a feature matrix to the scaled points used to compute distances.
Scale = Callable[[int, np.ndarray], np.ndarray]


class Points(NamedTuple):
    """Rows with ``split`` and finite ``features``, their unique key and optional split sizes."""

    rows: FeatureRows
    key: Sequence[str]
    sizes: Mapping[int, int] | None = None


def join_nearest_neighbors(
    queries: Points,
    corpus: Points,
    k: int,
    shrink: float = EXACT,
    cell_rows: int = CELL_ROWS,
    region_cells: int = REGION_CELLS,
) -> DataFrame:
    """Join each query to the ``k`` nearest corpus rows in its split, by Euclidean distance.

    Both sides may have extra columns, whose names must differ. The result has all columns except
    ``features``, plus ``distance`` and a 1-based rank, ``place``. Distances equal to nine decimals
    are tied, and ties go to the lower corpus key.
    """
    lists_df = find_neighbor_lists(queries, corpus, k, shrink, cell_rows, region_cells)
    return _explode_neighbor_lists(lists_df, _neighbor_columns(corpus))


def find_neighbor_lists(
    queries: Points,
    corpus: Points,
    k: int,
    shrink: float = EXACT,
    cell_rows: int = CELL_ROWS,
    region_cells: int = REGION_CELLS,
    scale: Scale | None = None,
) -> DataFrame:
    """Like ``join_nearest_neighbors``, but returns one row per query.

    If given, ``scale`` is first applied to the features of both sides. The corpus columns and
    ``distance`` are arrays, with the nearest neighbour first.
    """
    corpus = corpus._replace(
        sizes=corpus.sizes or count_by_split(resolve_features(corpus.rows))
    )
    unbounded_queries = queries.rows.transform(
        lambda rows: rows.withColumn("_radius", lit(math.inf))
    )
    queries = queries._replace(rows=unbounded_queries)
    search = partial(_search_cells, k=k, shrink=shrink, cell_rows=cell_rows)
    if sum(corpus.sizes.values()) <= region_cells * cell_rows:
        return search(queries, corpus, scale=scale)
    queries, corpus = (
        side._replace(rows=resolve_features(side.rows)) for side in (queries, corpus)
    )
    if scale:
        queries, corpus = (
            side._replace(rows=side.rows.withColumn("features", map_features(scale)))
            for side in (queries, corpus)
        )
    corpus = corpus._replace(
        rows=checkpoint(_limit_duplicates(corpus.rows, k, corpus.key))
    )
    neighbor_cols = _neighbor_columns(corpus)
    region_map = CellMap.fit(
        _with_sampling_hash(corpus), corpus.sizes, region_cells * cell_rows
    )
    index = _RegionIndex(
        region_map,
        lambda *sides: _explode_neighbor_lists(search(*sides), neighbor_cols),
    )
    pairs_df = _keep_k_nearest(
        index.candidates(queries, corpus, k, shrink), queries, corpus, k
    )
    return _aggregate_neighbor_lists(pairs_df, neighbor_cols)


def self_join_nearest_neighbors(
    rows: DataFrame,
    sizes: Mapping[int, int],
    k: int,
    shrink: float = EXACT,
    with_features: bool = False,
) -> DataFrame:
    """Join each row to the ``k`` nearest *other* rows in its split, as ``neighbor_id``.

    Another row with identical features is a neighbour at distance 0. ``with_features`` adds both
    rows' features as ``source_features`` and ``neighbor_features``.
    """
    lists_df = find_neighbor_lists_within(rows, sizes, k, shrink, with_features)
    return _explode_neighbor_lists(
        lists_df, lists_df.drop(*rows.columns, "source_features").columns
    )


def find_neighbor_lists_within(
    rows: DataFrame,
    sizes: Mapping[int, int],
    k: int,
    shrink: float = EXACT,
    with_features: bool = False,
) -> DataFrame:
    """Like ``self_join_nearest_neighbors``, with the output format of ``find_neighbor_lists``."""
    queries, corpus = rows, rows.selectExpr(
        "split", "row_id AS neighbor_id", "features"
    )
    if with_features:
        queries = queries.selectExpr("*", "features AS source_features")
        corpus = corpus.selectExpr("*", "features AS neighbor_features")
    corpus = Points(corpus, ["neighbor_id"], sizes)
    lists_df = find_neighbor_lists(
        Points(queries, ["row_id"], sizes), corpus, k + 1, shrink
    )
    without_self_matches = {
        name: expr(
            f"slice(filter({name}, (one, i) -> neighbor_id[i] != row_id), 1, {k})"
        )
        for name in _neighbor_columns(corpus)
    }
    return lists_df.withColumns(without_self_matches)


def _neighbor_columns(corpus: Points) -> list[str]:
    return [*_drop_fields(corpus.rows.schema, "split", "features").names, "distance"]


def _explode_neighbor_lists(
    lists_df: DataFrame, neighbor_cols: Sequence[str]
) -> DataFrame:
    query_cols = lists_df.drop(*neighbor_cols).columns
    pairs_df = lists_df.select(
        *query_cols,
        posexplode(arrays_zip(*neighbor_cols)).alias("_before", "_neighbor"),
    )
    return pairs_df.select(*query_cols, "_neighbor.*", expr("_before + 1 AS place"))


def _aggregate_neighbor_lists(
    pairs_df: DataFrame, neighbor_cols: Sequence[str]
) -> DataFrame:
    query_cols = pairs_df.drop("place", *neighbor_cols).columns
    neighbors = sort_array(collect_list(struct("place", *neighbor_cols))).alias(
        "_neighbors"
    )
    return (
        pairs_df.groupBy(*query_cols)
        .agg(neighbors)
        .select(*query_cols, *(f"_neighbors.{name}" for name in neighbor_cols))
    )


def _search_cells(
    queries: Points,
    corpus: Points,
    k: int,
    shrink: float,
    cell_rows: int,
    scale: Scale | None = None,
) -> DataFrame:
    """Find neighbour lists using a single cell map, limiting each query to its ``_radius``."""
    with held_setting(corpus.rows.sparkSession, *SMALL_BATCH_SETTING):
        pruned_corpus = _materialize_pruned_corpus(corpus, k, scale)
        cells = CellMap.fit(pruned_corpus, corpus.sizes, cell_rows)
        repeated_df = pruned_corpus.mapInArrow(repeated_values, REPEATED_VALUES_SCHEMA)
        codebook = None if cells.is_uncut else Codebook.of(repeated_df)
        route = partial(_route_to_cells, cells, codebook)
        packed_corpus = route(
            pruned_corpus, _drop_fields(pruned_corpus.schema, "split", "_draw")
        )
        packed_queries = route(
            queries.rows, queries.rows.schema, scale, _QUERIES_PER_BATCH
        ).stored()
        query_counts = dict(packed_queries.packed.groupBy("address").sum("n").collect())
        cell_search = _CellSearch(cells, k, shrink, list(corpus.key))
        shard_search = _ShardSearch(
            cell_search, packed_corpus.schema, packed_queries.schema, codebook
        )
        if cells.is_uncut:
            return _cogroup_with_shards(
                packed_corpus,
                packed_queries,
                query_counts,
                shard_search.stay_at_home,
                shard_search.list_schema,
            )

        tagged_schema = f"{PACKED_BATCH_SCHEMA}, kind bigint"
        own_cell_df = checkpoint_with_shuffle_cleanup(
            _cogroup_with_shards(
                packed_corpus,
                packed_queries,
                query_counts,
                shard_search.set_out,
                tagged_schema,
            )
        )
        outgoing_probes = PackedBatches(
            own_cell_df.filter(f"kind = {_PROBES}"), shard_search.probe_schema, codebook
        )
        probe_counts_df = outgoing_probes.mapInArrow(
            _count_probes, "cell bigint, n bigint"
        )
        query_counts = dict(probe_counts_df.groupBy("cell").sum("n").collect())
        routed_probe_schema = _drop_fields(shard_search.probe_schema, "_cells")
        probes = PackedBatches.of(
            outgoing_probes, _route_probes, routed_probe_schema, codebook
        )
        other_cells_df = checkpoint_with_shuffle_cleanup(
            _cogroup_with_shards(
                packed_corpus,
                probes,
                query_counts,
                shard_search.look_around,
                tagged_schema,
            )
        )

    def merge_shard_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return shard_search.come_home(batches)

    results_df = own_cell_df.filter(f"kind != {_PROBES}").union(other_cells_df)
    results_df = results_df.selectExpr("int(address) AS _home", "kind", "parcel")
    partitioned_df = results_df.repartitionById(
        max(2, own_cell_df.rdd.getNumPartitions()), "_home"
    )
    return partitioned_df.groupBy("_home").applyInArrow(
        merge_shard_results, shard_search.list_schema
    )


def _keep_k_nearest(
    pairs_df: DataFrame, queries: Points, corpus: Points, k: int
) -> DataFrame:
    window = Window.partitionBy(*queries.key, "split").orderBy(
        expr(f"rint(distance * {TIE_SCALE}D)"), *corpus.key
    )
    return pairs_df.withColumn("place", F.row_number().over(window)).filter(
        f"place <= {k}"
    )


def _with_sampling_hash(corpus: Points) -> FeatureRows:
    return corpus.rows.transform(
        lambda rows: rows.withColumn("_draw", xxhash64(*corpus.key))
    )


def _drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


def _scale_features(rows: pa.RecordBatch, scale: Scale | None) -> pa.RecordBatch:
    if scale is None:
        return rows
    points = scale(rows["split"][0].as_py(), to_matrix(rows["features"]))
    return rows.set_column(
        rows.schema.get_field_index("features"), "features", from_matrix(points)
    )


def _materialize_pruned_corpus(
    corpus: Points, k: int, scale: Scale | None
) -> PackedBatches:
    """Materialize the corpus, keeping the first ``k`` rows per feature vector in each batch."""
    sort_keys = [(name, "ascending") for name in corpus.key]

    def prune_duplicates(batches: Batches) -> AddressedBatches:
        for rows in rebatch_by_split(batches):
            rows = _scale_features(rows.sort_by(sort_keys), scale)
            yield rows["split"][0].as_py(), rows.take(
                limit_duplicate_points(to_matrix(rows["features"]), k)
            )

    hashed_rows = _with_sampling_hash(corpus)
    sorted_df = PackedBatches.of(
        hashed_rows, prune_duplicates, hashed_rows.schema
    ).packed.sortWithinPartitions("address")
    return PackedBatches(sorted_df, hashed_rows.schema).stored()


def _route_to_cells(
    cells: CellMap,
    codebook: Codebook | None,
    rows: FeatureRows | PackedBatches,
    schema: StructType,
    scale: Scale | None = None,
    parcel_rows: int = CELL_ROWS,
) -> PackedBatches:
    serializer = BatchSerializer(schema)

    def route_batches(batches: Batches) -> AddressedBatches:
        scaled_batches = (
            _scale_features(batch, scale) for batch in rebatch_by_split(batches)
        )
        for layout_id, batch, leaves in cells.route(scaled_batches):
            batch = serializer.conform(batch)
            for cell, indices in _chunk_by_address(
                make_cell_id(layout_id, leaves), parcel_rows
            ):
                yield cell, batch.take(indices)

    return PackedBatches.of(rows, route_batches, schema, codebook)


def _chunk_by_address(
    addresses: np.ndarray, parcel_rows: int
) -> Iterator[tuple[int, np.ndarray]]:
    for address, indices in group_indices_by_key(addresses):
        for start in range(0, len(indices), parcel_rows):
            yield address, indices[start : start + parcel_rows]


def _count_probes(batches: Batches) -> Batches:
    for probes in batches:
        cells, counts = np.unique(
            probes["_cells"].flatten().to_numpy(), return_counts=True
        )
        yield pa.record_batch({"cell": cells, "n": counts})


def _route_probes(batches: Batches) -> AddressedBatches:
    for probes in batches:
        cells = probes["_cells"]
        probes = probes.drop_columns("_cells")
        probe_idx = cells.value_parent_indices().to_numpy()
        for cell, indices in _chunk_by_address(
            cells.flatten().to_numpy(), _QUERIES_PER_BATCH
        ):
            yield cell, probes.take(probe_idx[indices])


class _RegionIndex(NamedTuple):
    """A coarse map of regions and the search function to run within each region."""

    map: CellMap
    search: Callable[[Points, Points], DataFrame]

    def candidates(
        self, queries: Points, corpus: Points, k: int, shrink: float
    ) -> DataFrame:
        """Find each query's neighbours in its own region and in others within its radius."""
        empty_inputs = (
            Points(side.rows.limit(0), side.key, {}) for side in (queries, corpus)
        )
        result_dfs = [self.search(*empty_inputs)]
        join_keys = [*queries.key, "split"]
        with scratch_folder(corpus.rows.sparkSession) as temp_dir:
            corpus_by_region = self._store(
                self.map.assign(corpus.rows), corpus.key, f"{temp_dir}/corpus"
            )

            def search_regions(queries_df: DataFrame, subdir: str) -> DataFrame:
                queries_by_region = self._store(
                    queries_df, queries.key, f"{temp_dir}/{subdir}"
                )
                for region, region_queries in queries_by_region.items():
                    result_dfs.append(
                        checkpoint(
                            self.search(region_queries, corpus_by_region[region])
                        )
                    )
                return reduce(DataFrame.unionByName, result_dfs)

            assigned_df = self.map.assign(queries.rows)
            radii_df = (
                search_regions(assigned_df, "home")
                .filter(f"place = {k}")
                .selectExpr(*join_keys, "distance _radius")
            )
            bounded_df = (
                assigned_df.drop("_radius")
                .join(radii_df, join_keys, "left")
                .fillna(math.inf, ["_radius"])
            )
            return search_regions(self._probes(bounded_df, shrink), "away")

    def _store(
        self, rows: DataFrame, key: Sequence[str], path: str
    ) -> dict[int, Points]:
        """Write rows partitioned by region, so each search reads only its own partition."""
        rows.write.partitionBy("cell").parquet(path)
        stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
        return {
            region: Points(
                stored_df.filter(f"cell = {region}").drop("cell"), key, {split: size}
            )
            for region, split, size in stored_df.groupBy("cell", "split")
            .count()
            .collect()
        }

    def _probes(self, queries: DataFrame, shrink: float) -> DataFrame:
        splits, trees = self.map.splits, self.map.trees

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for split, chunk in (
                pair for batch in batches for pair in split_batch(batch, "split")
            ):
                layout_id = splits.index(split)
                radii = chunk["_radius"].to_numpy() * shrink
                query_idx, leaves = find_other_leaves_in_radius(
                    trees[layout_id], to_matrix(chunk["features"]), radii
                )
                col_idx = chunk.schema.get_field_index("cell")
                yield chunk.take(query_idx).set_column(
                    col_idx, "cell", pa.array(make_cell_id(layout_id, leaves))
                )

        return queries.mapInArrow(generate_probes, queries.schema)


def _cogroup_with_shards(
    packed_corpus: PackedBatches,
    packed_queries: PackedBatches,
    query_counts: Mapping[int, int],
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    cores = packed_corpus.packed.sparkSession.sparkContext.defaultParallelism
    shard_size = np.clip(sum(query_counts.values()) / cores, *_QUERIES_PER_SHARD)
    shard_counts = {
        cell: math.ceil(count / shard_size)
        for cell, count in sorted(query_counts.items())
        if count
    }
    sides = (
        side.packed.withColumnRenamed("address", "cell")
        for side in (packed_corpus, packed_queries)
    )
    return cogroup_by_cell(*sides, shard_counts, search_fn, schema, shards_per_task=16)


def _limit_duplicates(
    corpus: DataFrame, k: int, corpus_key: Sequence[str]
) -> DataFrame:
    """Keep the ``k`` lowest-keyed rows per split and feature vector; no others can be neighbours.

    Spark also applies the limit before the shuffle, so heavy duplication does not create a hot key.
    The leading hash lets the sort skip array comparisons unless the arrays are likely to be equal.
    """
    partition_keys = "xxhash64(split, features), split, features"
    row_number = expr(
        f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY {', '.join(corpus_key)})"
    )
    return corpus.withColumn("_copy", row_number).filter(f"_copy <= {k}").drop("_copy")


class _ShardSearch:
    """Executor-side search over the packed batches of one shard of a cell.

    Each distinct query is identified by its origin shard ID, ``_home``, and a ``_query`` ID within
    that shard. Pairs found in other cells are routed back to the origin shard.
    """

    def __init__(
        self,
        search: _CellSearch,
        corpus_schema: StructType,
        query_schema: StructType,
        codebook: Codebook | None,
    ):
        id_fields = [StructField(name, IntegerType()) for name in ("_query", "_home")]
        neighbor_fields = [
            *_drop_fields(corpus_schema, "features"),
            StructField("distance", DoubleType()),
        ]
        probe_fields = [*id_fields, query_schema["features"], query_schema["_radius"]]
        list_fields = [
            StructField(field.name, ArrayType(field.dataType))
            for field in neighbor_fields
        ]
        self.list_schema = StructType(
            [*_drop_fields(query_schema, *_SEARCH_COLUMNS), *list_fields]
        ).toNullable()
        self.probe_schema = StructType(
            [*probe_fields, StructField("_cells", ArrayType(LongType()))]
        )
        self.search = search
        make_serializer = partial(BatchSerializer, codebook=codebook)
        self.residents = make_serializer(corpus_schema)
        self.visitors = make_serializer(query_schema)
        self.waiting = BatchSerializer(
            StructType([*_drop_fields(query_schema, *_SEARCH_COLUMNS), id_fields[0]])
        )
        self.leaving = make_serializer(self.probe_schema)
        self.arriving = make_serializer(StructType(probe_fields))
        self.pairs = BatchSerializer(StructType([id_fields[0], *neighbor_fields]))
        self.lists = BatchSerializer(self.list_schema)

    def stay_at_home(
        self, packed_corpus: pa.Table, packed_queries: pa.Table
    ) -> pa.Table:
        """Return the final neighbour lists when there are no other cells to probe."""
        query_rows, distinct_queries = self._distinct(packed_queries)
        pairs = self.pairs.conform(
            self.search.pairs(self.residents.table(packed_corpus), distinct_queries)
        )
        return pa.Table.from_batches(self._lists(query_rows, pairs), self.lists.layout)

    def set_out(self, packed_corpus: pa.Table, packed_queries: pa.Table) -> pa.Table:
        """Search the queries' own cell and pack one batch each of query rows, pairs and probes."""
        shard_id, (query_rows, distinct_queries) = packed_queries["_shard"][
            0
        ].as_py(), self._distinct(packed_queries)
        results = self.search.pairs_and_probes(
            self.residents.table(packed_corpus), distinct_queries
        )
        num_pairs = results["_cells"].null_count
        return _combine_with_kind(
            {
                _VISITORS: self.waiting.pack([(shard_id, query_rows)]),
                _PAIRS: self.pairs.pack(
                    [(shard_id, self.pairs.conform(results.slice(0, num_pairs)))]
                ),
                _PROBES: self.leaving.pack(
                    [(shard_id, self.leaving.conform(results.slice(num_pairs)))]
                ),
            }
        )

    def look_around(self, packed_corpus: pa.Table, packed_probes: pa.Table) -> pa.Table:
        """Run probes from other cells against this cell, keying the pairs by origin shard."""
        pairs = self.search.pairs(
            self.residents.table(packed_corpus), self.arriving.table(packed_probes)
        )
        by_shard, pairs = group_indices_by_key(
            pairs["_home"].to_numpy()
        ), self.pairs.conform(pairs)
        return _combine_with_kind(
            {
                _PAIRS: self.pairs.pack(
                    (shard_id, pairs.take(indices)) for shard_id, indices in by_shard
                )
            }
        )

    def come_home(self, batches: Batches) -> Batches:
        """Merge one origin shard's query rows and pairs from all cells into neighbour lists."""
        pair_batches, num_unranked = [], 0
        for batch in batches:
            for kind, chunk in split_batch(batch, "kind"):
                if kind == _VISITORS:
                    (query_rows,) = self.waiting.unpack(chunk)
                    continue
                for pairs in self.pairs.unpack(chunk):
                    num_unranked += len(pairs) if pair_batches else 0
                    pair_batches.append(pairs)
                    if num_unranked > max(_PAIRS_PER_MERGE, len(pair_batches[0])):
                        pair_batches = [self._nearest(pair_batches)]
                        num_unranked = 0
        if pair_batches:
            yield from self._lists(
                query_rows,
                self._nearest(pair_batches) if num_unranked else pair_batches[0],
            )

    def _distinct(self, packed_queries: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        """Deduplicate queries, returning all rows with their ``_query`` ID and one query per ID."""
        queries = self.visitors.table(packed_queries)
        radii = queries["_radius"].to_numpy()
        first_idx, query_ids = distinct_points(to_matrix(queries["features"]))
        max_radii = np.zeros(len(first_idx))
        np.maximum.at(max_radii, query_ids, radii)
        distinct_queries = {
            "_query": np.arange(len(first_idx), dtype=np.int32),
            "_home": pa.repeat(packed_queries["_shard"][0], len(first_idx)),
            "cell": pa.repeat(packed_queries["cell"][0], len(first_idx)),
            "features": queries["features"].take(first_idx),
            "_radius": max_radii,
        }
        query_rows = self.waiting.conform(
            queries.append_column("_query", pa.array(query_ids))
        )
        return query_rows, pa.table(distinct_queries)

    def _nearest(self, pair_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        pairs = pa.Table.from_batches(pair_batches).combine_chunks()
        rounded_distances = pa.array(np.rint(pairs["distance"].to_numpy() * TIE_SCALE))
        sort_keys = [
            (name, "ascending") for name in ("_query", "_tie", *self.search.corpus_key)
        ]
        order = pc.sort_indices(
            pairs.append_column("_tie", rounded_distances), sort_keys
        ).to_numpy()
        query_ids = pairs["_query"].to_numpy()[order]
        top_k_idx = order[
            np.arange(len(query_ids)) - query_ids.searchsorted(query_ids)
            < self.search.k
        ]
        return self.pairs.conform(pairs.take(top_k_idx))

    def _lists(self, query_rows: pa.RecordBatch, pairs: pa.RecordBatch) -> Batches:
        """Attach neighbour lists to query rows. Pairs must be sorted by query, then distance."""
        counts = np.bincount(pairs["_query"].to_numpy(), minlength=len(query_rows))
        offsets = np.append(0, counts.cumsum()).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column) for column in pairs.columns[1:]
        ]
        query_rows = query_rows.filter(counts[query_rows["_query"].to_numpy()] > 0)
        for start in range(0, len(query_rows), _QUERIES_PER_OUTPUT_BATCH):
            *query_cols, query_ids = query_rows.slice(
                start, _QUERIES_PER_OUTPUT_BATCH
            ).columns
            yield pa.record_batch(
                [*query_cols, *(array.take(query_ids) for array in list_arrays)],
                self.lists.layout,
            )


def _combine_with_kind(batches_by_kind: Mapping[int, Batches]) -> pa.Table:
    tagged_batches = [
        batch.append_column("kind", pa.repeat(kind, len(batch)))
        for kind, batches in batches_by_kind.items()
        for batch in batches
    ]
    return pa.Table.from_batches(tagged_batches) if tagged_batches else pa.table({})


class _CellSearch:
    """Executor-side search of one cell for the queries routed to it."""

    def __init__(self, cells: CellMap, k: int, shrink: float, corpus_key: list[str]):
        self.trees = cells.trees
        self.k = k
        self.shrink = shrink
        self.corpus_key = corpus_key

    def pairs(self, corpus: pa.Table, queries: pa.Table) -> pa.Table:
        """Return the nearest corpus rows within each query's radius."""
        return self._search(corpus, queries)[0]

    def pairs_and_probes(self, corpus: pa.Table, queries: pa.Table) -> pa.Table:
        """Return the pairs, followed by one row per query that has other ``_cells`` to probe."""
        pairs, radii = self._search(corpus, queries)
        layout_id = get_layout_id(queries["cell"][0].as_py())
        points = to_matrix(queries["features"])
        query_idx, leaves = find_other_leaves_in_radius(
            self.trees[layout_id], points, radii * self.shrink
        )
        probe_counts = np.bincount(query_idx)
        probe_idx = np.flatnonzero(probe_counts)
        offsets = np.append(0, probe_counts[probe_idx].cumsum()).astype(np.int32)
        cells = make_cell_id(layout_id, leaves[np.argsort(query_idx, kind="stable")])
        probes = (
            queries.drop_columns(["cell", "_radius"])
            .take(probe_idx)
            .append_column("_radius", pa.array(radii[probe_idx]))
            .append_column("_cells", pa.ListArray.from_arrays(offsets, cells))
        )
        return pa.concat_tables([pairs, probes], promote_options="default")

    def _search(
        self, corpus: pa.Table, queries: pa.Table
    ) -> tuple[pa.Table, np.ndarray]:
        enable_allocator_reuse()
        corpus = corpus.sort_by([(name, "ascending") for name in self.corpus_key])
        search = CellSearch(to_matrix(corpus["features"]), self.k, self.shrink)
        query_idx, corpus_idx, distances = search.nearest(
            to_matrix(queries["features"]), queries["_radius"].to_numpy()
        )
        pairs = {
            name: side[name].take(indices)
            for side, indices in ((queries, query_idx), (corpus, corpus_idx))
            for name in side.column_names
            if name not in _SEARCH_COLUMNS
        }
        match_counts = np.bincount(query_idx, minlength=len(queries))
        radii = queries["_radius"].to_numpy().copy()
        radii[match_counts == self.k] = distances[
            np.cumsum(match_counts)[match_counts == self.k] - 1
        ]
        return pa.table({**pairs, "distance": distances}), radii
