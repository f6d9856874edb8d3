"""Jobs on the numeric measures: scaling, PCA, k-NN joins, SMOTE and kernel density estimation.

All jobs are fitted on the *training rows*: those with a 0 or 1 outcome and nine finite measures.
Rows with a null outcome are *pending*.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from grantcast.conventions import FULL_SPLIT, MEASURES, EXPLAINED_VARIANCE_THRESHOLD
from grantcast.functions.numeric import all_finite, finite_or_null
from grantcast.functions.outcomes import is_labelled
from grantcast.functions.state import create_small_df
from grantcast.operators import smote
from grantcast.operators.classes import ClassCounts
from grantcast.operators.components import Components, fit_components
from grantcast.operators.densities import estimate_densities
from grantcast.operators.features import (
    Moments,
    assemble_features,
    compute_class_moments,
)
from grantcast.operators.folds import assign_full_split
from grantcast.operators.neighbors import (
    APPROXIMATE,
    EXACT,
    Points,
    join_nearest_neighbors,
    self_join_nearest_neighbors,
)
from grantcast.operators.scaling import Scaler
from grantcast.sources.tables import read_table


class Measures:
    """Training and pending subsets of the measures table, with training set statistics."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.rows = assign_full_split(read_table(spark, data_dir, "access_measures"))
        self.training = self.rows.filter(is_labelled()).filter(all_finite(*MEASURES))
        self.pending = self.rows.filter("outcome IS NULL").drop("outcome")
        self.complete_pending = self.pending.filter(all_finite(*MEASURES))

    @cached_property
    def by_class(self) -> dict[int, Moments]:
        return compute_class_moments(assemble_features(self.training, MEASURES)).get(
            FULL_SPLIT, {}
        )

    @property
    def counts(self) -> dict[int, ClassCounts]:
        return {FULL_SPLIT: ClassCounts.of(self.by_class)}

    @property
    def scaler(self) -> Scaler:
        if not self.by_class:
            return Scaler([0.0] * len(MEASURES), [0.0] * len(MEASURES))
        return Scaler.of(Moments.combine(self.by_class.values()))

    def z_scores(self) -> DataFrame:
        """Return all rows with standardised measures; non-finite values become null."""
        cleaned_df = self.rows.withColumns(
            {name: finite_or_null(name) for name in MEASURES}
        )
        return self.scaler.scale_columns(cleaned_df, MEASURES)

    def standardized(self, complete_df: DataFrame) -> DataFrame:
        """Standardise the measures of complete rows and assemble them into ``features``."""
        return assemble_features(
            self.scaler.scale_columns(complete_df, MEASURES), MEASURES
        )

    def components(self) -> Components:
        scaled_df = self.standardized(self.training)
        return fit_components(
            scaled_df, len(MEASURES), EXPLAINED_VARIANCE_THRESHOLD, [FULL_SPLIT]
        )[FULL_SPLIT]


def normalize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the measures of every row; non-finite values become null."""
    return Measures(spark, data_dir).z_scores().select("row_id", *MEASURES)


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the fewest principal components that explain 90% of the variance."""
    pca = Measures(spark, data_dir).components()
    components = zip(pca.loadings, pca.variances, pca.cumulative_shares)
    rows = [
        (component, measure, loading, variance, cumulative_share)
        for component, (loadings, variance, cumulative_share) in enumerate(
            components, 1
        )
        for measure, loading in zip(MEASURES, loadings)
    ]
    schema = "component int, measure string, loading double, variance double, cumulative_share double"
    return create_small_df(spark, rows, schema)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every row's principal component scores; null if any measure is non-finite."""
    measures = Measures(spark, data_dir)
    return measures.z_scores().selectExpr(
        "row_id", *measures.components().score_columns(MEASURES)
    )


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest training rows for each complete pending row."""
    return _find_ten_nearest_neighbors(Measures(spark, data_dir), EXACT)


def approx_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``knn_join`` with high recall while searching far fewer regions."""
    return _find_ten_nearest_neighbors(Measures(spark, data_dir), APPROXIMATE)


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minority class's five-nearest-neighbour graph, as used by SMOTE."""
    measures = Measures(spark, data_dir)
    minority_df = smote.filter_minority_rows(
        measures.standardized(measures.training), measures.counts
    )
    sizes = {
        split: min(class_counts) for split, class_counts in measures.counts.items()
    }
    pairs_df = self_join_nearest_neighbors(minority_df, sizes, smote.NEIGHBORS)
    return pairs_df.select("row_id", "place", "neighbor_id", "distance")


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised training rows plus synthetic rows that balance the classes."""
    measures = Measures(spark, data_dir)
    balanced_df = smote.balance_classes(
        measures.standardized(measures.training), measures.counts
    )
    return balanced_df.selectExpr(*smote.balanced_column_exprs(MEASURES))


def approx_smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SMOTE with approximate neighbours and return only the synthetic rows."""
    measures = Measures(spark, data_dir)
    training_df = measures.standardized(measures.training)
    synthetic_df = smote.generate_synthetic_rows(
        training_df, measures.counts, shrink=APPROXIMATE
    )
    return synthetic_df.selectExpr(*smote.balanced_column_exprs(MEASURES)).drop(
        "synthetic"
    )


def naive_bayes_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's density within each class on a grid of 512 points."""
    return _build_density_table(Measures(spark, data_dir), approximate=False).drop("n")


def approx_kernel_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-class densities in fewer passes, using approximate quartiles."""
    return _build_density_table(Measures(spark, data_dir), approximate=True)


def _find_ten_nearest_neighbors(measures: Measures, shrink: float) -> DataFrame:
    pending_df, training_df = map(
        measures.standardized, (measures.complete_pending, measures.training)
    )
    sizes = {
        split: sum(class_counts) for split, class_counts in measures.counts.items()
    }
    queries = Points(pending_df.withColumnRenamed("row_id", "query_id"), ["query_id"])
    corpus = Points(training_df.drop("outcome"), ["row_id"], sizes)
    pairs_df = join_nearest_neighbors(queries, corpus, 10, shrink)
    return pairs_df.selectExpr("query_id", "place", "row_id AS neighbor_id", "distance")


def _build_density_table(measures: Measures, approximate: bool) -> DataFrame:
    training_df = assemble_features(measures.training, MEASURES)
    rows = [
        (
            MEASURES[curves.feature],
            curves.outcome,
            curves.n,
            bandwidth,
            curves.grid(bandwidth),
            density,
        )
        for curves in estimate_densities(
            training_df, compute_class_moments(training_df), approximate=approximate
        )
        for bandwidth, density in zip(curves.bandwidths, curves.densities)
    ]
    schema = (
        "measure string, outcome int, n bigint, bandwidth double, "
        "grid array<double>, densities array<double>"
    )
    return (
        create_small_df(training_df.sparkSession, rows, schema)
        .selectExpr("*", "posexplode(grid) AS (i, x)")
        .selectExpr(
            "measure",
            "outcome",
            "i + 1 AS point",
            "n",
            "bandwidth",
            "x",
            "densities[i] AS density",
        )
    )
