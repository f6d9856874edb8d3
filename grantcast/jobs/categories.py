"""Jobs that fit and apply feature transformations for categorical codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantcast.conventions import (
    COARSE_POOLING_THRESHOLD,
    FINE_POOLING_THRESHOLD,
    FULL_SPLIT,
    PREDICTORS,
)
from grantcast.operators.components import component_names
from grantcast.operators.encoding import encode_unpooled_codes, build_encoding_table
from grantcast.operators.features import feature_column_exprs
from grantcast.operators.folds import assign_full_split
from grantcast.operators.indicators import to_sparse_indicators
from grantcast.operators.levels import count_codes
from grantcast.operators.neighbors import Points, join_nearest_neighbors
from grantcast.operators.pooling import apply_pools, fit_pools, list_pooled_levels
from grantcast.operators.smote import balance_classes, balanced_column_exprs
from grantcast.plans import catalog
from grantcast.plans.resamples import Resamples
from grantcast.sources.tables import read_labelled_requests, read_scoring_requests
from grantcast.storage import checkpoint, resolve_output_folder, publish_table


def pool_rare_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the levels that remain after pooling rare codes at the coarse and fine thresholds."""
    counts_df = checkpoint(
        count_codes(read_labelled_requests(spark, data_dir), PREDICTORS)
    )
    coarse_levels_df = list_pooled_levels(counts_df, COARSE_POOLING_THRESHOLD)
    return coarse_levels_df.union(list_pooled_levels(counts_df, FINE_POOLING_THRESHOLD))


def pool_rare_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the codes in the scoring requests to the pooled levels fitted on the training data."""
    pools = fit_pools(
        read_labelled_requests(spark, data_dir), PREDICTORS, COARSE_POOLING_THRESHOLD
    )
    return apply_pools(read_scoring_requests(spark, data_dir), pools)


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode each scoring request, listing its active indicators and missing predictors."""
    pools = fit_pools(
        read_labelled_requests(spark, data_dir), PREDICTORS, COARSE_POOLING_THRESHOLD
    )
    return to_sparse_indicators(read_scoring_requests(spark, data_dir), pools)


def mixed_encoding_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the target encoding (shrunken log-odds) of every pooled level."""
    pools = fit_pools(
        read_labelled_requests(spark, data_dir), PREDICTORS, FINE_POOLING_THRESHOLD
    )
    return publish_table(
        build_encoding_table(spark, pools),
        f"{resolve_output_folder(spark, output_dir)}/encodings",
    )


def mixed_encoding_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the scoring requests, replacing each code with its fitted log-odds."""
    recipe = catalog.ENCODED_RECIPE.fit(
        Resamples.whole(read_labelled_requests(spark, data_dir))
    )
    encoded_df = recipe.bake(assign_full_split(read_scoring_requests(spark, data_dir)))
    return encoded_df.selectExpr("id", *feature_column_exprs(PREDICTORS))


def mixed_encoding_unpooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the shrunken log-odds of every code without pooling, regardless of cardinality."""
    return encode_unpooled_codes(
        count_codes(read_labelled_requests(spark, data_dir), PREDICTORS)
    )


def out_of_fold_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold encodings for each training row to prevent target leakage."""
    resamples = Resamples.dealt(read_labelled_requests(spark, data_dir), folds=5)
    encoded_df = catalog.ENCODED_RECIPE.fit(resamples).bake(resamples.assessment())
    return encoded_df.selectExpr(
        "row_id", "split AS fold", "outcome", *feature_column_exprs(PREDICTORS)
    )


def recipe_fit_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit pooling, encoding, scaling and PCA, and write the fitted state as one table."""
    recipe = catalog.PCA_RECIPE.fit(
        Resamples.whole(read_labelled_requests(spark, data_dir))
    )
    return publish_table(
        recipe.describe(spark),
        f"{resolve_output_folder(spark, output_dir)}/recipe_state",
    )


def recipe_bake_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the principal component scores of the scoring requests."""
    recipe = catalog.PCA_RECIPE.fit(
        Resamples.whole(read_labelled_requests(spark, data_dir))
    )
    names = component_names(len(PREDICTORS))
    num_retained = len(recipe.components[FULL_SPLIT].loadings)
    scores_df = recipe.bake(
        assign_full_split(read_scoring_requests(spark, data_dir))
    ).selectExpr(
        "id",
        *feature_column_exprs(names[:num_retained]),
        *(f"double(NULL) AS {name}" for name in names[num_retained:]),
    )
    return publish_table(
        scores_df, f"{resolve_output_folder(spark, output_dir)}/component_features"
    )


def balanced_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the encoded training table, oversampled with SMOTE to balance the classes."""
    resamples = Resamples.whole(read_labelled_requests(spark, data_dir))
    encoded_df = catalog.COARSE_ENCODED_RECIPE.fit(resamples).bake_training(resamples)
    balanced_df = balance_classes(encoded_df, resamples.census.classes)
    output_df = balanced_df.selectExpr(*balanced_column_exprs(PREDICTORS))
    return publish_table(
        output_df, f"{resolve_output_folder(spark, output_dir)}/balanced_training"
    )


def knn_join_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest labelled neighbors of each scoring request."""
    resamples = Resamples.whole(read_labelled_requests(spark, data_dir))
    recipe = catalog.STANDARDIZED_RECIPE.fit(resamples)
    corpus_df = recipe.bake_training(resamples).selectExpr(
        "split", "row_id neighbor_id", "features"
    )
    queries_df = recipe.bake(assign_full_split(read_scoring_requests(spark, data_dir)))
    split_sizes = {FULL_SPLIT: resamples.census.size}
    neighbors_df = join_nearest_neighbors(
        Points(queries_df, ["id"]), Points(corpus_df, ["neighbor_id"], split_sizes), 10
    )
    return neighbors_df.select("id", "place", "neighbor_id", "distance")
