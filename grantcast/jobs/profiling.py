"""Jobs that profile the data before any model is fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grantcast.conventions import FINE_POOLING_THRESHOLD, FULL_SPLIT, PREDICTORS
from grantcast.operators import levels
from grantcast.operators.classes import compute_class_balance
from grantcast.operators.coverage import get_known_codes, measure_coverage
from grantcast.operators.indicators import to_indicator_columns, indicator_names
from grantcast.plans.catalog import INDICATOR_RECIPE
from grantcast.plans.resamples import Resamples
from grantcast.sources.tables import read_labelled_requests, read_scoring_requests
from grantcast.storage import resolve_output_folder, publish_table


def explore_class_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table as indicator features and return its row count per class."""
    training = Resamples.whole(read_labelled_requests(spark, data_dir))
    pools = INDICATOR_RECIPE.fit(training).pools[FULL_SPLIT]
    path = f"{resolve_output_folder(spark, output_dir)}/indicator_table"
    indicators_df = publish_table(to_indicator_columns(training.rows, pools), path)
    return compute_class_balance(indicators_df).withColumn(
        "indicators", lit(len(indicator_names(pools)))
    )


def factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each predictor's codes with their level index, frequency and grant count."""
    return levels.list_levels(read_labelled_requests(spark, data_dir), PREDICTORS)


def scoring_level_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scoring requests with null, frequent, rare or unseen codes, per predictor."""
    known_codes = get_known_codes(
        read_labelled_requests(spark, data_dir), PREDICTORS, FINE_POOLING_THRESHOLD
    )
    coverage_df = measure_coverage(
        read_scoring_requests(spark, data_dir), known_codes, PREDICTORS
    )
    return levels.fill_missing_predictors(coverage_df, PREDICTORS)


def approx_frequent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the codes that meet the pooling threshold, using a sketch instead of a full count."""
    training_df = read_labelled_requests(spark, data_dir)
    return levels.sketch_frequent_codes(training_df, PREDICTORS, FINE_POOLING_THRESHOLD)


def approx_level_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each predictor's cardinality in the training set, the scoring set and both."""
    return levels.sketch_cardinality(
        read_labelled_requests(spark, data_dir),
        read_scoring_requests(spark, data_dir),
        PREDICTORS,
    )
