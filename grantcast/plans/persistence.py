"""Save and load fitted workflows.

Fitted state is serialised as plain JSON, so loading never executes stored code. State that grows
with the training data (forest trees and k-NN training rows) is stored alongside it as Parquet.
"""

from __future__ import annotations

import json
from dataclasses import fields, is_dataclass
from itertools import count
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from grantcast.functions.state import create_small_df
from grantcast.models.base import TrainingSet
from grantcast.models.bayes import DensityRatios
from grantcast.models.forest import Forest, GrownForest
from grantcast.models.knn import NearestNeighbors, NeighborVote
from grantcast.models.linear import LinearFit, LinearGrid
from grantcast.models.logistic import IndicatorFit
from grantcast.models.svm import CalibratedMachine
from grantcast.operators.binning import Bins
from grantcast.operators.components import Components
from grantcast.operators.densities import Curves
from grantcast.operators.encoding import Encoding
from grantcast.operators.features import Moments
from grantcast.operators.pooling import Pool
from grantcast.operators.scaling import Scaler
from grantcast.plans.recipe import FittedRecipe
from grantcast.plans.tuning import TuningReport
from grantcast.plans.workflow import FittedWorkflow
from grantcast.storage import is_complete, write_table

_SAVED_TYPES = (
    FittedWorkflow,
    TuningReport,
    FittedRecipe,
    Pool,
    Encoding,
    Scaler,
    Components,
    LinearGrid,
    LinearFit,
    IndicatorFit,
    CalibratedMachine,
    DensityRatios,
    Curves,
    TrainingSet,
    Moments,
    GrownForest,
    Bins,
    Forest,
    NeighborVote,
    NearestNeighbors,
)
_TYPES_BY_NAME = {cls.__name__: cls for cls in _SAVED_TYPES}


def save_workflow(spark: SparkSession, workflow: FittedWorkflow, path: str) -> None:
    """Write the feature state and model to ``path``, overwriting any previously saved workflow."""
    table_ids = count(1)

    def encode(value: Any) -> Any:
        if isinstance(value, TrainingSet):
            value = TrainingSet(value.rows, value.moments)
        if is_dataclass(value):
            payload = {
                field.name: encode(getattr(value, field.name))
                for field in fields(value)
            }
            return {type(value).__name__: payload}
        if isinstance(value, dict):
            return {"mapping": [[key, encode(item)] for key, item in value.items()]}
        if isinstance(value, np.ndarray):
            return {"array": value.tolist()}
        if isinstance(value, DataFrame):
            table_name = f"table-{next(table_ids)}"
            write_table(value, f"{path}/{table_name}")
            return {"table": table_name}
        return [encode(item) for item in value] if isinstance(value, list) else value

    state_df = create_small_df(spark, [(json.dumps(encode(workflow)),)], "value string")
    write_table(state_df, f"{path}/state", "text")


def has_workflow(spark: SparkSession, path: str) -> bool:
    """Return whether a completely written workflow exists at ``path``."""
    return is_complete(spark, f"{path}/state")


def load_workflow(spark: SparkSession, path: str) -> FittedWorkflow:
    """Load a saved workflow. Its directory contains everything needed for scoring."""

    def decode(value: Any) -> Any:
        if not isinstance(value, dict):
            return (
                [decode(item) for item in value] if isinstance(value, list) else value
            )
        ((type_tag, payload),) = value.items()
        if type_tag == "mapping":
            return {key: decode(item) for key, item in payload}
        if type_tag == "array":
            return np.array(payload)
        if type_tag == "table":
            return spark.read.parquet(f"{path}/{payload}")
        return _TYPES_BY_NAME[type_tag](
            **{name: decode(item) for name, item in payload.items()}
        )

    (state_row,) = spark.read.text(f"{path}/state").collect()
    return decode(json.loads(state_row.value))
