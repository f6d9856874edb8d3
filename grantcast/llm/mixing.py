"""Mix sources to target weights by weighted fair queueing, with built-in functions alone.

Every source offers its documents in shuffled order, once per epoch. An offer's virtual finish time
is the size that its source has offered up to and including it, divided by the source's weight. The
mix is all offers in order of finish time, cut off at the budget. Every prefix of it is therefore
close to the weights, and a source that runs out leaves its share to the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from grantcast.conventions import DEFAULT_SEED
from grantcast.functions.numeric import random_bits
from grantcast.llm.expressions import text_or_empty, split_words
from grantcast.llm.groups import with_running_totals
from grantcast.operators.joins import join_details
from grantcast.storage import checkpoint

# A struct equals another even where its field is null, so the null source joins like any other.
_SOURCE_KEY = "struct(source) AS queue"


class Mix(NamedTuple):
    """A planned mix.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``schedule`` has a row for each use of a document: ``doc_id``, ``epoch`` from 1, ``size``, and
    ``position``, the size of all that precedes it in the mix.
    """

    documents: DataFrame
    schedule: DataFrame

    def summary(self) -> DataFrame:
        """``documents`` with the number of ``copies`` in the mix and the size ``taken`` by them."""
        uses = self.schedule.groupBy("doc_id").agg(count("*").alias("copies"))
        counted = self.documents.join(uses, "doc_id", "left").fillna(0, ["copies"])
        return counted.withColumn("taken", expr("copies * size"))

    def arrange(self, docs: DataFrame) -> DataFrame:
        """The rows of the mix in their order, with all their columns, once for each use."""
        rows = docs.select("doc_id", struct("*").alias("row"))
        return rows.join(self.schedule, "doc_id").orderBy("position").select("row.*")


def cycle_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: sources in code point order, null last, take the cycle in turn."""
    sources = docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    numbered = with_running_totals(sources, ["unnamed", "source"], place=lit(1))
    weights = lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", weights[(col("place") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = DEFAULT_SEED,
) -> Mix:
    """Plan a mix of ``budget_share`` times the words of all documents.

    ``docs`` has ``doc_id``, ``source`` and ``text``, and ``weights`` has ``source`` and ``weight``;
    other columns are ignored. Targets follow the weights but stop at ``max_epochs`` times a
    source's size, and the excess is shared out again. Documents are taken whole, however long: an
    offer is in the mix if its middle lies within the budget. Ties go to the smaller id.

    Null is a source like any other. A source without a positive weight is never taken, nor is a
    null or wordless text. Rows without an id take no part, and rows that share one are a single
    document of their joint size. Only ids and sizes are shuffled, and equal input gives an equal
    mix under any partitioning.
    """
    sized = checkpoint(
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", "source", F.size(split_words(text_or_empty())).alias("size"))
        .groupBy("doc_id")
        .agg(F.min("source").alias("source"), F.sum("size").alias("size"))
        .selectExpr("*", _SOURCE_KEY)
    )
    shares = weights.selectExpr(_SOURCE_KEY, "greatest(double(weight), 0) AS weight")
    sources = checkpoint(
        sized.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            shares.groupBy("queue").agg(F.max("weight").alias("weight")),
            "queue",
            "left",
        )
        .fillna(0.0, ["weight"])
        .withColumn("supply", col("source_size") * max_epochs)
    )
    size, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = budget_share * (size or 0)
    level = _solve_size_per_weight(sources, budget, weight or 0.0)
    target = least(col("weight") * level, col("supply").cast("double"))
    documents = join_details(sized, sources.withColumn("target", target), ["queue"])
    return Mix(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        _build_schedule(documents, budget, max_epochs, seed),
    )


def _solve_size_per_weight(sources: DataFrame, budget: float, weight: float) -> float:
    """The size per unit of weight at which the capped targets add up to the budget.

    Taking any set of sources as exhausted and sharing the rest can only underestimate it. The true
    set is a prefix in order of supply per weight, so the level is the largest over those prefixes.
    """
    weighted = sources.filter("weight > 0").withColumn("lasts", expr("supply / weight"))
    prefixes = with_running_totals(
        weighted, ["lasts", "queue"], supplies=col("supply"), weights=col("weight")
    )
    left = greatest(weight - expr("weights - weight"), "weight")
    return (
        prefixes.agg(F.max((budget - expr("supplies - supply")) / left)).first()[0]
        or 0.0
    )


def _build_schedule(
    documents: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    epochs = explode(sequence(lit(1), lit(max_epochs))).alias("epoch")
    offers = (
        documents.filter("size > 0 AND weight > 0")
        .select("queue", "weight", "doc_id", "size", epochs)
        .withColumn("draw", random_bits(seed, "mix", "doc_id", "epoch"))
    )
    queued = with_running_totals(
        offers, ["epoch", "draw", "doc_id"], within=["queue"], offered=col("size")
    )
    timed = queued.selectExpr("offered / weight AS finish", "doc_id", "epoch", "size")
    merged = with_running_totals(
        timed, ["finish", "doc_id", "epoch"], filled=col("size")
    )
    return merged.filter(expr("filled - size / 2") <= budget).selectExpr(
        "doc_id", "epoch", "size", "filled - size AS position"
    )
