"""Mixing sources by temperature.

The weight of a source is its share of all tokens raised to an exponent and
normalised: 1 keeps the shares, 0 makes all sources equal.  The exponent is
bisected until the weights reach a target entropy, or until no source is
repeated more often than allowed.

A token budget then gives each source a quota.  Its documents are dealt into
blocks; each round through the source takes all blocks in a new random order,
and the last round stops where the quota is reached.  Where it stops is one
row per source, so the documents themselves are never moved.

Defined results:

* tokens are counted as words; a null text has none, a null source is a source
  of its own, named by an empty string while mixing;
* without a budget, the smallest one is used that takes every document once;
* a source without any token is taken once;
* repeated rows count each; an empty table gives an empty result; the columns
  ``round`` and ``place`` are replaced where they exist.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import floor, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpair.plans.inputs import table
from adpair.session import stored

BLOCKS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def tempered(tokens: Mapping[str, int], exponent: float) -> dict[str, float]:
    """Normalised weights of the sources."""
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent for s, n in tokens.items() if n}
    scale = sum(raised.values())
    return {s: r / scale for s, r in raised.items()}


def entropy(weights: Mapping[str, float]) -> float:
    """In nats."""
    return -sum(w * log(w) for w in weights.values() if w)


def repetition(tokens: Mapping[str, int], weights: Mapping[str, float], budget: float | None = None) -> dict[str, float]:
    """How many times each source is read for ``budget`` tokens."""
    if budget is None:
        budget = max((tokens[s] / w for s, w in weights.items()), default=0)
    return {s: w * budget / tokens[s] for s, w in weights.items()}


def fit_exponent(tokens: Mapping[str, int], target_entropy: float | None = None, most_rounds: float = 2.0,
                 budget: float | None = None) -> float:
    """The smallest exponent between 0 and 1 whose weights have at most
    ``target_entropy``, if given, and else repeat no source more than
    ``most_rounds`` times; 1 if none does."""
    def flat_enough(exponent: float) -> bool:
        weights = tempered(tokens, exponent)
        if target_entropy is not None:
            return entropy(weights) <= target_entropy
        return max(repetition(tokens, weights, budget).values(), default=0) <= most_rounds

    low, high = 0.0, 1.0
    if not sum(tokens.values()) or flat_enough(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if flat_enough(middle) else (middle, high)
    return high


def _ordered(documents: DataFrame, seed: int) -> DataFrame:
    """Adds the block of each document, and its place in the last round."""
    block = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(BLOCKS))
    return (documents.withColumn("_source", F.coalesce(F.col("source"), F.lit("")))
            .withColumn("_block", F.xxhash64(block, "_source", F.lit(seed + 1)))
            .withColumn("_place", F.xxhash64("doc_id", F.lit(seed + 2))))


def last_rounds(sizes: DataFrame, rounds: Mapping[str, float]) -> DataFrame:
    """(source, whole, cut_block, cut_place) from documents given as
    (_source, _block, _place, tokens): the number of whole rounds, and the
    block and place where the last one stops (null: before any document)."""
    spark = sizes.sparkSession
    plan = spark.createDataFrame([(s, floor(r + 1e-9), max(0.0, r - floor(r + 1e-9))) for s, r in rounds.items()],
                                 "_source string, whole int, part double")
    blocks = sizes.groupBy("_source", "_block").agg(F.sum("tokens").alias("tokens"))
    up_to = Window.partitionBy("_source").orderBy("_block")
    total = F.sum("tokens").over(Window.partitionBy("_source"))
    laid = (blocks.join(plan, "_source").withColumn("quota", F.round(F.col("part") * total))
            .withColumn("before", F.sum("tokens").over(up_to) - F.col("tokens")))
    cut = (laid.where("before < quota").groupBy("_source")
           .agg(F.max_by(F.struct("_block", F.col("quota") - F.col("before")), "_block").alias("at"))
           .select("_source", F.col("at._block").alias("_block"), F.col("at.col2").alias("left")))
    within = Window.partitionBy("_source", "_block").orderBy("_place")
    stops = (sizes.join(cut, ["_source", "_block"]).withColumn("before", F.sum("tokens").over(within) - F.col("tokens"))
             .where("before < left").groupBy("_source").agg(F.max("_block").alias("cut_block"), F.max("_place").alias("cut_place")))
    return plan.join(stops, "_source", "left").select("_source", "whole", "cut_block", "cut_place")


def mix_sources(documents: DataFrame, target_entropy: float | None = None, most_rounds: float = 2.0,
                budget: float | None = None, seed: int = 1) -> DataFrame:
    """``documents`` (doc_id, text, source) taken as often as the weight of their
    source asks, with ``round`` (from 0) and ``place``: read by both, the rows
    are a random order of blocks in each round."""
    own = [c for c in documents.columns if c not in ("round", "place")]
    sizes = stored(_ordered(documents.select("doc_id", "source", word_count(F.col("text")).alias("tokens")), seed)
                   .select("_source", "_block", "_place", "tokens"), "sizes")
    tokens = {r["_source"]: r["n"] for r in sizes.groupBy("_source").agg(F.sum("tokens").alias("n")).collect()}
    weights = tempered(tokens, fit_exponent(tokens, target_entropy, most_rounds, budget)) if any(tokens.values()) else {}
    rounds = {s: 1.0 for s in tokens} | repetition(tokens, weights, budget)
    last = (F.col("_block") < F.col("cut_block")) | ((F.col("_block") == F.col("cut_block")) & (F.col("_place") <= F.col("cut_place")))
    times = F.col("whole") + F.coalesce(last.cast("int"), F.lit(0))
    rows = _ordered(documents.select(F.struct(*own).alias("row"), "doc_id", "source"), seed)
    taken = rows.join(stored(last_rounds(sizes, rounds), "rounds"), "_source").where(times > 0)
    return taken.withColumn("round", F.explode(F.sequence(F.lit(0), times - 1))).select(
        "row.*", "round", F.xxhash64("_block", "round").alias("place"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents to read in which round so that small sources weigh more,
    none more than twice its size."""
    documents = table(spark, tables, "documents")
    return mix_sources(documents.select("doc_id", "source", "text")).select("doc_id", "source", "round", "place")
