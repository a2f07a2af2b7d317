"""Jobs over the attribution index: replay clean-up, merges and audiences."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpair.functions.json import within
from adpair.plans.attribution import DAY_MS, HOUR_MS, TTL_MS, attribution_documents
from adpair.plans.feeds import clean_registrations
from adpair.plans.inputs import INDEX_TABLE, table
from adpair.session import scratch_path, stored
from adpair.sinks.index import DEFAULT_INDEX, read_bulk_files, write_index

DOC = ["user_id", "creative_id", "country", "ts"]


def _kept_copies(docs: DataFrame) -> DataFrame:
    """One row per group of copies (equal content), with the first written
    document and the group size.  ``min`` over a struct ordered by
    (indexed_at, doc_id) is a partial aggregation, so even a group that
    holds a large share of the index is reduced map-side."""
    return docs.groupBy(*DOC).agg(
        F.min(F.struct("indexed_at", "doc_id")).alias("_first"), F.count(F.lit(1)).alias("copies"))


def index_compact(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The index with replayed copies removed, keeping the first written.

    Writes the compacted index as a Parquet table (default: a new folder
    below the checkpoint root) and returns it as written."""
    k = _kept_copies(table(spark, tables, INDEX_TABLE))
    compact = k.select(F.col("_first.doc_id").alias("doc_id"), *DOC, F.col("_first.indexed_at").alias("indexed_at"))
    path = out or scratch_path(spark, "index-compact")
    compact.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def index_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Documents the index holds more than once, with the copy that is kept."""
    k = _kept_copies(table(spark, tables, INDEX_TABLE)).where(F.col("copies") >= 2)
    return k.select(*DOC, "copies", F.col("_first.doc_id").alias("kept_doc_id"))


def merge_documents(existing: DataFrame, new: DataFrame) -> DataFrame:
    """The index after writing ``new``: a new document replaces the one with
    its id, other existing documents stay as they are.  Idempotent.

    The existing side is narrowed to the five document columns and joined
    by id (left anti join), so the merge is one shuffle by ``doc_id``."""
    new_docs = new.select("doc_id", *DOC).dropDuplicates(["doc_id"])
    kept = existing.select("doc_id", *DOC).join(new_docs.select("doc_id"), "doc_id", "left_anti")
    return kept.unionByName(new_docs)


def index_upsert(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge the 20-minute attributions into the existing index by id and
    write the merged index as a table."""
    merged = merge_documents(table(spark, tables, INDEX_TABLE), stored(attribution_documents(spark, tables), "documents"))
    path = out or scratch_path(spark, "index-merged")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _all_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents of the index and of the 20-minute attributions."""
    return (table(spark, tables, INDEX_TABLE).select(*DOC)
            .unionByName(attribution_documents(spark, tables).select(*DOC)))


def latest_attributions(docs: DataFrame, creatives: Iterable[str] | None = None) -> DataFrame:
    """Per user the document with the largest ts, ties by the smallest
    creative_id, then country.  ``min`` over a struct key is a partial
    aggregation, so a user with many documents costs no extra shuffle."""
    if creatives is not None:
        docs = docs.where(F.col("creative_id").isin(list(creatives)))
    best = docs.groupBy("user_id").agg(F.min(F.struct((-F.col("ts")).alias("neg_ts"), "creative_id", "country", "ts")).alias("_b"))
    return best.select("user_id", "_b.creative_id", "_b.country", "_b.ts")


def promo_audience(spark: SparkSession, tables: str, creatives: Iterable[str] | None = None) -> DataFrame:
    """Users who came from chosen creatives, with their latest attribution."""
    return latest_attributions(_all_documents(spark, tables), creatives)


def promo_schedule(spark: SparkSession, tables: str, creatives: Iterable[str] | None = None) -> DataFrame:
    """The audience with the hour of day (UTC) at which to post: the one when
    most attributed users of the country registered.  Written as a table."""
    docs = stored(_all_documents(spark, tables), "documents")
    hour = F.floor(F.pmod("ts", F.lit(DAY_MS)) / HOUR_MS).cast("int")
    users = docs.groupBy("country", hour.alias("hour")).agg(F.countDistinct("user_id").alias("users"))
    best = users.groupBy("country").agg(F.min(F.struct(-F.col("users"), "hour")).alias("at")).select(
        "country", F.col("at.hour").alias("send_hour"))
    audience = latest_attributions(docs, creatives).select("user_id", "creative_id", "country")
    return stored(audience.join(best, "country").select("user_id", "creative_id", "country", "send_hour"), "promo-schedule")


def index_sink_roundtrip(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Write the bulk requests of the 20-minute attributions as files and read
    back what the index would hold."""
    target = path or scratch_path(spark, "index-bulk")
    write_index(attribution_documents(spark, tables), DEFAULT_INDEX, path=target)
    return read_bulk_files(spark, target, "user_id bigint, creative_id string, country string, ts bigint")


def returning_user_attributions(spark: SparkSession, tables: str, window_ms: int = TTL_MS) -> DataFrame:
    """New attributions of users who had registered or been attributed before, more than
    20 minutes earlier: ads should be credited with new users only."""
    seen = clean_registrations(spark, tables).select("user_id", F.col("reg_ts").alias("ts")).unionByName(
        table(spark, tables, INDEX_TABLE).select("user_id", "ts"))
    first = seen.groupBy("user_id").agg(F.min("ts").alias("known_since"))
    return attribution_documents(spark, tables).join(first, "user_id").where(
        ~within(F.col("ts"), F.col("known_since"), window_ms)).select("doc_id", "user_id", "creative_id", "country", "ts", "known_since")
