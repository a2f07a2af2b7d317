"""Jobs over the two topics up to the cleaned, tagged rows, plus feed-health
reports.  Per-record outputs keep one row per record identity (partition,
offset); copies are removed after the rows are narrowed, so the shuffle that
removes them moves a few columns, not whole payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpair.functions.json import is_object, parse_object
from adpair.operators.clean import clicks, registrations, set_aside, tagged_union
from adpair.operators.components import connected_components
from adpair.plans.inputs import (
    CLICK_TOPIC,
    FEEDS,
    GATEWAY_TOPIC,
    broker_millis,
    classified_clicks,
    classified_gateway,
    topic,
)
from adpair.session import scratch_path, stored
from adpair.sinks.quarantine import write_quarantine
from adpair.sources.topics import decode_records, distinct_records, records_from_offsets

ID = ["partition", "offset"]


def record_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Queue records of both topics as text rows, one per record."""
    parts = [decode_records(distinct_records(topic(spark, tables, t).select(*ID, "value")), feed)
             for feed, t in FEEDS]
    return parts[0].unionByName(parts[1])


def json_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Which records hold one well-formed JSON object (tombstones skipped)."""
    parts = []
    for feed, t in FEEDS:
        d = decode_records(topic(spark, tables, t).where(F.col("value").isNotNull()), feed)
        parts.append(d.select("feed", *ID, is_object(parse_object(F.col("text"), [])).alias("is_object"))
                     .dropDuplicates(["feed", *ID]))
    return parts[0].unionByName(parts[1])


def envelope_unwrap(spark: SparkSession, tables: str) -> DataFrame:
    """The user object of gateway responses: user id and device id."""
    g = classified_gateway(topic(spark, tables, GATEWAY_TOPIC))
    return g.where("unwrapped").select(*ID, "user_id", "device_id").dropDuplicates(ID)


def clean_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Eligible ad clicks keyed by device id."""
    return clicks(classified_clicks(topic(spark, tables, CLICK_TOPIC))).dropDuplicates(ID)


def clean_registrations(spark: SparkSession, tables: str) -> DataFrame:
    """Registrations from the sign-up endpoints."""
    return registrations(classified_gateway(topic(spark, tables, GATEWAY_TOPIC), matching_only=True)).dropDuplicates(ID)


def set_aside_records(click_records: DataFrame, gateway_records: DataFrame, with_text: bool = True) -> DataFrame:
    """Records set aside, with the first reason that applies (copies once)."""
    text = "text" if with_text else None
    c = set_aside(classified_clicks(click_records), "click", ID, text)
    g = set_aside(classified_gateway(gateway_records), "gateway", ID, text)
    return c.unionByName(g).dropDuplicates(["feed", *ID])


def reject_rows(spark: SparkSession, tables: str, with_text: bool = False) -> DataFrame:
    """Records of both topics that the flow can't use."""
    return set_aside_records(topic(spark, tables, CLICK_TOPIC), topic(spark, tables, GATEWAY_TOPIC), with_text)


def rejects(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine unusable topic records with their reason and raw text.

    Writes to ``quarantine`` (default: a new folder below the checkpoint
    root) and returns the quarantined rows as written."""
    path = quarantine or scratch_path(spark, "quarantine-topics")
    return write_quarantine(reject_rows(spark, tables, with_text=True), path).select("feed", *ID, "reason")


def reject_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Set-aside records per feed and reason."""
    return reject_rows(spark, tables).groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("records"))


def tagged_union_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Eligible clicks and registrations in one table, tagged by side."""
    c = clicks(classified_clicks(topic(spark, tables, CLICK_TOPIC)))
    g = registrations(classified_gateway(topic(spark, tables, GATEWAY_TOPIC), matching_only=True))
    return tagged_union(c, g).dropDuplicates(["side", *ID])


def topic_read_from_offsets(spark: SparkSession, tables: str, start: Mapping[int, int] | None = None) -> DataFrame:
    """Click records from a start offset per partition (default: earliest)."""
    return distinct_records(records_from_offsets(topic(spark, tables, CLICK_TOPIC), start)).select(
        *ID, "key", "value", "timestamp")


def partition_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Offset ranges, counts and broker-time ranges per topic partition."""
    parts = []
    for feed, t in FEEDS:
        r = distinct_records(topic(spark, tables, t).select(*ID, F.col("value").isNull().alias("is_null"), "timestamp"))
        parts.append(r.groupBy("partition").agg(
            F.count(F.lit(1)).alias("records"), F.count_if("is_null").alias("null_values"),
            F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
            .select(F.lit(feed).alias("feed"), "*"))
    return parts[0].unionByName(parts[1])


def retry_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Records repeating an earlier record's exact payload at a new offset.

    Records are grouped by a 256-bit digest of the value plus its length,
    so the shuffle moves fixed-size keys instead of payloads; the first
    record of a group is found with one aggregate, not by sorting groups."""
    parts = []
    for feed, t in FEEDS:
        r = distinct_records(topic(spark, tables, t).where(F.col("value").isNotNull()).select(
            *ID, "timestamp", F.sha2(F.col("value"), 256).alias("_h"), F.length("value").alias("_len")))
        first = r.groupBy("_h", "_len").agg(
            F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
            F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
        j = r.join(first, ["_h", "_len"]).where(
            (F.col("partition") != F.col("_first.partition")) | (F.col("offset") != F.col("_first.offset")))
        parts.append(j.select(F.lit(feed).alias("feed"), *ID,
                              F.col("_first.partition").alias("first_partition"),
                              F.col("_first.offset").alias("first_offset")))
    return parts[0].unionByName(parts[1])


def clean_pair(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()):
    c = clicks(classified_clicks(topic(spark, tables, CLICK_TOPIC), keep), extra=keep).dropDuplicates(ID)
    g = registrations(classified_gateway(topic(spark, tables, GATEWAY_TOPIC), keep, matching_only=True), extra=keep).dropDuplicates(ID)
    return c, g


def hot_devices(spark: SparkSession, tables: str, top: int = 20) -> DataFrame:
    """The devices with the most eligible events (clicks + registrations)."""
    c, g = clean_pair(spark, tables)
    counts = (c.select("device_id", F.lit(1).alias("c"), F.lit(0).alias("r"))
              .unionByName(g.select("device_id", F.lit(0).alias("c"), F.lit(1).alias("r")))
              .groupBy("device_id").agg(F.sum("c").cast("bigint").alias("clicks"),
                                        F.sum("r").cast("bigint").alias("registrations")))
    ranked = counts.orderBy((F.col("clicks") + F.col("registrations")).desc(), F.col("device_id")).limit(top)
    w = Window.orderBy((F.col("clicks") + F.col("registrations")).desc(), F.col("device_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "device_id", "clicks", "registrations")


def shared_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Devices that registered two or more distinct users."""
    _, g = clean_pair(spark, tables)
    return (g.groupBy("device_id").agg(F.countDistinct("user_id").alias("users"),
                                       F.count(F.lit(1)).alias("registrations"))
            .where(F.col("users") >= 2))


def device_case_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Device ids that match across feeds only when ASCII case is ignored."""
    c, g = clean_pair(spark, tables)
    lower = F.translate(F.col("device_id"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    both = (c.select(lower.alias("device_lower"), "device_id", F.lit(1).alias("c"), F.lit(0).alias("r"))
            .unionByName(g.select(lower.alias("device_lower"), "device_id", F.lit(0).alias("c"), F.lit(1).alias("r"))))
    per_id = both.groupBy("device_lower", "device_id").agg(F.sum("c").alias("c"), F.sum("r").alias("r"))
    return (per_id.groupBy("device_lower").agg(
        F.sum("c").cast("bigint").alias("clicks"), F.sum("r").cast("bigint").alias("registrations"),
        F.max(F.when((F.col("c") > 0) & (F.col("r") > 0), F.lit(1)).otherwise(F.lit(0))).alias("_exact"))
        .where((F.col("clicks") > 0) & (F.col("registrations") > 0) & (F.col("_exact") == 0))
        .drop("_exact"))


def distinct_devices_approx(spark: SparkSession, tables: str, rsd: float = 0.02) -> DataFrame:
    """Clicks and an estimate of distinct devices per creative (HyperLogLog++)."""
    c, _ = clean_pair(spark, tables)
    return c.groupBy("creative_id").agg(F.count(F.lit(1)).alias("clicks"),
                                        F.approx_count_distinct("device_id", rsd).alias("devices"))


LONGEST_MS = 2 ** 63 - 1
LATENESS_BUCKETS = (("negative", None, 0), ("0-1s", 0, 1_000), ("1s-1m", 1_000, 60_000),
                    ("1m-10m", 60_000, 600_000), ("10m-1h", 600_000, 3_600_000),
                    ("1h-12h", 3_600_000, 43_200_000), ("12h+", 43_200_000, None))


def feed_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """How late eligible events reach the topics, in fixed buckets."""
    c, g = clean_pair(spark, tables, keep=("timestamp",))
    # A difference beyond 64 bits comes from a time far in the past.
    late = lambda ts: F.coalesce(F.try_subtract(broker_millis(), F.col(ts)), F.lit(LONGEST_MS)).alias("late")
    rows = c.select(F.lit("click").alias("feed"), late("click_ts")).unionByName(g.select(F.lit("gateway").alias("feed"), late("reg_ts")))
    bucket = None
    for name, lo, hi in LATENESS_BUCKETS:
        cond = (F.col("late") < hi) if lo is None else (F.col("late") >= lo) if hi is None else \
            ((F.col("late") >= lo) & (F.col("late") < hi))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return rows.groupBy("feed", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("records"))


NO_DEVICE_ID = "00000000-0000-0000-0000-000000000000"


def account_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """User accounts linked through shared devices, directly or in a chain.

    The all-zero id that devices send with tracking disabled links nobody."""
    seen = stored(envelope_unwrap(spark, tables).where("user_id > 0").select("user_id", "device_id").distinct(), "users")
    on_device = seen.where((F.col("device_id") != "") & (F.col("device_id") != NO_DEVICE_ID))
    firsts = on_device.groupBy("device_id").agg(F.min("user_id").alias("first"))
    roots = connected_components(on_device.join(firsts, "device_id").select(F.col("user_id").alias("a"), F.col("first").alias("b")))
    users = seen.select("user_id").distinct().join(roots.withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("root", "user_id").alias("cluster_id"))
    sizes = users.groupBy("cluster_id").agg(F.count("*").alias("users"))
    devices = (firsts.join(users, F.col("first") == F.col("user_id")).groupBy("cluster_id").agg(F.count("*").alias("devices")))
    return users.join(sizes.join(devices, "cluster_id", "left"), "cluster_id").select(
        "user_id", "cluster_id", "users", F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"))
