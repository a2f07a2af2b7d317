"""Attribution jobs over the two topics: the pair-once join under each expiry
rule, the documents it produces, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpair.functions.json import time_slot, within
from adpair.operators.clean import SEND_CODE, THIRD_PARTY_LOGIN, VALIDATE_CODE
from adpair.operators.documents import documents, encode, index_action
from adpair.operators.pairing import (
    CHUNK_MS,
    able_to_pair,
    pair_once_timer,
    pairs_from_walk,
    is_unmatched,
    side_columns,
    unmatched,
    walk,
)
from adpair.plans.feeds import clean_pair, reject_rows
from adpair.plans.inputs import CLICK_TOPIC, GATEWAY_TOPIC, broker_millis, classified_clicks, classified_gateway, tagged, topic
from adpair.session import scratch_path, stored
from adpair.sinks.index import DEFAULT_INDEX, write_index
from adpair.sinks.quarantine import write_quarantine

TTL_MS = 1_200_000  # 20 minutes: how long a click or registration waits for its partner
HOUR_MS, DAY_MS = 3_600_000, 86_400_000
PAIR_ORDER = ("ts",)
PAIR_TIES = ("partition", "offset")


def walked(spark: SparkSession, tables: str, ttl_ms: int | None = TTL_MS, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """The pair-once walk over both topics, one row per distinct eligible record.

    The walk reads its rows twice.  They are a small part of the records, so they are
    written out once rather than decoded again."""
    return walk(stored(tagged(spark, tables), "tagged"), ttl_ms=ttl_ms, order=PAIR_ORDER, ties=PAIR_TIES, chunk_ms=chunk_ms)


def pair_once_ttl(spark: SparkSession, tables: str, ttl_ms: int | None = TTL_MS) -> DataFrame:
    """Pairs under the 20-minute rule, the default attribution rule."""
    rows = able_to_pair(stored(tagged(spark, tables), "tagged"))
    return side_columns(pairs_from_walk(walk(rows, ttl_ms=ttl_ms, order=PAIR_ORDER, ties=PAIR_TIES)))


def pair_once(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs with no time limit: the expiry the deployed job effectively has."""
    return pair_once_ttl(spark, tables, None)


def chunk_report(spark: SparkSession, tables: str, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """How the 20-minute rule's join divided the rows of each device into time
    chunks and tasks, to choose the chunk length for busy devices."""
    rows = walked(spark, tables, chunk_ms=chunk_ms).select("device_id", "chunk", F.spark_partition_id().alias("task"))
    parts = rows.groupBy("device_id", "task").agg(F.count("*").alias("n"), F.countDistinct("chunk").alias("chunks"))
    return parts.groupBy("device_id").agg(
        F.sum("n").alias("row_count"), F.sum("chunks").alias("chunks"), F.count("*").alias("tasks"),
        F.max("n").alias("max_task_rows"), F.lit(chunk_ms).cast("bigint").alias("chunk_ms"))


def pair_once_timer_pairs(spark: SparkSession, tables: str, ttl_ms: int = TTL_MS) -> DataFrame:
    """Pairs when every stored row sets a 20-minute timer that is never withdrawn."""
    rows = stored(tagged(spark, tables), "tagged")
    return side_columns(pair_once_timer(rows, order=PAIR_ORDER, ties=PAIR_TIES, ttl_ms=ttl_ms))


def expiry_mode_counts(spark: SparkSession, tables: str, ttl_ms: int = TTL_MS) -> DataFrame:
    """How many attributions each expiry rule yields on the same topics."""
    rows = stored(tagged(spark, tables), "tagged")
    rule = {"order": PAIR_ORDER, "ties": PAIR_TIES}
    modes = {"none": pairs_from_walk(walk(rows, **rule)), "gap": pairs_from_walk(walk(rows, ttl_ms=ttl_ms, **rule)),
             "timer": pair_once_timer(rows, ttl_ms=ttl_ms, **rule)}
    counts = [pairs.agg(F.lit(mode).alias("mode"), F.count("*").alias("pairs")) for mode, pairs in modes.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def pending_state(spark: SparkSession, tables: str, ttl_ms: int = TTL_MS) -> DataFrame:
    """Per device, the row still waiting at the end of input (age ignored)."""
    w = walked(spark, tables, ttl_ms)
    reg = F.col("side") == F.lit("registration")
    return w.where(F.col("last") & F.col("waiting")).select(
        "device_id", "side", F.col("row.partition").alias("partition"), F.col("row.offset").alias("offset"),
        F.col("row.ts").alias("ts"), F.when(reg, F.col("row.user_id")).alias("user_id"),
        F.when(~reg, F.col("row.creative_id")).alias("creative_id"),
        F.when(~reg, F.col("row.country")).alias("country"))


def unmatched_records(spark: SparkSession, tables: str, ttl_ms: int = TTL_MS) -> DataFrame:
    """Eligible rows that never got a partner under the 20-minute rule, with why."""
    u = unmatched(walked(spark, tables, ttl_ms), ttl_ms=ttl_ms)
    return u.select("side", F.col("row.partition").alias("partition"), F.col("row.offset").alias("offset"),
                    "device_id", F.col("row.ts").alias("ts"), "reason")


def organic_registrations(spark: SparkSession, tables: str, ttl_ms: int = TTL_MS) -> DataFrame:
    """Registrations with no attributed click: organic sign-ups."""
    u = unmatched(walked(spark, tables, ttl_ms), ttl_ms=ttl_ms).where(F.col("side") == "registration")
    return u.select(F.col("row.partition").alias("partition"), F.col("row.offset").alias("offset"),
                    F.col("row.user_id").alias("user_id"), "device_id", F.col("row.ts").alias("reg_ts"))


def attribution_documents(spark: SparkSession, tables: str, ttl_ms: int = TTL_MS) -> DataFrame:
    """Index documents of the 20-minute pairs, with replay-safe ids."""
    return documents(pair_once_ttl(spark, tables, ttl_ms))


def json_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Each attribution with the JSON document the index stores."""
    d = attribution_documents(spark, tables)
    return d.select("user_id", "creative_id", "country", "ts", encode(d).alias("doc"))


def index_actions(spark: SparkSession, tables: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Bulk index requests: one action line and one source line per document."""
    d = attribution_documents(spark, tables)
    return d.select("doc_id", index_action(index, F.col("doc_id")).alias("action"), encode(d).alias("source"))


def pairs_as_run(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of the deployed job: broker-time order, no expiry."""
    rows = tagged(spark, tables, keep=("timestamp",)).withColumn("_arrival", broker_millis())
    w = walk(stored(rows.drop("timestamp"), "tagged"), order=("_arrival",), ties=PAIR_TIES, ttl_ms=None)
    return side_columns(pairs_from_walk(w))


def attribution_as_run(spark: SparkSession, tables: str) -> DataFrame:
    """The deployed job replayed."""
    return pairs_as_run(spark, tables).select("user_id", "creative_id", "country", F.col("reg_ts").alias("ts"))


def cutover_diff(spark: SparkSession, tables: str) -> DataFrame:
    """What replacing the deployed job by the 20-minute rule does to each
    registration: its attribution stays the same, is changed, lost or gained."""
    def side(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.select("reg_partition", "reg_offset", F.struct("user_id", "reg_ts", "creative_id", "country").alias(name))

    both = side(pairs_as_run(spark, tables), "old").join(
        side(pair_once_ttl(spark, tables), "new"), ["reg_partition", "reg_offset"], "full")
    alike = (F.col("old.creative_id") == F.col("new.creative_id")) & (F.col("old.country") == F.col("new.country"))
    change = (F.when(F.col("new").isNull(), "lost").when(F.col("old").isNull(), "gained")
              .when(alike, "same").otherwise("changed"))
    return both.select(
        "reg_partition", "reg_offset", *(F.coalesce(f"old.{c}", f"new.{c}").alias(c) for c in ("user_id", "reg_ts")),
        *(F.col(f"{name}.{c}").alias(f"{name}_{c}") for name in ("old", "new") for c in ("creative_id", "country")),
        change.alias("change"))


def multi_touch_credit(spark: SparkSession, tables: str, window_ms: int = TTL_MS) -> DataFrame:
    """Credit for each new user shared among all ads clicked on the device in
    the 20 minutes before registering, next to first-click and last-click credit.

    Clicks and registrations meet by device and time slot, so that a device
    with very many rows is spread over tasks."""
    clicks, registrations = clean_pair(spark, tables)
    slot = lambda ts: time_slot(F.col(ts), window_ms)
    users = registrations.groupBy("user_id").agg(F.min(F.struct("reg_ts", "partition", "offset", "device_id")).alias("at")).select(
        "user_id", "at.reg_ts", "at.device_id")
    users = users.withColumn("slot", F.explode(F.array(slot("reg_ts"), slot("reg_ts") - 1)))
    seen = clicks.select("device_id", "creative_id", "click_ts", slot("click_ts").alias("slot")).distinct()
    touches = users.join(seen, ["device_id", "slot"]).where(
        (F.col("click_ts") <= F.col("reg_ts")) & within(F.col("reg_ts"), F.col("click_ts"), window_ms))
    by_ad = touches.groupBy("user_id", "creative_id").agg(
        F.count("*").alias("n"), F.min("click_ts").alias("first"), F.max("click_ts").alias("last"))
    by_user = by_ad.groupBy("user_id").agg(
        F.sum("n").alias("total"), F.min(F.struct("first", "creative_id")).alias("earliest"),
        F.min(F.struct(-F.col("last"), "creative_id")).alias("latest"))
    return by_ad.join(by_user, "user_id").groupBy("creative_id").agg(
        F.count("*").alias("users"), F.sum(F.col("n") / F.col("total")).alias("credit"),
        F.count_if(F.col("earliest.creative_id") == F.col("creative_id")).alias("first_touches"),
        F.count_if(F.col("latest.creative_id") == F.col("creative_id")).alias("last_touches"))


def signup_funnel(spark: SparkSession, tables: str, window_ms: int = TTL_MS) -> DataFrame:
    """Per ad, how many clicking devices go on to ask for an SMS code, to enter it, or
    to sign up through another provider, each within 20 minutes of a click.

    Clicks meet the calls of their own time slot and the next one, so a device with
    very many rows is spread over tasks.  Of the calls after a click only the first of
    each kind matters, so no pairs of clicks and calls are formed."""
    calls = classified_gateway(topic(spark, tables, GATEWAY_TOPIC), matching_only=True).where(
        F.col("unwrapped") & (F.col("device_id") != "") & F.col("reg_ts").isNotNull())
    known, path, at = F.coalesce(F.col("user_id") > 0, F.lit(False)), F.col("request_path"), F.col("reg_ts")
    slot = time_slot(at, window_ms)
    calls = calls.select(
        "device_id", F.explode(F.array(slot, slot - 1)).alias("slot"), at.alias("ts"), F.when(path.contains(SEND_CODE), at).alias("sent"),
        F.when(path.contains(VALIDATE_CODE) & known, at).alias("entered"), F.when(path.contains(THIRD_PARTY_LOGIN) & known, at).alias("other"))
    clicks = classified_clicks(topic(spark, tables, CLICK_TOPIC)).where("eligible").select(
        "device_id", time_slot(F.col("click_ts"), window_ms).alias("slot"), F.col("click_ts").alias("ts"), "creative_id")
    onwards = Window.partitionBy("device_id", "slot").orderBy("ts").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    rows = clicks.unionByName(calls, allowMissingColumns=True).select("*", F.min("entered").over(onwards).alias("next_entered"))
    rows = rows.select("*", F.min(F.when(F.col("sent").isNotNull(), F.struct("sent", "next_entered"))).over(onwards).alias("first"),
                       F.min("other").over(onwards).alias("next_other")).where("creative_id is not null")
    soon = lambda c: F.max(within(F.col(c), F.col("ts"), window_ms).cast("int"))
    devices = rows.groupBy("creative_id", "device_id").agg(
        soon("first.sent").alias("asked"), soon("first.next_entered").alias("validated"), soon("next_other").alias("third_party"))
    return devices.groupBy("creative_id").agg(F.count("*").alias("clicked"), *(F.sum(c).alias(c) for c in ("asked", "validated", "third_party")))


def timer_burst_report(spark: SparkSession, tables: str, ttl_ms: int = TTL_MS) -> DataFrame:
    """Each device's bursts of records between pauses longer than the time limit: what
    the timer rule has to walk in one go.

    Rows of one time slot as long as the limit are never apart, so only the first and
    last row of each slot are put in order."""
    rows = tagged(spark, tables).select("side", *PAIR_TIES, "device_id", "ts").dropDuplicates(["side", *PAIR_TIES])
    slots = rows.groupBy("device_id", time_slot(F.col("ts"), ttl_ms).alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n"))
    order = Window.partitionBy("device_id").orderBy("slot")
    slots = slots.select("*", (~within(F.col("first_ts"), F.lag("last_ts").over(order), ttl_ms)).cast("long").alias("starts"))
    return slots.select("*", F.sum("starts").over(order).alias("burst")).groupBy("device_id", "burst").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n").alias("row_count"))


def creative_match_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each creative's eligible clicks that were attributed."""
    w = walked(spark, tables).where(F.col("side") == "click")
    attributed = F.count(F.when(~is_unmatched(TTL_MS), F.lit(1)))
    return w.groupBy(F.col("row.creative_id").alias("creative_id")).agg(
        F.count("*").alias("clicks"), attributed.alias("attributed"), (attributed / F.count("*")).alias("rate"))


def time_to_register_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the click-to-registration gap."""
    p = pair_once_ttl(spark, tables).select("country", (F.col("reg_ts") - F.col("click_ts")).alias("gap"))
    q = F.percentile_approx("gap", [0.5, 0.9], accuracy)
    return p.groupBy("country").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "country", "pairs", F.col("_q")[0].cast("bigint").alias("p50_ms"), F.col("_q")[1].cast("bigint").alias("p90_ms"))


def attribution_counts_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily attributions and distinct users per creative and country (UTC days)."""
    d = attribution_documents(spark, tables)
    day = F.date_from_unix_date(time_slot(F.col("ts"), DAY_MS).try_cast("int"))
    return d.groupBy(day.alias("day"), "creative_id", "country").agg(
        F.count(F.lit(1)).alias("attributions"), F.countDistinct("user_id").alias("users"))


def send_time_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Attributions and distinct users by country and UTC hour of registration."""
    d = attribution_documents(spark, tables)
    hour = F.floor(F.pmod("ts", F.lit(DAY_MS)) / HOUR_MS).cast("int")
    return d.groupBy("country", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("attributions"), F.countDistinct("user_id").alias("users"))


def attribution_backfill(spark: SparkSession, tables: str, index: str = DEFAULT_INDEX,
                         index_options: dict | None = None, bulk_path: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Attribute registrations over the whole retained topics in one batch.

    Quarantines unusable records with their reason, writes one document per
    20-minute pair to the index by its replay-safe id, and returns the
    documents: ``doc_id, user_id, creative_id, country, ts``.  Rerunning
    rewrites the same ids, so it adds no documents.

    ``index_options`` go to the index writer (for example ``hosts`` and
    ``auth``); without them the bulk requests are written as files below
    ``bulk_path``."""
    write_quarantine(reject_rows(spark, tables, with_text=True), quarantine or scratch_path(spark, "quarantine"))
    docs = stored(attribution_documents(spark, tables), "documents")
    opts = dict(index_options or {"path": bulk_path or scratch_path(spark, "index-backfill")})
    write_index(docs, index, **opts)
    return docs
