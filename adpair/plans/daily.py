"""Attribution by one batch run a day, with corrections.

A run takes in the records of its day and gives the changes to the pairs of the
20-minute rule: pairs to add, and earlier ones to withdraw because a late record
has come between them.  All changes in order leave what one run over all records
would find.

Only what a record can affect is walked again.  The rows of a device are divided
into time chunks longer than the limit, and of every chunk two things are stored:
the row that waits at its end, and whether some row in it starts anew whatever came
before.  A new row affects its own chunk and those that follow without a gap, up to
the first that starts anew.  The row waiting before them is walked with them.

Stored tables, below the state folder, one folder a run:

* ``rows``: the eligible rows taken in, by day of their event time;
* ``chunks``: what is known of the chunks that the run walked; the last run counts;
* ``changes``: the run's result;
* ``runs``: the finished runs.  A run that broke off is not listed, so repeating it
  starts from the same state, and a finished one gives its stored changes again.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpair.functions.json import time_slot, within
from adpair.operators.documents import pair_doc_id
from adpair.operators.pairing import CHUNK_MS, pairs_from_walk, side_columns, walk
from adpair.plans.attribution import DAY_MS, PAIR_ORDER, PAIR_TIES, TTL_MS
from adpair.plans.inputs import CLICK_TOPIC, GATEWAY_TOPIC, tagged_records, topic
from adpair.session import scratch_path, stored
from adpair.sinks.index import DEFAULT_INDEX, delete_from_index, write_index

ADD, WITHDRAW = "add", "withdraw"
CHUNK = ["device_id", "chunk"]
PAIR_IDS = ["click_partition", "click_offset", "reg_partition", "reg_offset"]
DOCUMENT = ["user_id", "creative_id", "country", "ts"]
EPOCH = date(1970, 1, 1)


class DailyState:
    """What finished runs have stored below ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        try:
            runs = spark.read.schema("day date, run string").parquet(f"{self.path}/runs").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            runs = []
        self.runs: dict[date, str] = {r.day: r.run for r in runs}

    def read(self, name: str, runs: list[str]) -> DataFrame:
        root = f"{self.path}/{name}"
        return self.spark.read.option("basePath", root).parquet(*(f"{root}/run={run}" for run in runs))

    def before(self, day: date) -> list[str]:
        return [run for known, run in self.runs.items() if known < day]

    def finish(self, day: date, run: str) -> None:
        self.spark.createDataFrame([(day, run)], "day date, run string").coalesce(1).write.mode("append").parquet(f"{self.path}/runs")
        self.runs[day] = run


def affected_chunks(chunks: DataFrame, touched: DataFrame) -> DataFrame:
    """The chunks to walk again when those of ``touched`` (device_id, chunk) get new
    rows, given the stored ones (with ``restarts`` and ``waiting``).

    ``start`` is the first chunk of the stretch that is walked together, and
    ``waiting`` the row that waits before it, given with that first chunk."""
    known = chunks.join(touched.select("device_id").distinct(), "device_id", "left_semi")
    both = known.join(touched.select(*CHUNK, F.lit(True).alias("new")), CHUNK, "full")
    order = Window.partitionBy("device_id").orderBy("chunk")
    so_far, earlier = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    last = lambda condition, frame: F.max(F.when(condition, F.col("chunk"))).over(frame)
    both = both.select("*", F.coalesce(F.col("chunk") - F.lag("chunk").over(order) > 1, F.lit(True)).alias("apart"))
    both = both.select("*", last(F.col("new"), so_far).alias("touched"), last(F.col("apart"), so_far).alias("gap"),
                       last(F.col("new").isNull() & F.col("restarts"), earlier).alias("restarted"))
    hit = (F.col("touched") >= F.col("gap")) & F.coalesce(F.col("restarted") < F.col("touched"), F.lit(True))
    both = both.select("*", F.coalesce(hit, F.lit(False)).alias("hit"))
    first = F.col("hit") & (F.col("apart") | ~F.lag("hit").over(order))
    both = both.select(*CHUNK, "hit", first.alias("first"), F.when(first & ~F.col("apart"), F.lag("waiting").over(order)).alias("waiting"))
    return both.select(*CHUNK, "hit", last(F.col("first"), so_far).alias("start"), "waiting").where("hit").drop("hit")


def rows_of_days(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """The stored rows of the event days that ``chunks`` lie in: mostly two or three, so
    that a run doesn't read and shuffle again what all earlier runs took in."""
    days = [r.event_day for r in chunks.select("event_day").distinct().collect()]
    return rows.where(F.col("event_day").isin(days))


def chunk_states(walked: DataFrame, ttl_ms: int) -> DataFrame:
    """Of each walked chunk: whether a row in it starts anew whatever came before the
    chunk (``restarts``), and the row that waits at its end."""
    anew = (F.col("next_side") == F.col("side")) | ~within(F.col("next_gap"), F.col("gap"), ttl_ms)
    inside = F.col("next_side").isNotNull() & (time_slot(F.col("next_gap"), CHUNK_MS) == F.col("chunk"))
    place = F.struct("row.ts", (F.col("side") != "click").alias("later"), "row.partition", "row.offset")
    return walked.where("chunk >= stretch.start").groupBy("stretch.device_id", "chunk").agg(
        F.max(F.coalesce(inside & anew, F.lit(False))).alias("restarts"),
        F.max_by(F.when(F.col("waiting"), F.struct("side", "row.*")), place).alias("waiting"))


def update(state: DailyState, day: date, rows: DataFrame, ttl_ms: int = TTL_MS) -> DataFrame:
    """The changes that ``rows`` (as of ``tagged_union``), taken in on ``day``, make to
    the pairs, one row each.  Runs must come in order of their days."""
    if day in state.runs:
        return state.read("changes", [state.runs[day]])
    run, earlier = uuid.uuid4().hex[:12], state.before(day)
    at = lambda name: f"{state.path}/{name}/run={run}"
    event_day = time_slot(F.col("chunk"), DAY_MS // CHUNK_MS).alias("event_day")
    rows.select("*", time_slot(F.col("ts"), CHUNK_MS).alias("chunk")).select("*", event_day).write.partitionBy("event_day").parquet(at("rows"))
    touched = state.read("rows", [run]).select(*CHUNK).distinct()
    if earlier:
        chunks = state.read("chunks", earlier).groupBy(*CHUNK).agg(F.max_by(F.struct("restarts", "waiting"), "day").alias("s")).select(*CHUNK, "s.*")
    else:
        chunks = touched.select("*", F.lit(False).alias("restarts"), F.lit(None).alias("waiting")).limit(0)
    again = stored(affected_chunks(chunks, touched).select("*", event_day), "affected")

    stretch = F.struct("device_id", "start").alias("stretch")
    columns = ["side", "partition", "offset", "ts", "user_id", "creative_id", "country"]
    to_walk = rows_of_days(state.read("rows", [*earlier, run]), again).join(again.drop("waiting"), ["event_day", *CHUNK]).select(stretch, *columns)
    if earlier:
        to_walk = to_walk.unionByName(again.where("waiting is not null").select(stretch, "waiting.*"))
    walked = stored(walk(to_walk, key="stretch", order=PAIR_ORDER, ties=PAIR_TIES, ttl_ms=ttl_ms), "walked")

    chunk_states(walked, ttl_ms).withColumn("day", F.lit(day)).write.parquet(at("chunks"))
    pairs = side_columns(pairs_from_walk(walked, key="stretch"), key="stretch.device_id")
    chunk = time_slot(F.greatest("click_ts", "reg_ts"), CHUNK_MS).alias("chunk")
    now = pairs.select("device_id", chunk, *PAIR_IDS, "user_id", "creative_id", "country", F.col("reg_ts").alias("ts"), F.lit(1).alias("n"))
    if earlier:
        same = [c for c in now.columns if c != "n"]
        before = state.read("changes", earlier).join(again.select(*CHUNK), CHUNK, "left_semi")
        before = before.groupBy(*same).agg(F.max_by("action", "day").alias("action")).where(F.col("action") == ADD)
        now = now.unionByName(before.select(*same, F.lit(-1).alias("n"))).groupBy(*same).agg(F.sum("n").alias("n")).where("n != 0")
    action = F.when(F.col("n") > 0, ADD).otherwise(WITHDRAW).alias("action")
    now.select(F.lit(day).alias("day"), action, *CHUNK, *PAIR_IDS, *DOCUMENT).write.parquet(at("changes"))
    state.finish(day, run)
    return state.read("changes", [run])


def attribution_daily_update(spark: SparkSession, tables: str, state_path: str | None = None, index: str = DEFAULT_INDEX,
                             index_options: dict | None = None, ttl_ms: int = TTL_MS) -> DataFrame:
    """Take in both topics day by day (UTC date of the broker's time) and keep the index
    current: added documents are written by their id and withdrawn ones deleted.

    Returns all changes with their day.  Days that the state below ``state_path``
    holds already are not run again."""
    topics = [topic(spark, tables, name) for name in (CLICK_TOPIC, GATEWAY_TOPIC)]
    day = time_slot(F.unix_millis("timestamp"), DAY_MS).alias("day")
    days = sorted(r.day for r in topics[0].select(day).union(topics[1].select(day)).distinct().collect())
    state = DailyState(spark, state_path or scratch_path(spark, "daily"))
    for number in days:
        when = EPOCH + timedelta(number)
        if when in state.runs:
            continue
        own = (F.col("timestamp") >= F.timestamp_millis(F.lit(number * DAY_MS))) & (F.col("timestamp") < F.timestamp_millis(F.lit((number + 1) * DAY_MS)))
        changes = update(state, when, tagged_records(*(records.where(own) for records in topics)), ttl_ms)
        publish(changes, index, index_options or {"path": scratch_path(spark, "index-daily")})
    if not days:
        return spark.createDataFrame([], CHANGES)
    return state.read("changes", list(state.runs.values())).select("day", "action", *PAIR_IDS, *DOCUMENT)


CHANGES = ("day date, action string, click_partition int, click_offset long, reg_partition int, reg_offset long, user_id long, "
           "creative_id string, country string, ts long")


def publish(changes: DataFrame, index: str, options: dict) -> None:
    """Bring the changes of a run to the index."""
    doc_id = pair_doc_id(PAIR_IDS[:2], PAIR_IDS[2:]).alias("doc_id")
    write_index(changes.where(F.col("action") == ADD).select(doc_id, *DOCUMENT), index, **options)
    delete_from_index(changes.where(F.col("action") == WITHDRAW).select(doc_id), index, **options)
