"""The pair-once join.

Per key (device id), rows are walked in order keeping at most one waiting
row.  A row pairs with the waiting row when that row is from the other side
(and, with a time limit, at most ``ttl_ms`` earlier); then nothing waits.
Otherwise the row becomes the waiting row and replaces any earlier one.
Each row joins at most once, and a click after its registration pairs too.

This is not an equi-join (which would pair every click with every
registration of a device) nor an as-of join (which would reuse a click).

Batch form without recursion
----------------------------
A row completes a pair exactly when the row before it is from the other side
and did not itself complete a pair.  So:

1. flag a *break* on a key's first row, on a row with the same side as the
   row before, and (with a limit) on a row more than ``ttl_ms`` after it;
2. rows between breaks alternate sides and form *runs*;
3. the 2nd, 4th, ... row of a run pairs with the row before it.

That is ``lag`` plus a running ``max`` over one window: one shuffle by key,
one sort, and everything inside the JVM.

Time chunks
-----------
A single key (a placeholder device id, say) may hold a large share of all
rows.  The rows of every key are therefore divided into time chunks, so that
no task holds a whole key.  Inside a chunk every row after the chunk's first
break is settled; only the rows before it depend on how the previous chunk
ended, which is one bit (does its last row wait?).  That bit is a composition
of per-chunk functions of one bit (constant, identity or flip), resolved
exactly with running aggregates over one summary row per chunk, and joined
back to the chunk's rows where they already are.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpair.functions.json import time_slot, within
from adpair.session import stored

_UNBOUNDED = Window.unboundedPreceding
CHUNK_MS = 3_600_000
PART_SLOTS = 12  # parts of four hours for a limit of 20 minutes
FILTER_BITS = 1 << 26  # 1 million words of 64 bits, 16 MB


def walk(rows: DataFrame, *, key: str = "device_id", side: str = "side", left: str = "click",
         order: Sequence[str] = ("ts",), ties: Sequence[str] = ("partition", "offset"),
         ttl_ms: int | None = None, gap: str | None = None, dedupe: bool = True,
         chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Run the pair-once walk and return one row per input row (copies removed).

    Rows are ordered per ``key`` by ``order``, then rows of side ``left``
    before the others, then ``ties``.  ``ttl_ms`` (None: no limit) is tested
    on column ``gap`` (default: the first order column, which must be a
    number such as epoch milliseconds).  With ``dedupe``, rows equal in
    ``side`` and ``ties`` count once.  ``chunk_ms`` is the length of the
    chunks by the first order column; it does not change the result.

    Output: the key, ``side``, ``chunk``, ``row`` (struct of all other input
    columns), ``gap`` (the row's value of the limit column), ``waiting`` (the
    row is left waiting after it is handled), ``partner`` (the row it completed
    a pair with, else null), ``next_side`` and ``next_gap`` (the next row of the
    key, null at the end) and ``last`` (true on the key's last row).
    """
    gap = gap or order[0]
    payload = [c for c in rows.columns if c != side and c != key]
    r = rows.select(F.col(key), F.col(side), *[F.col(c) for c in payload],
                    (F.col(side) != F.lit(left)).cast("int").alias("_rank"),
                    time_slot(F.col(order[0]), chunk_ms).alias("_chunk"),
                    F.col(gap).alias("_gap"),
                    F.struct(*[F.col(c) for c in payload]).alias("row"))
    # The join below asks for keys that are not null.  Asking here keeps its two
    # sides alike, so that the rows are read and shuffled once for both.
    r = r.where(F.col(key).isNotNull() & F.col("_chunk").isNotNull())
    w = Window.partitionBy(key, "_chunk").orderBy(*[F.col(c) for c in order], F.col("_rank"),
                                                   *[F.col(c) for c in ties])
    if dedupe:
        same = F.lag(side).over(w) == F.col(side)
        for t in ties:
            same = same & (F.lag(t).over(w) == F.col(t))
        r = r.select("*", F.coalesce(same, F.lit(False)).alias("_copy")).where(~F.col("_copy")).drop("_copy")

    prev_side = F.lag(side).over(w)
    brk = prev_side.isNull() | (prev_side == F.col(side))
    if ttl_ms is not None:
        brk = brk | ~within(F.col("_gap"), F.lag("_gap").over(w), ttl_ms)
    running = w.rowsBetween(_UNBOUNDED, Window.currentRow)
    r = r.select("*", F.row_number().over(w).alias("_rn"), brk.alias("_brk"),
                 F.lag("row").over(w).alias("_prev"),
                 F.lead(side).over(w).alias("next_side"), F.lead("_gap").over(w).alias("next_gap"))
    r = r.select("*", F.max(F.when(F.col("_brk"), F.col("_rn"))).over(running).alias("_start"),
                 F.first(side).over(running).alias("_f_side"), F.first("_gap").over(running).alias("_f_gap"))

    j = r.join(_carried(r, key, side, ttl_ms), [key, "_chunk"])
    # Rows before the chunk's second break follow from how the chunk before ended.
    shifted = (F.col("_start") == 1) & F.col("_f_pairs")
    waiting = ((F.col("_rn") - F.col("_start") + shifted.cast("int")) % 2) == 0
    ends = F.col("next_side").isNull()
    return j.select(
        F.col(key), F.col(side), F.col("_chunk").alias("chunk"), F.col("row"), F.col("_gap").alias("gap"), waiting.alias("waiting"),
        F.when(~waiting, F.when(F.col("_rn") == 1, F.col("_p_row")).otherwise(F.col("_prev"))).alias("partner"),
        F.when(ends, F.col("_n_side")).otherwise(F.col("next_side")).alias("next_side"),
        F.when(ends, F.col("_n_gap")).otherwise(F.col("next_gap")).alias("next_gap"),
        (ends & F.col("_n_side").isNull()).alias("last"))


def able_to_pair(rows: DataFrame, *, key: str = "device_id", side: str = "side", left: str = "click",
                 bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` without most of those of side ``left`` whose key never occurs on the
    other side.  Pairs stay the same, but far fewer rows have to be shuffled and sorted.

    The keys of the other side are hashed into a table of ``bits`` bits, a Bloom
    filter with one hash function.  It is sent to all executors, and its size doesn't
    grow with the data; with many more keys than bits it only lets more rows through."""
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    word, bit = F.floor(place / 64).alias("_word"), (place % 64).cast("int").alias("_bit")
    others = rows.where(F.col(side) != left)
    marks = others.select(word, bit).groupBy("_word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))).alias("_marks"))
    own = rows.where(F.col(side) == left).select("*", word, bit).join(F.broadcast(marks), "_word")
    return own.where(F.getbit("_marks", F.col("_bit")) == 1).select(*rows.columns).unionByName(others)


def _carried(r: DataFrame, key: str, side: str, ttl_ms: int | None) -> DataFrame:
    """Per chunk: whether its first row pairs with the last one before it, that
    row, and the first row after the chunk."""
    summary = r.where(F.col("next_side").isNull()).select(
        F.col(key), F.col("_chunk"), F.col("_rn").alias("_n"), (F.col("_start") > 1).alias("_later_brk"),
        (((F.col("_rn") - F.col("_start")) % 2) == 0).alias("_l_wait"), F.col(side).alias("_l_side"), F.col("_gap").alias("_l_gap"),
        F.col("row").alias("_l_row"), F.col("_f_side"), F.col("_f_gap"))
    w = Window.partitionBy(key).orderBy("_chunk")
    running = w.rowsBetween(_UNBOUNDED, Window.currentRow)
    before = F.lag("_l_side").over(w)
    cond = before.isNotNull() & (before != F.col("_f_side"))
    if ttl_ms is not None:
        cond = cond & within(F.col("_f_gap"), F.lag("_l_gap").over(w), ttl_ms)
    summary = summary.select("*", F.coalesce(cond, F.lit(False)).alias("_cond"), F.lag("_l_row").over(w).alias("_p_row"),
                             F.lead("_f_side").over(w).alias("_n_side"), F.lead("_f_gap").over(w).alias("_n_gap"))
    const = F.col("_later_brk") | ~F.col("_cond")
    value = F.when(F.col("_later_brk"), F.col("_l_wait")).otherwise((F.col("_n") % 2) == 1)
    flip = F.when(const, F.lit(0)).otherwise(F.col("_n") % 2)
    summary = summary.select("*", const.alias("_const"), value.alias("_v"), F.sum(flip).over(running).alias("_flips"))
    last_known = lambda c: F.last(F.when(F.col("_const"), F.col(c)), ignorenulls=True).over(running)
    summary = summary.select("*", last_known("_v").alias("_at"), last_known("_flips").alias("_at_flips"))
    last_wait = F.col("_at") != (((F.col("_flips") - F.col("_at_flips")) % 2) == 1)
    summary = summary.select("*", last_wait.alias("_last_wait"))
    return summary.select(F.col(key), F.col("_chunk"),
                          (F.col("_cond") & F.coalesce(F.lag("_last_wait").over(w), F.lit(False))).alias("_f_pairs"),
                          F.col("_p_row"), F.col("_n_side"), F.col("_n_gap"))


def pairs_from_walk(walked: DataFrame, *, key: str = "device_id", side: str = "side",
                    left: str = "click") -> DataFrame:
    """Pairs of a walk: the key, ``left`` (the row of side ``left``) and ``right``."""
    is_left = F.col(side) == F.lit(left)
    return walked.where(F.col("partner").isNotNull()).select(
        F.col(key), F.when(is_left, F.col("row")).otherwise(F.col("partner")).alias("left"),
        F.when(is_left, F.col("partner")).otherwise(F.col("row")).alias("right"))


def pair_once(rows: DataFrame, **kwargs) -> DataFrame:
    """Pairs of the pair-once join: key, ``left`` and ``right`` structs.

    Accepts the arguments of :func:`walk`."""
    names = {k: kwargs[k] for k in ("key", "side", "left") if k in kwargs}
    return pairs_from_walk(walk(rows, **kwargs), **names)


def is_unmatched(ttl_ms: int | None = None) -> Column:
    """Whether a row of a walk is in no pair: it waits, and the next row of its
    key does not take it."""
    taken = F.col("next_side").isNotNull() & (F.col("next_side") != F.col("side"))
    if ttl_ms is not None:
        taken = taken & within(F.col("next_gap"), F.col("gap"), ttl_ms)
    return F.col("waiting") & ~F.coalesce(taken, F.lit(False))


def unmatched(walked: DataFrame, *, ttl_ms: int | None = None) -> DataFrame:
    """Rows in no pair, with ``reason``: 'replaced' (the next row of the key
    is from the same side), 'expired' (from the other side but more than
    ``ttl_ms`` later) or 'pending' (the key's last row)."""
    reason = (F.when(F.col("next_side").isNull(), F.lit("pending"))
              .when(F.col("next_side") == F.col("side"), F.lit("replaced"))
              .otherwise(F.lit("expired")))
    return walked.where(is_unmatched(ttl_ms)).select("*", reason.alias("reason"))


# --- Timer expiry, as the deployed job is written ------------------------------------------

def pair_once_timer(rows: DataFrame, *, key: str = "device_id", side: str = "side", left: str = "click",
                    order: Sequence[str] = ("ts",), ties: Sequence[str] = ("partition", "offset"),
                    ttl_ms: int = 1_200_000, dedupe: bool = True, part_slots: int = PART_SLOTS) -> DataFrame:
    """Pairs when every stored row sets a deadline ``ts + ttl_ms`` that is
    never withdrawn; before a row strictly later than a pending deadline is
    handled, the deadline fires and clears whatever row waits, even a newer
    one.  A row then pairs with a waiting row of the other side, with no
    further time test.

    Stale deadlines make the outcome depend on earlier stored rows, so this
    walk is sequential.  It is divided in two ways, neither of which changes the result:

    * after a pause longer than ``ttl_ms`` every deadline has fired and nothing
      waits, so a key is cut there into bursts, which are walked apart;
    * a burst is cut into parts of ``part_slots`` times ``ttl_ms``.  Two walks of the same
      rows soon agree, whatever they began with, so what a part leaves behind is
      guessed from its second half.  All parts are then walked at once from the
      guesses, and those whose guess was wrong are walked again until none is.
      Each round settles at least one more part of a burst; mostly the first settles all.

    A part's task keeps the waiting row and the distinct times of the rows stored
    within ``ttl_ms``.  ``rows`` are read several times; pass a stored table.

    Output: key, ``left`` and ``right`` structs, as :func:`pair_once`."""
    payload = [c for c in rows.columns if c != side and c != key]
    part = [key, "_burst", "_part"]
    src = rows.select(key, side, *payload, (F.col(side) != F.lit(left)).cast("int").alias("_rank"),
                      time_slot(F.col(order[0]), ttl_ms).alias("_slot"))
    parts = _burst_parts(src.select(key, "_slot").distinct(), key, part_slots)
    src = src.join(parts, [key, "_slot"]).withColumn("_times", F.lit(None).cast("array<bigint>"))
    columns = [key, side, *payload, "_rank", "_burst", "_part", "_times"]
    state_schema = T.StructType([T.StructField(c, src.schema[c].dataType) for c in columns])
    row_schema = T.StructType([src.schema[c] for c in payload])
    pair_schema = T.StructType([src.schema[key], T.StructField("left", row_schema), T.StructField("right", row_schema)])

    def walked(some: DataFrame, starts: DataFrame | None, states: bool) -> DataFrame:
        some = some.select(*columns)
        some = some if starts is None else some.unionByName(starts)
        some = some.repartition(*part).sortWithinPartitions(*part, F.col("_times").isNull(), *order, "_rank", *ties)
        run = _timer_walk(key, side, left, payload, order[0], ties, ttl_ms, dedupe, states)
        return some.mapInArrow(run, state_schema if states else pair_schema)

    def after(ends: DataFrame) -> DataFrame:
        return ends.withColumn("_part", F.col("_part") + 1)

    followed = src.where("_followed")
    ends = stored(walked(followed.where("_late"), None, True), "timer_ends")
    again = ends.select(*part)
    while not again.isEmpty():
        redone = stored(walked(followed.join(again, part, "left_semi"), after(ends).join(again, part, "left_semi"), True), "timer_ends")
        changed = redone.subtract(ends.select(*columns)).select(*part)
        again = stored(after(changed).join(ends, part, "left_semi"), "timer_parts")
        ends = stored(ends.join(redone, part, "left_anti").unionByName(redone), "timer_ends")
    return walked(src, after(ends), False)


def _burst_parts(slots: DataFrame, key: str, part_slots: int) -> DataFrame:
    """Number the runs of neighbouring time slots of each key, and their parts of
    ``part_slots`` slots.  An empty slot in between is a pause longer than the slot.

    ``_followed`` marks parts that another part of the run follows, ``_late`` the
    second half of a part."""
    w = Window.partitionBy(key).orderBy("_slot")
    after_pause = F.coalesce(F.col("_slot") - F.lag("_slot").over(w) > 1, F.lit(False))
    bursts = slots.select(key, "_slot", after_pause.cast("int").alias("_new")).select(key, "_slot", F.sum("_new").over(w).alias("_burst"))
    burst = Window.partitionBy(key, "_burst")
    place = F.col("_slot") - F.min("_slot").over(burst)
    length = F.max("_slot").over(burst) - F.min("_slot").over(burst)
    number = lambda c: F.floor(c / part_slots)
    return bursts.select(key, "_slot", "_burst", number(place).alias("_part"), (number(place) < number(length)).alias("_followed"),
                         (place % part_slots >= part_slots // 2).alias("_late"))


def _timer_walk(key: str, side: str, left: str, payload: Sequence[str], time: str, ties: Sequence[str],
                ttl_ms: int, dedupe: bool, states: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sequential walk over sorted parts, for ``mapInArrow``.

    A row with ``_times`` (times of stored rows whose deadline is pending) holds what the
    part before left behind: its other columns are the waiting row, if ``side`` is
    given.  With ``states`` the result is one such row for each part, else its pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, times, previous = None, None, deque(), None

        def state() -> dict:
            own = dict(zip((key, "_burst", "_part"), part), _times=list(times))
            return own if waiting is None else own | {side: waiting[0]} | waiting[1]

        schema = None
        for batch in batches:
            schema = pa.schema([f.with_nullable(True) for f in batch.schema])
            row_type = pa.struct([batch.schema.field(c) for c in payload])
            pair_schema = pa.schema([batch.schema.field(key), ("left", row_type), ("right", row_type)])
            found = []
            column = {c: batch.column(c).to_pylist() for c in batch.schema.names}
            for i, now in enumerate(zip(column[key], column["_burst"], column["_part"])):
                if now != part:
                    if states and part is not None:
                        found.append(state())
                    part, waiting, times, previous = now, None, deque(), None
                own, ts, row = column[side][i], column[time][i], {c: column[c][i] for c in payload}
                if column["_times"][i] is not None:
                    times.extend(column["_times"][i])
                    waiting = None if own is None else (own, row)
                    continue
                identity = (own, *(row[c] for c in ties))
                if dedupe and identity == previous:
                    continue
                previous = identity
                while times and times[0] + ttl_ms < ts:
                    times.popleft()
                    waiting = None
                if waiting is not None and waiting[0] != own:
                    if not states:
                        pair = (row, waiting[1]) if own == left else (waiting[1], row)
                        found.append({key: now[0], "left": pair[0], "right": pair[1]})
                    waiting = None
                else:
                    waiting = (own, row)
                    if not times or times[-1] != ts:
                        times.append(ts)
            if found:
                yield pa.RecordBatch.from_pylist(found, schema if states else pair_schema)
        if states and part is not None:
            yield pa.RecordBatch.from_pylist([state()], schema)

    return run


def side_columns(pairs: DataFrame, key: str = "device_id") -> DataFrame:
    """Flatten pairs of clicks (left) and registrations (right) into the
    attribution pair layout."""
    return pairs.select(
        F.col(key).alias("device_id"),
        F.col("left.partition").alias("click_partition"), F.col("left.offset").alias("click_offset"),
        F.col("left.ts").alias("click_ts"), F.col("left.creative_id").alias("creative_id"),
        F.col("left.country").alias("country"),
        F.col("right.partition").alias("reg_partition"), F.col("right.offset").alias("reg_offset"),
        F.col("right.user_id").alias("user_id"), F.col("right.ts").alias("reg_ts"))

