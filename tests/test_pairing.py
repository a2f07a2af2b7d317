"""The pair-once join: golden sequences, a random property test against the
sequential model in several chunk lengths, and whole tables."""

import random

import pytest
from pyspark.sql import functions as F

import model as M
from adpair.operators.pairing import able_to_pair, pair_once_timer, pairs_from_walk, unmatched, walk
from adpair.plans import attribution, inputs

MIN = 60_000
TTL = 20 * MIN
SCHEMA = "side string, partition int, offset bigint, device_id string, ts bigint, user_id bigint, " \
         "creative_id string, country string"

# One device, 20-minute limit.  C5 is a click at minute 5, R5 a registration.
GOLDEN = [
    ("C0 R5", ["C0-R5"], ["C0-R5"], ["C0-R5"]),
    ("R0 C5", ["R0-C5"], ["R0-C5"], ["R0-C5"]),
    ("C0 C1 R2", ["C1-R2"], ["C1-R2"], ["C1-R2"]),
    ("R0 R1 C2", ["R1-C2"], ["R1-C2"], ["R1-C2"]),
    ("C0 R1 R2", ["C0-R1"], ["C0-R1"], ["C0-R1"]),
    ("C0 R1 C2 R3", ["C0-R1", "C2-R3"], ["C0-R1", "C2-R3"], ["C0-R1", "C2-R3"]),
    ("C0 R1 R2 C3", ["C0-R1", "R2-C3"], ["C0-R1", "R2-C3"], ["C0-R1", "R2-C3"]),
    ("C0 R20", ["C0-R20"], ["C0-R20"], ["C0-R20"]),
    ("C0 R21", ["C0-R21"], [], []),
    ("C0 C15 R25", ["C15-R25"], ["C15-R25"], []),
    ("C0 R1 C15 R25", ["C0-R1", "C15-R25"], ["C0-R1", "C15-R25"], ["C0-R1"]),
    ("C0 R30 C35", ["C0-R30"], ["R30-C35"], ["R30-C35"]),
]


def _rows(seq, device="dev-1"):
    out = []
    for i, tok in enumerate(seq.split()):
        side = "click" if tok[0] == "C" else "registration"
        out.append((side, 0, i, device, int(tok[1:]) * MIN, None if side == "click" else 100 + i,
                    f"cr_{i}" if side == "click" else None, "US" if side == "click" else None))
    return out


def _labels(pairs, seq):
    toks = seq.split()
    out = []
    for p in pairs:
        a, b = toks[p.left.offset], toks[p.right.offset]
        out.append(f"{a}-{b}" if p.left.offset < p.right.offset else f"{b}-{a}")
    return sorted(out)


@pytest.mark.parametrize("seq,none,gap,timer", GOLDEN)
def test_golden(spark, seq, none, gap, timer):
    df = spark.createDataFrame(_rows(seq), SCHEMA)
    assert _labels(pairs_from_walk(walk(df)).collect(), seq) == sorted(none)
    assert _labels(pairs_from_walk(walk(df, ttl_ms=TTL)).collect(), seq) == sorted(gap)
    assert _labels(pair_once_timer(df, ttl_ms=TTL).collect(), seq) == sorted(timer)


def _random_rows(seed, n=1500):
    rnd = random.Random(seed)
    rows = []
    devices = ["hot"] * 6 + [f"d{i}" for i in range(40)]
    for i in range(n):
        side = rnd.choice(["click", "registration"])
        dev = rnd.choice(devices)
        ts = rnd.randrange(0, 2 * 24 * 60) * MIN // rnd.choice([1, 2, 7])
        rows.append((side, rnd.randrange(3), i, dev, ts, None if side == "click" else i, "cr", "GB"))
    rows += rows[:25]  # exact copies count once
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("ttl", [None, TTL])
def test_random_against_model(spark, seed, ttl):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    model_rows = [dict(side=r[0], p=r[1], o=r[2], device_id=r[3], ts=r[4]) for r in dict.fromkeys(rows)]
    pairs, pending = M.walk_pairs(model_rows, ttl_ms=ttl)
    expected = sorted((a["o"], b["o"]) for a, b in pairs)
    for chunk in (7 * MIN, 45 * MIN, 100_000 * MIN):
        w = walk(df, ttl_ms=ttl, chunk_ms=chunk)
        got = sorted((p.left.offset, p.right.offset) for p in pairs_from_walk(w).collect())
        assert got == expected
        assert w.count() == len(model_rows)
        waiting = {r.device_id: r.row.offset for r in w.where("last and waiting").collect()}
        assert waiting == {d: r["o"] for d, r in pending.items()}
        paired = {o for pr in expected for o in pr}
        assert sorted(r.row.offset for r in unmatched(w, ttl_ms=ttl).collect()) == \
            sorted(r["o"] for r in model_rows if r["o"] not in paired)


def test_timer_random_against_model(spark):
    rows = _random_rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    model_rows = [dict(side=r[0], p=r[1], o=r[2], device_id=r[3], ts=r[4]) for r in dict.fromkeys(rows)]
    pairs, _ = M.walk_pairs(model_rows, ttl_ms=TTL, timer=True)
    got = sorted((p.left.offset, p.right.offset) for p in pair_once_timer(df, ttl_ms=TTL).collect())
    assert got == sorted((a["o"], b["o"]) for a, b in pairs)


def test_timer_walk_is_cut_at_pauses(spark):
    # 400 bursts of one device, an hour apart; invented rows.
    rows = [("click" if (i + j) % 2 else "registration", 0, 10 * i + j, "only", i * 60 * MIN + j * 3 * MIN, i, "cr", "GB")
            for i in range(400) for j in range(6)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = pair_once_timer(spark.createDataFrame(rows, SCHEMA), ttl_ms=TTL)
        assert pairs.select(F.spark_partition_id()).distinct().count() == 8
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    model_rows = [dict(side=r[0], p=r[1], o=r[2], device_id=r[3], ts=r[4]) for r in rows]
    assert sorted((p.left.offset, p.right.offset) for p in pairs.collect()) == \
        sorted((a["o"], b["o"]) for a, b in M.walk_pairs(model_rows, ttl_ms=TTL, timer=True)[0])


@pytest.mark.parametrize("kind,part_slots", [("random", 2), ("alternating", 1), ("alternating", 12)])
def test_timer_walk_of_a_device_without_pauses(spark, kind, part_slots):
    # Short parts make wrong guesses likely, and so do sides that take turns; invented rows.
    rng, ts, rows = random.Random(5), 0, []
    for i in range(900):
        ts += rng.randrange(7 * MIN)
        click = i % 2 if kind == "alternating" else rng.random() < 0.7
        rows.append(("click" if click else "registration", 0, i, "only", ts, i, "cr", "GB"))
    model_rows = [dict(side=r[0], p=r[1], o=r[2], device_id=r[3], ts=r[4]) for r in rows]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = pair_once_timer(spark.createDataFrame(rows + rows[:9], SCHEMA), ttl_ms=TTL, part_slots=part_slots)
        tasks = pairs.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks >= 4
    assert sorted((p.left.offset, p.right.offset) for p in pairs.collect()) == \
        sorted((a["o"], b["o"]) for a, b in M.walk_pairs(model_rows, ttl_ms=TTL, timer=True)[0])


def _model_pairs(spark, path, **kw):
    rows = [dict(side=r.side, p=r.partition, o=r.offset, device_id=r.device_id, ts=r.ts)
            for r in inputs.tagged(spark, path).dropDuplicates(["side", "partition", "offset"]).collect()]
    pairs, _ = M.walk_pairs(rows, **kw)
    return sorted((a["p"], a["o"], b["p"], b["o"]) for a, b in pairs)


def _keys(df):
    return sorted((r.click_partition, r.click_offset, r.reg_partition, r.reg_offset) for r in df.collect())


def test_tables_three_modes(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    assert _keys(attribution.pair_once(spark, path)) == _model_pairs(spark, path)
    assert _keys(attribution.pair_once_ttl(spark, path)) == _model_pairs(spark, path, ttl_ms=TTL)
    assert _keys(attribution.pair_once_timer_pairs(spark, path)) == _model_pairs(spark, path, ttl_ms=TTL, timer=True)


def test_one_device_is_spread_over_tasks(spark):
    rows = [("click" if i % 3 else "registration", 0, i, "only", i * MIN, i, "cr", "GB") for i in range(3000)]
    model_rows = [dict(side=r[0], p=r[1], o=r[2], device_id=r[3], ts=r[4]) for r in rows]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        w = walk(spark.createDataFrame(rows, SCHEMA), ttl_ms=TTL)
        tasks = [r[0] for r in w.groupBy(F.spark_partition_id()).count().select("count").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(tasks) == 8 and max(tasks) < 1000
    assert sorted((p.left.offset, p.right.offset) for p in pairs_from_walk(w).collect()) == \
        sorted((a["o"], b["o"]) for a, b in M.walk_pairs(model_rows, ttl_ms=TTL)[0])


def test_chunk_report(spark, data_dir):
    report = attribution.chunk_report(spark, f"{data_dir}/sf0.001").collect()
    rows = inputs.tagged(spark, f"{data_dir}/sf0.001").dropDuplicates(["side", "partition", "offset"])
    assert {r.device_id: r.row_count for r in report} == {r.device_id: r["count"] for r in rows.groupBy("device_id").count().collect()}
    assert all(1 <= r.tasks <= r.chunks <= r.row_count <= r.tasks * r.max_task_rows for r in report)


def test_batch_plan_stays_in_the_jvm(spark, data_dir):
    plan = attribution.pair_once_ttl(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_times_at_both_ends_of_the_range(spark):
    far = 2 ** 63 - 808
    rows = [("click", 0, 0, "d", -far, None, "cr", "GB"), ("registration", 0, 1, "d", far, 1, None, None),
            ("click", 0, 2, "e", far - 5, None, "cr", "GB"), ("registration", 0, 3, "e", far, 1, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    walked = walk(df, ttl_ms=TTL)
    assert [(p.left.offset, p.right.offset) for p in pairs_from_walk(walked).collect()] == [(2, 3)]
    assert {(r.row.offset, r.reason) for r in unmatched(walked, ttl_ms=TTL).collect()} == {(0, "expired"), (1, "pending")}
    assert [(p.left.offset, p.right.offset) for p in pair_once_timer(df, ttl_ms=TTL).collect()] == [(2, 3)]


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_clicks_that_cannot_pair_are_left_out(spark, bits):
    rng = random.Random(7)
    rows = [("click" if rng.random() < 0.8 else "registration", 0, i, f"dev-{rng.randrange(90)}", rng.randrange(600) * MIN, i, "cr", "GB")
            for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    left = able_to_pair(df, bits=bits)
    found, expected = (sorted(map(str, pairs_from_walk(walk(r, ttl_ms=TTL)).collect())) for r in (left, df))
    assert found == expected
    registered = {r[3] for r in rows if r[0] == "registration"}
    if bits > 64:
        assert {r.offset for r in left.collect()} == {r[2] for r in rows if r[3] in registered}
