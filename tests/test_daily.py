"""Daily runs: after each one, the net changes are the pairs of all records so far."""

import random
from collections import Counter
from datetime import date, timedelta

import model as M
from adpair.plans import attribution, daily

TTL, HOUR = 1_200_000, 3_600_000
ROWS = "side string, partition int, offset long, device_id string, ts long, user_id long, creative_id string, country string"
IDS = ("click_partition", "click_offset", "reg_partition", "reg_offset")


def made_up_rows(rng, n):
    """Busy and quiet devices; every row may arrive on any day."""
    rows = []
    for offset in range(n):
        device, hours = rng.choice([("busy", 4), ("busy", 4), ("mixed", 30), ("quiet", 200), ("far", None)])
        ts = rng.choice((-1, 1)) * (2 ** 63 - 1 - rng.randrange(9)) if hours is None else rng.randrange(hours * HOUR)
        click = rng.random() < 0.5
        rows.append(("click" if click else "registration", 0, offset, device, ts, None if click else offset,
                     "cr_1" if click else None, "GB" if click else None))
    return rows


def test_changes_add_up_to_the_pairs_so_far(spark, tmp_path):
    rng = random.Random(5)
    state, seen, net = daily.DailyState(spark, str(tmp_path)), [], Counter()
    actions = Counter()
    for n, size in enumerate((60, 1, 120, 40, 3)):
        day, rows = date(2026, 3, 2) + timedelta(n), [(r[0], n, *r[2:]) for r in made_up_rows(rng, size)]
        frame = spark.createDataFrame(rows + rows[:3], ROWS)
        changes = daily.update(state, day, frame).collect()
        for c in changes:
            actions[c.action] += 1
            net[tuple(c[i] for i in IDS)] += 1 if c.action == "add" else -1
        seen += [dict(side=r[0], p=r[1], o=r[2], device_id=r[3], ts=r[4]) for r in rows]
        pairs, _ = M.walk_pairs(seen, ttl_ms=TTL)
        assert +net == Counter((c["p"], c["o"], r["p"], r["o"]) for c, r in pairs) and min(net.values()) >= 0
        # A finished run is not run again, also by a later session.
        again = daily.update(daily.DailyState(spark, str(tmp_path)), day, frame).collect()
        assert Counter(map(tuple, again)) == Counter(map(tuple, changes))
    assert actions["withdraw"] > 5


def test_days_of_both_topics(spark, data_dir, tmp_path):
    tables = f"{data_dir}/odd"
    changes = daily.attribution_daily_update(spark, tables, str(tmp_path / "state"), index_options={"path": str(tmp_path / "index")})
    held = Counter()
    for c in changes.orderBy("day").collect():
        held[tuple(c)[6:]] += 1 if c.action == "add" else -1
    documents = attribution.attribution_documents(spark, tables).drop("doc_id").collect()
    assert +held == Counter(map(tuple, documents))
    withdrawn = changes.where("action = 'withdraw'").count()
    assert withdrawn == spark.read.text(str(tmp_path / "index-deleted")).where("value like '{\"delete\":%'").count() > 0


def test_only_the_folders_of_affected_days_are_read(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(40).selectExpr("id", "id % 8 as event_day").write.partitionBy("event_day").parquet(path)
    chunks = spark.createDataFrame([(3, "a"), (3, "b"), (5, "a")], "event_day int, device_id string")
    rows = daily.rows_of_days(spark.read.parquet(path), chunks)
    assert {r.event_day for r in rows.collect()} == {3, 5}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "event_day" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
