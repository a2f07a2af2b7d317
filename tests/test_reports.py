"""What the batch jobs return, against the same reports in plain Python."""

import json
from collections import Counter, defaultdict

import pandas as pd
import pytest

import model as M
from adpair.plans import attribution, feeds, index

TTL, HOUR, DAY = 1_200_000, 3_600_000, 86_400_000


def bag(df):
    return Counter(tuple(r) for r in df.collect())


class World:
    """The input tables and their attributions, worked out row by row."""

    def __init__(self, path):
        self.path = path
        self.raw = {feed: pd.read_parquet(f"{path}/{name}.parquet").drop_duplicates(["partition", "offset"])
                    for feed, name in (("click", "click_records"), ("gateway", "gateway_records"))}
        self.texts, self.broker = {}, {}
        for feed, t in self.raw.items():
            ms = (t.timestamp.dt.tz_localize(None) - pd.Timestamp(0)) // pd.Timedelta("1ms")
            for p, o, v, at in zip(t.partition, t.offset, t.value, ms):
                self.texts[feed, p, o] = None if v is None else bytes(v).decode("utf-8", "replace")
                self.broker[feed, p, o] = at
        self.reasons, self.users, self.rows = {}, {}, []
        for (feed, p, o), text in self.texts.items():
            if text is None:
                continue
            if feed == "click":
                reason, row = M.classify_click(text)
                self.add("click", p, o, row and dict(device_id=row[0], creative_id=row[1], country=row[2], ts=row[3]))
            else:
                reason, user, row = M.classify_gateway(text)
                if user:
                    self.users[p, o] = user
                self.add("registration", p, o, row and dict(user_id=row[0], device_id=row[1], ts=row[2]))
            if reason:
                self.reasons[feed, p, o] = reason
        self.clicks, self.regs = ([r for r in self.rows if r["side"] == s] for s in ("click", "registration"))
        self.pairs, self.pending = M.walk_pairs(self.rows, ttl_ms=TTL)
        self.docs = [(f"c{c['p']}:{c['o']}-g{r['p']}:{r['o']}", r["user_id"], c["creative_id"], c["country"], r["ts"]) for c, r in self.pairs]
        self.index = list(pd.read_parquet(f"{path}/index_docs.parquet").itertuples(index=False, name=None))

    def add(self, side, p, o, row):
        if row:
            self.rows.append(dict(side=side, p=p, o=o, **row))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, data_dir):
    return World(f"{data_dir}/{request.param}")


def test_feeds(spark, world):
    w = world
    assert bag(feeds.record_decode(spark, w.path)) == Counter((*k, t) for k, t in w.texts.items())
    gate = {k: M.leading_object(t) is not None for k, t in w.texts.items() if t is not None}
    assert bag(feeds.json_gate(spark, w.path)) == Counter((*k, ok) for k, ok in gate.items())
    assert bag(feeds.envelope_unwrap(spark, w.path)) == Counter((*k, *u) for k, u in w.users.items())
    assert bag(feeds.rejects(spark, w.path)) == Counter((*k, r) for k, r in w.reasons.items())
    assert bag(feeds.reject_reason_counts(spark, w.path)) == Counter(
        (*k, n) for k, n in Counter((k[0], r) for k, r in w.reasons.items()).items())
    union = feeds.tagged_union_rows(spark, w.path).select("side", "partition", "offset", "device_id", "ts")
    assert bag(union) == Counter((r["side"], r["p"], r["o"], r["device_id"], r["ts"]) for r in w.rows)


def test_topic_positions_and_copies(spark, world):
    w = world
    start = {0: 20, 3: 5}
    read = feeds.topic_read_from_offsets(spark, w.path, start).select("partition", "offset")
    assert bag(read) == Counter(k[1:] for k in w.texts if k[0] == "click" and k[2] >= start.get(k[1], 0))
    expected = Counter()
    for (feed, p), own in pd.Series(w.texts).groupby(level=[0, 1]):
        offsets = own.index.get_level_values(2)
        expected[feed, p, len(own), int(own.isna().sum()), offsets.min(), offsets.max()] += 1
    assert bag(feeds.partition_offsets(spark, w.path).drop("first_time", "last_time")) == expected
    groups = defaultdict(list)
    for feed, t in w.raw.items():
        for p, o, v, at in zip(t.partition, t.offset, t.value, t.timestamp):
            if v is not None:
                groups[feed, bytes(v)].append((at, p, o))
    copies = Counter((feed, *r[1:], *min(g)[1:]) for (feed, _), g in groups.items() for r in g if r != min(g))
    assert bag(feeds.retry_copies(spark, w.path)) == copies


def test_devices(spark, world):
    w = world
    clicks, regs = (Counter(r["device_id"] for r in rows) for rows in (w.clicks, w.regs))
    order = sorted(clicks | regs, key=lambda d: (-clicks[d] - regs[d], d.encode()))[:20]
    assert [tuple(r) for r in feeds.hot_devices(spark, w.path).orderBy("rank").collect()] == [
        (i + 1, d, clicks[d], regs[d]) for i, d in enumerate(order)]
    users = defaultdict(set)
    for r in w.regs:
        users[r["device_id"]].add(r["user_id"])
    assert bag(feeds.shared_devices(spark, w.path)) == Counter((d, len(u), regs[d]) for d, u in users.items() if len(u) > 1)
    lower, spelled = defaultdict(Counter), defaultdict(set)
    for side, counts in (("c", clicks), ("r", regs)):
        for d, n in counts.items():
            key = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in d)
            lower[key][side] += n
            spelled[key].add(d)
    conflicts = Counter((k, n["c"], n["r"]) for k, n in lower.items()
                        if n["c"] and n["r"] and not any(clicks[d] and regs[d] for d in spelled[k]))
    assert bag(feeds.device_case_conflicts(spark, w.path)) == conflicts
    exact = defaultdict(set)
    for r in w.clicks:
        exact[r["creative_id"]].add(r["device_id"])
    found = feeds.distinct_devices_approx(spark, w.path).collect()
    assert {r.creative_id for r in found} == set(exact)
    assert all(abs(r.devices - len(exact[r.creative_id])) <= 1 + 0.1 * len(exact[r.creative_id]) for r in found)
    late = Counter()
    for r in w.rows:
        feed = "click" if r["side"] == "click" else "gateway"
        ms = w.broker[feed, r["p"], r["o"]] - r["ts"]
        late[feed, next(n for n, lo, hi in feeds.LATENESS_BUCKETS if (lo is None or ms >= lo) and (hi is None or ms < hi))] += 1
    assert bag(feeds.feed_lateness(spark, w.path)) == Counter((*k, n) for k, n in late.items())


def test_account_clusters(spark, world):
    users = {u for u, _ in world.users.values() if u and u > 0}
    root, devices = {u: u for u in users}, defaultdict(set)
    for u, d in world.users.values():
        if u in users and d and d != feeds.NO_DEVICE_ID:
            devices[d].add(u)
    for _ in users:
        before = dict(root)
        for own in devices.values():
            least = min(root[u] for u in own)
            root |= dict.fromkeys(own, least)
        if root == before:
            break
    sizes, held = Counter(root.values()), Counter(root[min(own)] for own in devices.values())
    assert bag(feeds.account_clusters(spark, world.path)) == Counter((u, r, sizes[r], held[r]) for u, r in root.items())


def test_documents(spark, world):
    w = world
    for job in (attribution.attribution_backfill, index.index_sink_roundtrip):
        assert bag(job(spark, w.path)) == Counter(w.docs)
    encoded = attribution.json_encode(spark, w.path).collect()
    assert Counter(tuple(json.loads(r.doc)[c] for c in ("user_id", "creative_id", "country", "ts")) for r in encoded) == Counter(d[1:] for d in w.docs)
    actions = {json.loads(r.action)["index"]["_id"]: json.loads(r.source) for r in attribution.index_actions(spark, w.path).collect()}
    assert actions == {d[0]: dict(zip(("user_id", "creative_id", "country", "ts"), d[1:])) for d in w.docs}
    merged = {d[0]: tuple(d[:5]) for d in w.index} | {d[0]: d for d in w.docs}
    assert bag(index.index_upsert(spark, w.path)) == Counter(merged.values())


def test_what_was_not_paired(spark, world):
    w = world
    paired = {(r["side"], r["p"], r["o"]) for pair in w.pairs for r in pair}
    left = Counter((r["side"], r["p"], r["o"]) for r in w.rows if (r["side"], r["p"], r["o"]) not in paired)
    assert bag(attribution.unmatched_records(spark, w.path).select("side", "partition", "offset")) == left
    organic = attribution.organic_registrations(spark, w.path).select("partition", "offset")
    assert bag(organic) == Counter(k[1:] for k in left if k[0] == "registration")
    pending = attribution.pending_state(spark, w.path).select("device_id", "side", "partition", "offset")
    assert bag(pending) == Counter((d, r["side"], r["p"], r["o"]) for d, r in w.pending.items())


def test_reports_in_another_time_zone(spark, world):
    w = world
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hourly, daily = bag(attribution.send_time_profile(spark, w.path)), bag(attribution.attribution_counts_daily(spark, w.path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    hours, days = defaultdict(list), defaultdict(list)
    for _, user, creative, country, ts in w.docs:
        hours[country, ts % DAY // HOUR].append(user)
        days[(pd.Timestamp(0) + pd.Timedelta(days=ts // DAY)).date(), creative, country].append(user)
    for found, groups in ((hourly, hours), (daily, days)):
        assert found == Counter((*k, len(u), len(set(u))) for k, u in groups.items())


def test_rates_and_modes(spark, world):
    w = world
    modes = {"none": M.walk_pairs(w.rows)[0], "gap": w.pairs, "timer": M.walk_pairs(w.rows, ttl_ms=TTL, timer=True)[0]}
    assert bag(attribution.expiry_mode_counts(spark, w.path)) == Counter((m, len(p)) for m, p in modes.items())
    clicks, hits = (Counter(r["creative_id"] for r in rows) for rows in (w.clicks, [c for c, _ in w.pairs]))
    assert bag(attribution.creative_match_rate(spark, w.path)) == Counter((c, n, hits[c], hits[c] / n) for c, n in clicks.items())
    gaps = defaultdict(list)
    for c, r in w.pairs:
        gaps[c["country"]].append(r["ts"] - c["ts"])
    for r in attribution.time_to_register_quantiles(spark, w.path).collect():
        own = sorted(gaps.pop(r.country))
        assert r.pairs == len(own) and r.p50_ms == own[(len(own) + 1) // 2 - 1] and r.p90_ms in own
    assert not gaps


def test_audience_and_schedule(spark, world):
    docs = [tuple(d[1:5]) for d in world.index] + [d[1:] for d in world.docs]
    latest = {}
    for user, creative, country, ts in sorted(docs, key=lambda d: (-d[3], d[1].encode(), d[2].encode())):
        latest.setdefault(user, (user, creative, country, ts))
    assert bag(index.promo_audience(spark, world.path)) == Counter(latest.values())
    users = defaultdict(set)
    for user, _, country, ts in docs:
        users[country, ts % DAY // HOUR].add(user)
    hour = {c: min((-len(u), h) for (country, h), u in users.items() if country == c)[1] for c, _ in users}
    assert bag(index.promo_schedule(spark, world.path)) == Counter((*d[:3], hour[d[2]]) for d in latest.values())


def test_cutover_and_credit(spark, world):
    w = world
    arrival = [r | {"ts": w.broker["click" if r["side"] == "click" else "gateway", r["p"], r["o"]]} for r in w.rows]
    old, new = ({(r["p"], r["o"]): (c["creative_id"], c["country"]) for c, r in pairs} for pairs in (M.walk_pairs(arrival)[0], w.pairs))
    expected = Counter()
    for key in old.keys() | new.keys():
        a, b = old.get(key, (None, None)), new.get(key, (None, None))
        change = "lost" if key not in new else "gained" if key not in old else "same" if a == b else "changed"
        expected[(*key, *a, *b, change)] += 1
    assert bag(attribution.cutover_diff(spark, w.path).drop("user_id", "reg_ts")) == expected

    credit = defaultdict(lambda: [0, 0.0, 0, 0])
    firsts = {}
    for r in sorted(w.regs, key=lambda r: (r["ts"], r["p"], r["o"])):
        firsts.setdefault(r["user_id"], r)
    for r in firsts.values():
        touches = {(c["ts"], c["creative_id"]) for c in w.clicks if c["device_id"] == r["device_id"] and r["ts"] - TTL <= c["ts"] <= r["ts"]}
        for creative, n in Counter(c for _, c in touches).items():
            own = credit[creative]
            own[0] += 1
            own[1] += n / len(touches)
            own[2] += min(touches)[1] == creative
            own[3] += min(touches, key=lambda t: (-t[0], t[1]))[1] == creative
    found = {r.creative_id: list(r)[1:] for r in attribution.multi_touch_credit(spark, w.path).collect()}
    assert found.keys() == credit.keys()
    assert all(found[c] == pytest.approx(v) for c, v in credit.items())


def test_signup_funnel(spark, world):
    calls = defaultdict(list)
    for (feed, p, o), text in world.texts.items():
        if feed == "gateway" and (p, o) in world.users and world.users[p, o][1]:
            record = M.leading_object(text)
            path, ts = M.as_text(record.get("requestPath")), M.as_long(record.get("responseTime"))
            if path and ts is not None:
                calls[world.users[p, o][1]].append((ts, path, (world.users[p, o][0] or 0) > 0))
    steps = defaultdict(lambda: [set(), set(), set(), set()])
    for c in world.clicks:
        device, end = c["device_id"], c["ts"] + TTL
        own = [call for call in calls[device] if c["ts"] <= call[0] <= end]
        sent = [ts for ts, path, _ in own if M.ENDPOINTS[2] in path]
        entered = any(known and M.ENDPOINTS[0] in path and ts >= min(sent, default=end + 1) for ts, path, known in own)
        other = any(known and M.ENDPOINTS[1] in path for _, path, known in own)
        for devices, reached in zip(steps[c["creative_id"]], (True, sent, entered, other)):
            if reached:
                devices.add(device)
    expected = Counter((creative, *map(len, own)) for creative, own in steps.items())
    assert bag(attribution.signup_funnel(spark, world.path)) == expected


def test_bursts(spark, world):
    times, expected = defaultdict(list), Counter()
    for r in world.rows:
        times[r["device_id"]].append(r["ts"])
    for device, own in times.items():
        bursts = []
        for ts in sorted(own):
            if not bursts or ts - bursts[-1][-1] > TTL:
                bursts.append([])
            bursts[-1].append(ts)
        expected.update((device, n, b[0], b[-1], len(b)) for n, b in enumerate(bursts, 1))
    assert bag(attribution.timer_burst_report(spark, world.path)) == expected


def test_returning_users(spark, world):
    known = {}
    for user, ts in [(r["user_id"], r["ts"]) for r in world.regs] + [(row[1], row[4]) for row in world.index]:
        known[user] = min(ts, known.get(user, ts))
    expected = Counter((*d, known[d[1]]) for d in world.docs if d[4] - known[d[1]] > TTL)
    assert bag(index.returning_user_attributions(spark, world.path)) == expected


def test_nothing_set_aside_and_no_pairs(spark, tmp_path):
    # Invented records: one usable click, and a gateway call that is no registration.
    click = '{"ef_idfdt":"d","creative_id":"cr_1","country":"US","event_timestamp":0}'
    for name, value in (("click_records", click), ("gateway_records", '{"requestPath":"/other"}')):
        spark.createDataFrame([(0, 0, None, bytearray(value.encode()), pd.Timestamp(0).to_pydatetime())],
                              "partition int, offset bigint, key binary, value binary, timestamp timestamp").write.parquet(f"{tmp_path}/{name}.parquet")
    path = str(tmp_path)
    assert feeds.rejects(spark, path).count() == 0
    assert bag(attribution.expiry_mode_counts(spark, path)) == Counter([("none", 0), ("gap", 0), ("timer", 0)])
    assert index.index_sink_roundtrip(spark, path).count() == 0
