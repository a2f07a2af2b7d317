"""Cleaning and quarantine: literal cases and the model over whole tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import model as M
from adpair.operators.clean import classify_clicks, classify_gateway
from adpair.plans import feeds

# Made-up payloads for the tests; each changes one thing in a valid sample.
CLICK = '{"ef_idfdt":"dev-1","creative_id":"cr_1","country":"US","event_timestamp":1704067200000}'
CLICK_CASES = [
    (CLICK, None, True),
    ('{"ef_idfdt":"dev-1","creative_id":"cr_1","country":"US","event_timestamp":17040672', None, None),
    ("{'ef_idfdt':'dev-1'}", "malformed", False),
    ("[1]", "malformed", False), ("12", "malformed", False), ("null", "malformed", False),
    ("", "malformed", False), ("   ", "malformed", False), ("true", "malformed", False),
    ("﻿" + CLICK, "malformed", False),
    (CLICK + " trailing text", None, True),
    (CLICK.replace('"country":"US"', '"country":"DE","country":"US"'), None, True),
    (CLICK.replace('"dev-1"', '""'), None, False),
    (CLICK.replace('"ef_idfdt":"dev-1",', ""), "no_device", False),
    (CLICK.replace('"dev-1"', "null"), "no_device", False),
    (CLICK.replace("1704067200000", '"1704067200000"'), None, True),
    (CLICK.replace("1704067200000", '"abc"'), "bad_timestamp", False),
    (CLICK.replace(',"event_timestamp":1704067200000', ""), "bad_timestamp", False),
    (CLICK.replace("1704067200000", "1704067200000.9"), None, True),
    (CLICK.replace('"US"', '"us"'), None, False), (CLICK.replace('"US"', '" US"'), None, False),
    (CLICK.replace('"cr_1"', '"x"'), None, False),
    (CLICK.replace('"cr_1"', "42"), None, True),
    (CLICK.replace('"creative_id":"cr_1",', ""), "no_creative", False),
    (CLICK.replace(',"country":"US"', ""), "no_country", False),
    (CLICK.replace('"cr_1"', '"x"').replace(',"country":"US"', ""), None, False),
]

GATEWAY = ('{"requestPath":"/growAlong/v1/api/common/validSmsCode","responseTime":1704067500000,'
           '"responseData":{"data":{"dataObject":{"id":7,"idfdt":"dev-1"}}}}')
GATEWAY_CASES = [
    (GATEWAY, None, True),
    (GATEWAY.replace("/growAlong", "https://api.example.test/growAlong"), None, True),
    (GATEWAY.replace("validSmsCode", "verifyThirdAccount?v=2"), None, True),
    (GATEWAY.replace("validSmsCode", "other"), None, False),
    (GATEWAY.replace("validSmsCode", "validsmscode"), None, False),
    (GATEWAY.replace('"id":7', '"id":0'), None, False),
    (GATEWAY.replace('"id":7', '"id":-1'), None, False),
    (GATEWAY.replace('"id":7', '"id":"7"'), None, True),
    (GATEWAY.replace('"id":7,', ""), "no_user_id", False),
    (GATEWAY.replace('"id":7', '"id":"abc"'), "no_user_id", False),
    (GATEWAY.replace(',"idfdt":"dev-1"', ""), "no_device", False),
    (GATEWAY.replace('"dev-1"', '""'), None, False),
    (GATEWAY.replace('{"data":{"dataObject":{"id":7,"idfdt":"dev-1"}}}',
                     '"{\\"data\\":{\\"dataObject\\":{\\"id\\":7,\\"idfdt\\":\\"dev-1\\"}}}"'), None, True),
    (GATEWAY.replace('{"dataObject":{"id":7,"idfdt":"dev-1"}}', "{}"), None, False),
    (GATEWAY.replace('{"dataObject":{"id":7,"idfdt":"dev-1"}}', "null"), None, False),
    (GATEWAY.replace('{"dataObject":{"id":7,"idfdt":"dev-1"}}', "[1]"), "bad_envelope", False),
    (GATEWAY.replace('{"id":7,"idfdt":"dev-1"}', '"not json"'), "bad_envelope", False),
    (GATEWAY.replace('"validSmsCode"', '"other"').replace('{"id":7,"idfdt":"dev-1"}', "12"), "bad_envelope", False),
    (GATEWAY.replace('"responseTime":1704067500000', '"responseTime":"n/a"'), "bad_timestamp", False),
    (GATEWAY.replace('"id":7', '"id":9007199254740993'), None, True),
]


def _classify(spark, cases, fn):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(cases)], "offset bigint, text string")
    return {r.offset: r for r in fn(df.withColumn("partition", F.col("offset").cast("int"))).collect()}


@pytest.mark.parametrize("feed", ["click", "gateway"])
def test_literal_cases(spark, feed):
    cases = CLICK_CASES if feed == "click" else GATEWAY_CASES
    got = _classify(spark, cases, classify_clicks if feed == "click" else classify_gateway)
    for i, (text, reason, eligible) in enumerate(cases):
        if eligible is None:
            assert got[i].reason == "malformed"
            continue
        assert (got[i].reason, got[i].eligible) == (reason, eligible), text
        model = M.classify_click(text) if feed == "click" else M.classify_gateway(text)
        assert model[0] == reason, text


def test_big_id_is_exact(spark):
    got = _classify(spark, GATEWAY_CASES, classify_gateway)
    assert got[len(GATEWAY_CASES) - 1].user_id == 9007199254740993


def _model_tables(path):
    c = pd.read_parquet(f"{path}/click_records.parquet").drop_duplicates(["partition", "offset"])
    g = pd.read_parquet(f"{path}/gateway_records.parquet").drop_duplicates(["partition", "offset"])
    rej, cc, rg = {}, {}, {}
    for p, o, v in zip(c.partition, c.offset, c.value):
        if v is None:
            continue
        reason, row = M.classify_click(bytes(v).decode("utf-8", "replace"))
        if reason:
            rej[("click", p, o)] = reason
        if row:
            cc[(p, o)] = row
    for p, o, v in zip(g.partition, g.offset, g.value):
        if v is None:
            continue
        reason, _, row = M.classify_gateway(bytes(v).decode("utf-8", "replace"))
        if reason:
            rej[("gateway", p, o)] = reason
        if row:
            rg[(p, o)] = row
    return rej, cc, rg


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_tables_match_model(spark, data_dir, sf):
    path = f"{data_dir}/{sf}"
    rej, cc, rg = _model_tables(path)
    assert {(r.feed, r.partition, r.offset): r.reason for r in feeds.reject_rows(spark, path).collect()} == rej
    assert {(r.partition, r.offset): (r.device_id, r.creative_id, r.country, r.click_ts)
            for r in feeds.clean_clicks(spark, path).collect()} == cc
    assert {(r.partition, r.offset): (r.user_id, r.device_id, r.reg_ts)
            for r in feeds.clean_registrations(spark, path).collect()} == rg


@pytest.mark.parametrize("number", ["12.70", "1e5", "-0.50", "42", "12345678901234567890"])
def test_numbers_as_device_ids_keep_their_text_on_both_feeds(spark, number):
    whole = GATEWAY.replace('"dev-1"', number)
    leaf = '{"id":7,"idfdt":%s}' % number
    data = '{"dataObject":%s}' % leaf
    as_text = lambda t: '"%s"' % t.replace("\\", "\\\\").replace('"', '\\"')
    texts = [whole, whole.replace(leaf, as_text(leaf)), whole.replace(data, as_text(data.replace(leaf, as_text(leaf))))]
    gateway = classify_gateway(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    clicks = classify_clicks(spark.createDataFrame([(CLICK.replace('"dev-1"', number),)], "text string")).collect()
    assert [r.device_id for r in [*gateway, *clicks]] == [number] * 4
    assert all(r.eligible for r in gateway)
