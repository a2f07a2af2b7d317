"""Cleaning: decode each feed, decide what is eligible, and set aside what
the flow cannot use, with the first reason that applies.

Both feeds are classified by one pass of column expressions.  Each output
row keeps its identity columns (``partition, offset`` for topics, ``file,
line_no`` for exports) and gains the typed fields, ``reason`` (null when the
record is usable) and ``eligible``.  Everything runs in the JVM, so the
decode stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpair.functions.json import (
    is_empty_object_text,
    is_object,
    json_long,
    number_text,
    parse_object,
    parse_whole_object,
)

# Countries whose clicks are attributed, matched exactly (case and spaces count).
ELIGIBLE_COUNTRIES = ("GB", "US")

# Sign-up endpoints of the gateway; a request path qualifies when it contains
# one of them as literal, case-sensitive text.
VALIDATE_CODE = "/growAlong/v1/api/common/validSmsCode"
THIRD_PARTY_LOGIN = "/growAlong/v1/api/common/verifyThirdAccount"
SEND_CODE = "/growAlong/v1/api/common/sendSmsV3"
REGISTRATION_ENDPOINTS = (VALIDATE_CODE, THIRD_PARTY_LOGIN, SEND_CODE)

# Click payload field names.
CLICK_DEVICE, CLICK_CREATIVE, CLICK_COUNTRY, CLICK_TIME = "ef_idfdt", "creative_id", "country", "event_timestamp"
# Gateway payload field names and the envelope path to the user object.
GATEWAY_PATH, GATEWAY_TIME = "requestPath", "responseTime"
ENVELOPE = ("responseData", "data", "dataObject")
USER_ID, USER_DEVICE = "id", "idfdt"

# Reasons for setting a record aside.
MALFORMED = "malformed"
NO_DEVICE = "no_device"
NO_CREATIVE = "no_creative"
NO_COUNTRY = "no_country"
BAD_TIMESTAMP = "bad_timestamp"
BAD_ENVELOPE = "bad_envelope"
NO_USER_ID = "no_user_id"


def _single_parse(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Attach a parsed struct so that it is computed once per row.

    A generator is a barrier the optimizer does not inline through, so later
    filters and projections read the struct instead of re-parsing the text."""
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def classify_clicks(df: DataFrame, text: str = "text",
                    countries: Sequence[str] = ELIGIBLE_COUNTRIES) -> DataFrame:
    """Add ``device_id, creative_id, country, click_ts, reason, eligible``.

    Eligible: a device id that is not empty, a creative id of at least two
    characters (code points), a country in ``countries``, and a numeric
    event time (truncated toward zero, no unit check).  A record with a
    null text gives no row."""
    base_cols = [c for c in df.columns]
    fields = [CLICK_DEVICE, CLICK_CREATIVE, CLICK_COUNTRY, CLICK_TIME]
    df = _single_parse(df.where(F.col(text).isNotNull()), parse_object(F.col(text), fields), "_p")
    p = F.col("_p")
    obj = is_object(p)
    df = df.select("*", obj.alias("_obj"),
                   F.when(obj, number_text(p[CLICK_DEVICE], F.col(text), CLICK_DEVICE)).alias("device_id"),
                   F.when(obj, number_text(p[CLICK_CREATIVE], F.col(text), CLICK_CREATIVE)).alias("creative_id"),
                   F.when(obj, p[CLICK_COUNTRY]).alias("country"),
                   F.when(obj, json_long(p[CLICK_TIME])).alias("click_ts"))
    obj, device, creative, country, ts = (F.col(c) for c in ("_obj", "device_id", "creative_id", "country", "click_ts"))
    long_creative = F.length(creative) >= 2
    kept = F.coalesce((device != "") & long_creative & country.isin(*countries), F.lit(False))
    reason = (F.when(~obj, MALFORMED)
              .when(device.isNull(), NO_DEVICE)
              .when(creative.isNull(), NO_CREATIVE)
              .when(long_creative & country.isNull(), NO_COUNTRY)
              .when(kept & ts.isNull(), BAD_TIMESTAMP))
    return df.select(*base_cols, "device_id", "creative_id", "country", "click_ts",
                     reason.alias("reason"), (obj & kept & ts.isNotNull()).alias("eligible"))


def _unwrap_level(df: DataFrame, text: Column, fields: Sequence[str], name: str, guard: Column) -> DataFrame:
    """Parse one envelope level and record, as plain columns, whether it is an
    object (``{name}_obj``) and a non-empty one (``{name}_ok``)."""
    df = df.select("*", F.when(guard, text).alias(f"{name}_text"),
                   F.explode(F.array(F.when(guard, parse_whole_object(text, fields)))).alias(name))
    t, obj = F.col(f"{name}_text"), F.col(name).isNotNull()
    return df.select(*df.columns,
                     F.coalesce(guard & obj & ~is_empty_object_text(t), F.lit(False)).alias(f"{name}_ok"),
                     F.coalesce(guard & t.isNotNull() & ~F.coalesce(obj, F.lit(False)), F.lit(False)).alias(f"{name}_bad"))


def classify_gateway(df: DataFrame, text: str = "text", endpoints: Sequence[str] = REGISTRATION_ENDPOINTS,
                     matching_only: bool = False) -> DataFrame:
    """Add ``request_path, unwrapped, user_id, device_id, reg_ts, reason, eligible``.

    The user object sits three levels deep; each level may be an object or
    a string whose whole content is one.  ``unwrapped`` is true when all
    three levels are non-empty objects.  Eligible: a matching path, a user
    id above 0, a device id that is not empty, and a numeric response time.
    A record with a null text gives no row.  With ``matching_only``, records of
    other paths give none either, and their envelopes are not read: enough for
    jobs that only want registrations."""
    l1, l2, l3 = ENVELOPE
    base_cols = [c for c in df.columns]
    df = _single_parse(df.where(F.col(text).isNotNull()),
                       parse_object(F.col(text), [GATEWAY_PATH, GATEWAY_TIME, l1]), "_p")
    p, obj = F.col("_p"), F.col("_obj")
    path_ok = F.coalesce(reduce(lambda a, b: a | b, [p[GATEWAY_PATH].contains(e) for e in endpoints]), F.lit(False))
    if matching_only:
        df = df.where(path_ok)
    df = df.select("*", is_object(p).alias("_obj"))
    df = _unwrap_level(df, p[l1], [l2], "_l1", obj)
    df = _unwrap_level(df, F.col("_l1")[l2], [l3], "_l2", F.col("_l1_ok"))
    df = _unwrap_level(df, F.col("_l2")[l3], [USER_ID, USER_DEVICE], "_l3", F.col("_l2_ok"))
    df = df.select("*",
                   p[GATEWAY_PATH].alias("request_path"), F.col("_l3_ok").alias("unwrapped"),
                   F.when(F.col("_l3_ok"), json_long(F.col("_l3")[USER_ID])).alias("user_id"),
                   F.when(F.col("_l3_ok"), number_text(F.col("_l3")[USER_DEVICE], F.col(text), USER_DEVICE)).alias("device_id"),
                   F.when(obj, json_long(p[GATEWAY_TIME])).alias("reg_ts"),
                   (F.col("_l3_ok") & path_ok).alias("_target"),
                   (F.col("_l1_bad") | F.col("_l2_bad") | F.col("_l3_bad")).alias("_bad_envelope"))
    user_id, device, reg_ts, target = F.col("user_id"), F.col("device_id"), F.col("reg_ts"), F.col("_target")
    kept = F.coalesce(target & (user_id > 0) & (device != ""), F.lit(False))
    reason = (F.when(~obj, MALFORMED)
              .when(F.col("_bad_envelope"), BAD_ENVELOPE)
              .when(target & user_id.isNull(), NO_USER_ID)
              .when(target & device.isNull(), NO_DEVICE)
              .when(kept & reg_ts.isNull(), BAD_TIMESTAMP))
    return df.select(*base_cols, "request_path", "unwrapped", "user_id", "device_id", "reg_ts",
                     reason.alias("reason"), (kept & reg_ts.isNotNull()).alias("eligible"))


def clicks(classified: DataFrame, ids: Sequence[str] = ("partition", "offset"),
           extra: Sequence[str] = ()) -> DataFrame:
    """Eligible clicks: ids, ``device_id, creative_id, country, click_ts``."""
    return classified.where("eligible").select(*ids, "device_id", "creative_id", "country", "click_ts", *extra)


def registrations(classified: DataFrame, ids: Sequence[str] = ("partition", "offset"),
                  extra: Sequence[str] = ()) -> DataFrame:
    """Eligible registrations: ids, ``user_id, device_id, reg_ts``."""
    return classified.where("eligible").select(*ids, "user_id", "device_id", "reg_ts", *extra)


def set_aside(classified: DataFrame, feed: str, ids: Sequence[str] = ("partition", "offset"),
              text: str | None = None) -> DataFrame:
    """Records the flow cannot use: ``feed``, ids, ``reason`` [, text]."""
    cols = [F.lit(feed).alias("feed"), *ids, "reason"] + ([F.col(text)] if text else [])
    return classified.where(F.col("reason").isNotNull()).select(*cols)


def tagged_union(click_rows: DataFrame, registration_rows: DataFrame,
                 ids: Sequence[str] = ("partition", "offset"), extra: Sequence[str] = ()) -> DataFrame:
    """Eligible clicks and registrations in one table keyed by device id.

    Columns: ``side`` ('click' or 'registration'), ids, ``device_id, ts,
    user_id, creative_id, country`` and any ``extra`` columns present on both
    inputs.  A union is a narrow operation: no shuffle."""
    c = click_rows.select(F.lit("click").alias("side"), *ids, "device_id", F.col("click_ts").alias("ts"),
                          F.lit(None).cast("bigint").alias("user_id"), "creative_id", "country", *extra)
    r = registration_rows.select(F.lit("registration").alias("side"), *ids, "device_id",
                                 F.col("reg_ts").alias("ts"), "user_id",
                                 F.lit(None).cast("string").alias("creative_id"),
                                 F.lit(None).cast("string").alias("country"), *extra)
    return c.unionByName(r)
