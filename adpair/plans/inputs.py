"""Loading the input tables and the cleaned feeds every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpair.operators.clean import classify_clicks, classify_gateway, tagged_union
from adpair.sources.topics import decode_records

CLICK_TOPIC, GATEWAY_TOPIC = "click_records", "gateway_records"
CLICK_EXPORT, GATEWAY_EXPORT = "click_lines", "gateway_lines"
INDEX_TABLE = "index_docs"
FEEDS = (("click", CLICK_TOPIC), ("gateway", GATEWAY_TOPIC))


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One input table stored as Parquet below ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def topic(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A dumped topic."""
    return table(spark, tables, name)


def classified_clicks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Click records decoded and classified; copies are not removed here."""
    return classify_clicks(decode_records(records, keep=keep))


def classified_gateway(records: DataFrame, keep: tuple[str, ...] = (), matching_only: bool = False) -> DataFrame:
    return classify_gateway(decode_records(records, keep=keep), matching_only=matching_only)


def tagged(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Eligible clicks and registrations of both topics, one table, tagged by
    side.  Copies of a record are still present; the pair-once walk drops
    them inside its own sort, which saves a separate shuffle."""
    return tagged_records(topic(spark, tables, CLICK_TOPIC), topic(spark, tables, GATEWAY_TOPIC), keep)


def tagged_records(click_records: DataFrame, gateway_records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """As ``tagged``, for records given as tables."""
    c = classified_clicks(click_records, keep).where("eligible")
    g = classified_gateway(gateway_records, keep, matching_only=True).where("eligible")
    cols_c = ["partition", "offset", "device_id", "creative_id", "country", "click_ts", *keep]
    cols_g = ["partition", "offset", "user_id", "device_id", "reg_ts", *keep]
    return tagged_union(c.select(*cols_c), g.select(*cols_g), extra=keep)


def broker_millis(col: str = "timestamp"):
    """A broker timestamp as epoch milliseconds."""
    return F.unix_millis(F.col(col))
