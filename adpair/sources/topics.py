"""Queue topics.

A topic is read as rows of ``partition INT, offset BIGINT, key BINARY,
value BINARY, timestamp TIMESTAMP``: the columns Spark's Kafka source
returns, and the layout of a topic dumped to a table.  A record is
identified by (partition, offset); a re-delivered segment repeats whole rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpair.functions.json import utf8_text

RECORD_ID = ("partition", "offset")
SCHEMA = "partition int, offset bigint, key binary, value binary, timestamp timestamp"


def kafka_options(bootstrap_servers: str, topic: str, group_id_prefix: str | None = None,
                  starting_offsets: str | Mapping[int, int] | None = None,
                  extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source reading one topic.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a map from
    partition to offset.  A streaming query resumes from the offsets in its
    checkpoint; the start position applies only to a new checkpoint."""
    import json

    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if isinstance(starting_offsets, Mapping):
        opts["startingOffsets"] = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    elif starting_offsets:
        opts["startingOffsets"] = starting_offsets
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, options: Mapping[str, str], streaming: bool = True) -> DataFrame:
    """Read a topic with Spark's Kafka connector (it must be on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    df = reader.format("kafka").options(**options).load()
    return df.select("partition", "offset", "key", "value", "timestamp")


def distinct_records(records: DataFrame) -> DataFrame:
    """Keep one row per (partition, offset); copies are equal everywhere."""
    return records.dropDuplicates(list(RECORD_ID))


def record_text(value: str = "value") -> Column:
    """A record value as text (UTF-8, invalid bytes replaced); null stays null."""
    return utf8_text(F.col(value))


def decode_records(records: DataFrame, feed: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Record values as text rows: ``[feed,] partition, offset, text[, keep...]``.

    Nothing is trimmed or normalised; a tombstone (null value) gives null text."""
    cols = ([F.lit(feed).alias("feed")] if feed is not None else []) + [
        F.col("partition"), F.col("offset"), record_text().alias("text")] + [F.col(c) for c in keep]
    return records.select(*cols)


def records_from_offsets(records: DataFrame, start: Mapping[int, int] | None) -> DataFrame:
    """Records at or after a start offset per partition.

    Partitions missing from ``start`` begin at their earliest offset.  The
    condition is a plain filter on (partition, offset), so it reaches the
    Parquet scan of a dumped topic as pushed-down predicates."""
    start = dict(start or {})
    if not start:
        return records
    cond = None
    for p, o in sorted(start.items()):
        term = (F.col("partition") == F.lit(int(p))) & (F.col("offset") < F.lit(int(o)))
        cond = term if cond is None else (cond | term)
    return records.where(~cond)
