"""The file job as a stream: export files are picked up as they land."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpair.operators.clean import classify_clicks, classify_gateway, clicks, registrations, set_aside, tagged_union
from adpair.sinks.index import DEFAULT_INDEX, write_index
from adpair.sources.files import export_text, lines_of_files
from adpair.streaming.jobs import TTL_MS, WATERMARK_DELAY, documents_of, event_time, start_stateful
from adpair.streaming.pairing import pair_stream, pairs_of

LINE_ID = ("file", "line_no")
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def export_stream(spark: SparkSession, folder: str):
    """Lines of files landing below ``folder``: ``file, line_no, text`` and the time
    at which the file was written, ``landed``.

    Each new file is read whole and split into numbered lines; the
    checkpoint remembers which files were processed."""
    raw = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
           .option("recursiveFileLookup", "true").load(folder)
           .select("path", "content", F.col("modificationTime").alias("landed")))
    lines = lines_of_files(raw, folder)
    return lines.select("file", "line_no", export_text(lines).alias("text"), "landed")


def start_file_quarantine(spark: SparkSession, click_folder: str, gateway_folder: str, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Stream the unusable lines of export files, with reason and text, to a Parquet folder."""
    c, g = classify_clicks(export_stream(spark, click_folder)), classify_gateway(export_stream(spark, gateway_folder))
    rejects = set_aside(c, "click", LINE_ID, "text").unionByName(set_aside(g, "gateway", LINE_ID, "text"))
    return (rejects.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .partitionBy("feed", "reason").trigger(**(trigger or {"availableNow": True})).start())


def start_file_attribution(spark: SparkSession, click_folder: str, gateway_folder: str, checkpoint: str,
                           index: str = DEFAULT_INDEX, index_options: dict | None = None, delay: str = WATERMARK_DELAY,
                           ttl_ms: int = TTL_MS, trigger: dict | None = None) -> StreamingQuery:
    """Clean, pair (20-minute rule, event time, watermark ``delay`` per side)
    and index the attributions of export files as they land.  Unusable lines
    are left to :func:`start_file_quarantine`."""
    c = classify_clicks(export_stream(spark, click_folder))
    g = classify_gateway(export_stream(spark, gateway_folder))
    sides = []
    for rows, ts in ((clicks(c, LINE_ID, ("landed",)), "click_ts"), (registrations(g, LINE_ID, ("landed",)), "reg_ts")):
        # A wrong time far ahead must not carry the watermark along.
        bounded = F.least(event_time(ts), F.col("landed"))
        sides.append(rows.withColumn("event_time", bounded).withWatermark("event_time", delay))
    t = tagged_union(sides[0], sides[1], LINE_ID, extra=("event_time",)).withColumnRenamed("file", "partition") \
        .withColumnRenamed("line_no", "offset")
    out = pair_stream(t, mode="gap", ttl_ms=ttl_ms)

    def write_batch(batch, batch_id):
        write_index(documents_of(pairs_of(batch, partition_type="string")), index, **(index_options or {}))

    return start_stateful(out, out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                          .foreachBatch(write_batch).trigger(**(trigger or {"availableNow": True})))
