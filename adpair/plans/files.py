"""The file variant: attribution from exported feed files.

Export files hold one JSON record per line, one file per collector node and
day.  A line is identified by (file, line_no), which also breaks ordering
ties in the pair-once walk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpair.operators.clean import classify_clicks, classify_gateway, clicks, registrations, set_aside, tagged_union
from adpair.operators.documents import encode, index_action, pair_doc_id
from adpair.operators.pairing import pairs_from_walk, walk
from adpair.plans.attribution import TTL_MS
from adpair.session import scratch_path, stored
from adpair.sinks.index import DEFAULT_INDEX, write_index
from adpair.sinks.quarantine import write_quarantine
from adpair.sources.files import export_text, read_lines

LINE_ID = ["file", "line_no"]
CLICK_EXPORTS, GATEWAY_EXPORTS = "exports/click", "exports/gateway"


def export_lines(spark: SparkSession, root: str, subfolder: str) -> DataFrame:
    """Lines of one export folder: ``file, line_no, text`` (one trailing
    carriage return removed, all else kept)."""
    lines = read_lines(spark, root, subfolder)
    return lines.select(*LINE_ID, export_text(lines).alias("text"))


def text_source(spark: SparkSession, root: str, click_dir: str = CLICK_EXPORTS,
                gateway_dir: str = GATEWAY_EXPORTS) -> DataFrame:
    """Both export folders as text lines, tagged with their feed."""
    c = export_lines(spark, root, click_dir).select(F.lit("click").alias("feed"), "*")
    g = export_lines(spark, root, gateway_dir).select(F.lit("gateway").alias("feed"), "*")
    return c.unionByName(g)


def _classified(spark: SparkSession, root: str, click_dir: str, gateway_dir: str):
    return (classify_clicks(export_lines(spark, root, click_dir)),
            classify_gateway(export_lines(spark, root, gateway_dir)))


def reject_lines(spark: SparkSession, root: str, click_dir: str = CLICK_EXPORTS,
                 gateway_dir: str = GATEWAY_EXPORTS, with_text: bool = False) -> DataFrame:
    c, g = _classified(spark, root, click_dir, gateway_dir)
    text = "text" if with_text else None
    return set_aside(c, "click", LINE_ID, text).unionByName(set_aside(g, "gateway", LINE_ID, text))


def rejects_files(spark: SparkSession, root: str, click_dir: str = CLICK_EXPORTS,
                  gateway_dir: str = GATEWAY_EXPORTS, quarantine: str | None = None) -> DataFrame:
    """Quarantine export lines the file job cannot use, with the reason."""
    path = quarantine or scratch_path(spark, "quarantine-files")
    rows = reject_lines(spark, root, click_dir, gateway_dir, with_text=True)
    return write_quarantine(rows, path).select("feed", *LINE_ID, "reason")


def file_pairs(spark: SparkSession, root: str, click_dir: str = CLICK_EXPORTS,
               gateway_dir: str = GATEWAY_EXPORTS, ttl_ms: int | None = TTL_MS) -> DataFrame:
    """Pairs of the 20-minute rule over export lines, with (file, line_no)
    breaking ordering ties."""
    c, g = _classified(spark, root, click_dir, gateway_dir)
    rows = tagged_union(clicks(c, LINE_ID), registrations(g, LINE_ID), LINE_ID)
    return pairs_from_walk(walk(rows, ttl_ms=ttl_ms, order=("ts",), ties=tuple(LINE_ID)))


class UnusableLine(ValueError):
    """A line that the file job can't use, met in strict mode."""

    def __init__(self, feed: str, file: str, line_no: int, reason: str) -> None:
        super().__init__(f"unusable line in the {feed} feed: {file}, line {line_no}: {reason}")
        self.feed, self.file, self.line_no, self.reason = feed, file, line_no, reason


def attribution_files(spark: SparkSession, root: str, click_dir: str = CLICK_EXPORTS,
                      gateway_dir: str = GATEWAY_EXPORTS, index: str = DEFAULT_INDEX,
                      bulk_path: str | None = None, quarantine: str | None = None,
                      index_options: dict | None = None, on_error: str = "quarantine") -> DataFrame:
    """The file job: read both export folders, quarantine unusable lines,
    pair, encode each attribution as JSON and write it to the index.

    ``index_options`` go to the index writer (for example ``hosts``); without
    them the bulk requests are written as files below ``bulk_path``.  With
    ``on_error="fail"`` no line is set aside: an unusable one stops the job with an
    ``UnusableLine`` error before anything is written.  Returns the attributions:
    ``user_id, creative_id, country, ts``."""
    if on_error == "fail":
        for line in reject_lines(spark, root, click_dir, gateway_dir).take(1):
            raise UnusableLine(line.feed, line.file, line.line_no, line.reason)
    elif on_error != "quarantine":
        raise ValueError(f"unknown on_error {on_error!r}")
    else:
        write_quarantine(reject_lines(spark, root, click_dir, gateway_dir, with_text=True),
                         quarantine or scratch_path(spark, "quarantine-files"))
    p = file_pairs(spark, root, click_dir, gateway_dir)
    doc_id = pair_doc_id(["left.file", "left.line_no"], ["right.file", "right.line_no"])
    docs = p.select(doc_id.alias("doc_id"), F.col("right.user_id").alias("user_id"), F.col("left.creative_id").alias("creative_id"),
                    F.col("left.country").alias("country"), F.col("right.ts").alias("ts"))
    docs = stored(docs, "documents")
    write_index(docs, index, **(index_options or {"path": bulk_path or scratch_path(spark, "index-files")}))
    return docs.drop("doc_id")


def file_index_requests(docs: DataFrame, index: str) -> DataFrame:
    """Bulk request lines for file-job documents (index-assigned ids)."""
    return docs.select(index_action(index, None).alias("action"), encode(docs).alias("source"))
