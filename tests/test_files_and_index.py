"""Export-file reading, the index writer round trip and the index jobs."""

import io
import json
import os
import tempfile
import urllib.error
import urllib.request

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adpair.operators.documents import index_action
from adpair.plans import index
from adpair.plans.files import UnusableLine, attribution_files, text_source
from adpair.sources.topics import kafka_options

DOCUMENT = "user_id bigint, creative_id string, country string, ts bigint"


def test_read_lines_keeps_bom_cr_and_blank_last_line(spark):
    root = tempfile.mkdtemp(prefix="adpair-test-")
    os.makedirs(f"{root}/exports/click/2026-03-02")
    os.makedirs(f"{root}/exports/gateway/2026-03-02")
    with open(f"{root}/exports/click/2026-03-02/node-0.jsonl", "wb") as fh:
        fh.write("﻿{\"a\":1}\n{\"b\":\"é\"}\r\n\n".encode())
    with open(f"{root}/exports/gateway/2026-03-02/node-0.jsonl", "wb") as fh:
        fh.write(b"x\r\r\ny")
    rows = sorted((r.feed, r.file, r.line_no, r.text) for r in text_source(spark, root).collect())
    assert rows == [
        ("click", "exports/click/2026-03-02/node-0.jsonl", 1, "﻿{\"a\":1}"),
        ("click", "exports/click/2026-03-02/node-0.jsonl", 2, "{\"b\":\"é\"}"),
        ("click", "exports/click/2026-03-02/node-0.jsonl", 3, ""),
        ("gateway", "exports/gateway/2026-03-02/node-0.jsonl", 1, "x\r"),
        ("gateway", "exports/gateway/2026-03-02/node-0.jsonl", 2, "y"),
    ]


def test_kafka_options():
    assert kafka_options("broker:9092", "clicks", "job", {0: 5, 2: 7}, {"maxOffsetsPerTrigger": "10"}) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "clicks", "groupIdPrefix": "job",
        "startingOffsets": '{"clicks": {"0": 5, "2": 7}}', "maxOffsetsPerTrigger": "10"}
    assert kafka_options("b", "t", starting_offsets="latest")["startingOffsets"] == "latest"


class FakeIndex:
    """Stands in for ``urlopen``: hosts that fail, load, and refused documents."""

    def __init__(self, down=(), busy=0, refuse=()):
        self.down, self.busy, self.refuse = down, busy, refuse
        self.stored, self.requests = {}, []

    def __call__(self, request, timeout):
        host = request.full_url.removesuffix("/_bulk")
        self.requests.append((host, request.headers.get("Authorization")))
        if host in self.down:
            raise urllib.error.URLError("no answer")
        lines, items = request.data.decode().splitlines(), []
        for action, source in zip(lines[::2], lines[1::2]):
            doc_id = json.loads(action)["index"]["_id"]
            if self.busy:
                self.busy -= 1
                items.append({"index": {"_id": doc_id, "status": 429}})
            elif doc_id in self.refuse:
                items.append({"index": {"_id": doc_id, "status": 400, "error": "mapping"}})
            else:
                self.stored[doc_id] = json.loads(source)
                items.append({"index": {"_id": doc_id, "status": 201}})
        return io.BytesIO(json.dumps({"errors": any(i["index"]["status"] > 299 for i in items), "items": items}).encode())


def test_index_action_line(spark):
    df = spark.createDataFrame([("id-1",)], "doc_id string")
    line = df.select(index_action("attr", F.col("doc_id")).alias("a")).first().a
    assert line == '{"index":{"_index":"attr","_id":"id-1"}}'


def test_merge_is_idempotent(spark):
    existing = spark.createDataFrame([("a", 1, "cr_1", "US", 5), ("b", 2, "cr_2", "GB", 6)],
                                     "doc_id string, user_id bigint, creative_id string, country string, ts bigint")
    new = spark.createDataFrame([("b", 3, "cr_3", "US", 7), ("c", 4, "cr_4", "US", 8)],
                                "doc_id string, user_id bigint, creative_id string, country string, ts bigint")
    once = index.merge_documents(existing, new)
    twice = index.merge_documents(once, new)
    expected = [("a", 1, "cr_1", "US", 5), ("b", 3, "cr_3", "US", 7), ("c", 4, "cr_4", "US", 8)]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_strict_file_job_stops_at_an_unusable_line(spark, tmp_path):
    click = '{"ef_idfdt":"d","creative_id":"cr_1","country":"US","event_timestamp":0}\n'  # invented
    for folder, text in (("click", click), ("gateway", '{"requestPath":"/other"}\n')):
        (tmp_path / "exports" / folder).mkdir(parents=True)
        (tmp_path / "exports" / folder / "a.jsonl").write_text(text)
    assert attribution_files(spark, str(tmp_path), on_error="fail").count() == 0
    (tmp_path / "exports" / "click" / "b.jsonl").write_text(click + "{broken\n")
    with pytest.raises(UnusableLine, match="line 2: malformed") as stopped:
        attribution_files(spark, str(tmp_path), on_error="fail")
    assert (stopped.value.feed, stopped.value.file) == ("click", "exports/click/b.jsonl")
