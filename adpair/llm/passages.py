"""Removal of long repeated passages, found by suffix arrays.

A passage repeats if a string of ``length`` bytes in it also starts elsewhere.
Equal strings hold the same 32-byte anchor, the one with the smallest hash, at
the same place.  Each text is therefore cut into runs of strings that share
an anchor, and only runs with equal anchors are compared:

* runs with equal bytes repeat each other as a whole and need no texts;
* of the others, one copy of each goes into a suffix array per anchor, sorted by
  the first ``length`` bytes.  Equal strings are neighbours there, and the first
  position of each stays where only later copies are to go;
* where very many different runs share an anchor, as around a passage that a
  large share of all documents quotes, their strings are counted by hash
  instead, spread over all tasks.

Defined results:

* texts are UTF-8 bytes, a null text is empty; no match crosses documents;
* matches are judged on the input, and they may overlap, also themselves;
* rows with the same id and text count as one document;
* a text shorter than ``length`` keeps everything; an empty table gives an
  empty result; other columns stay, and columns named like the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpair.llm.frames import batch_with, release_models, schema_with, sorted_groups
from adpair.plans.inputs import table
from adpair.session import stored

ANCHOR = 32
PLACE_BITS = 20
PIECE_BYTES = 1 << 18
ARRAY_BYTES = 1 << 20
MOST_IN_ARRAY = 5000
_PLACE = np.uint64((1 << PLACE_BITS) - 1)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position on."""
    hashes, factor, size = data.astype(np.uint64) + np.uint64(1), _PRIME, 1
    while size < ANCHOR:
        hashes = hashes[:-size] * factor + hashes[size:]
        factor, size = np.multiply(factor, factor), 2 * size
    hashes ^= hashes >> np.uint64(32)
    hashes *= _PRIME
    hashes ^= hashes >> np.uint64(29)
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of each run of strings that share an anchor, the
    anchor's hash, and a digest of the bytes that the run covers.

    ``data`` holds several texts, each ending at one of ``ends``."""
    none = (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.int64),) * 2
    if len(data) < length:
        return none
    hashes = rolling_hashes(data)
    ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (sliding_minimum(ranked, length - ANCHOR + 1) & _PLACE).astype(np.int64)
    inside = np.ones(len(anchors), bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1):end] = False
    strings = np.flatnonzero(inside)
    if not len(strings):
        return none
    own = anchors[strings]
    cuts = np.flatnonzero((own[1:] != own[:-1]) | (strings[1:] != strings[:-1] + 1)) + 1
    first, last = strings[np.r_[0, cuts]], strings[np.r_[cuts - 1, len(strings) - 1]]
    tail = last + length - ANCHOR
    digest = (tail - first).astype(np.uint64)
    for step in range(0, 2 * length, ANCHOR):
        digest = (digest ^ hashes[np.minimum(first + step, tail)]) * _PRIME
        digest ^= digest >> np.uint64(32)
    return first, last, hashes[anchors[first]].view(np.int64), digest.view(np.int64)


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[int, int, bytes]]:
    """(row, offset, bytes): long texts in pieces that share ``length - 1`` bytes."""
    for row, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        for at in range(0, max(1, len(data) - length + 1), PIECE_BYTES):
            yield row, at, data[at:at + PIECE_BYTES + length - 1]


RUNS = "doc_id long, first int, last int, anchor long, digest long"


def _runs(documents: DataFrame, length: int) -> DataFrame:
    def rows(ids: np.ndarray, pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        ends = np.cumsum([len(p[2]) for p in pieces])
        first, last, anchor, digest = anchored_runs(np.frombuffer(b"".join(p[2] for p in pieces), np.uint8), ends, length)
        piece = np.searchsorted(ends, first, side="right")
        shift = np.array([p[1] for p in pieces]) - np.r_[0, ends[:-1]]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[np.array([p[0] for p in pieces])[piece]]), pa.array((first + shift[piece]).astype(np.int32)),
             pa.array((last + shift[piece]).astype(np.int32)), pa.array(anchor), pa.array(digest)],
            ["doc_id", "first", "last", "anchor", "digest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_models()
        for batch in batches:
            ids, held, size = batch.column("doc_id").to_numpy(), [], 0
            for piece in _pieces(batch.column("text"), length):
                if size + len(piece[2]) > PIECE_BYTES + length and held:
                    yield rows(ids, held)
                    held, size = [], 0
                held.append(piece)
                size += len(piece[2])
            if held:
                yield rows(ids, held)

    return documents.select("doc_id", "text").mapInArrow(run, RUNS)


def string_classes(data: np.ndarray, length: int) -> np.ndarray:
    """For each position, its place in the order of suffixes cut at ``length``
    bytes; equal strings have equal places.  Built by doubling from 8 bytes."""
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    packed = np.zeros(len(padded) - 7, np.uint64)
    for k in range(8):
        packed = (packed << np.uint64(8)) | padded[k:len(padded) - 7 + k]
    places, size = np.unique(packed, return_inverse=True)[1], 8
    while size < length:
        step = min(size, length - size)
        pairs = places[:-step] * len(places) + places[step:]
        places, size = np.unique(pairs, return_inverse=True)[1], size + step
    return places[:max(0, len(data) - length + 1)]


def repeated_strings(texts: list[bytes], length: int, earlier_only: bool) -> Iterator[tuple[int, int, int]]:
    """(text, first, last): runs of starts whose strings occur again in
    ``texts``, or with ``earlier_only`` occur before."""
    ends = np.cumsum([len(t) for t in texts])
    places = string_classes(np.frombuffer(b"".join(texts), np.uint8), length)
    inside = np.ones(len(places), bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1):end] = False
    strings = np.flatnonzero(inside)
    if not len(strings):
        return
    order = strings[np.argsort(places[strings], kind="stable")]
    heads = np.flatnonzero(np.r_[True, places[order[1:]] != places[order[:-1]]])
    sizes = np.diff(np.r_[heads, len(order)])
    again = np.repeat(sizes > 1, sizes)
    if earlier_only:
        again[heads] = False
    found = np.sort(order[again])
    if not len(found):
        return
    owner = np.searchsorted(ends, found, side="right")
    cuts = np.flatnonzero((found[1:] != found[:-1] + 1) | (owner[1:] != owner[:-1])) + 1
    begins = np.r_[0, ends[:-1]]
    for a, b in zip(np.r_[0, cuts], np.r_[cuts - 1, len(found) - 1]):
        yield int(owner[a]), int(found[a] - begins[owner[a]]), int(found[b] - begins[owner[b]])


def _bytes_of(runs: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, anchor, first, bytes): what each run covers."""
    wanted = runs.groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "first", "last")).alias("runs"))
    return (wanted.join(documents.select("doc_id", F.encode("text", "UTF-8").alias("data")), "doc_id")
            .select("doc_id", "data", F.explode("runs").alias("run"))
            .select("doc_id", "run.anchor", "run.first",
                    F.substring("data", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + length).alias("bytes")))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    hashes, count = rolling_hashes(data), len(data) - length + 1
    out = np.zeros(count, np.uint64)
    for at in [*range(0, length - ANCHOR, ANCHOR), length - ANCHOR]:
        out = (out ^ hashes[at:at + count]) * _PRIME
        out ^= out >> np.uint64(32)
    return out.view(np.int64)


def _counted(cut: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of all strings that ``cut`` holds twice, by counting their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, first, data in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "first", "bytes"))):
                hashes = string_hashes(np.frombuffer(data, np.uint8), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), doc_id)), pa.array(np.arange(first, first + len(hashes), dtype=np.int32)), pa.array(hashes)],
                    ["doc_id", "start", "string"])

    strings = cut.select("doc_id", "first", "bytes").distinct().mapInArrow(run, "doc_id long, start int, string long")
    place = F.struct("doc_id", "start")
    again = strings.groupBy("string").agg(F.min(place).alias("head"), F.max(place).alias("tail")).where("head != tail")
    found = strings.join(again, "string")
    return (found.where(place != F.col("head")) if keep_first else found).select("doc_id", "start", (F.col("start") + length).alias("end"))


def _compared(cut: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of all strings that ``cut`` holds twice, by suffix arrays."""
    def spans(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        found = [(held[i][0], held[i][1] + a, held[i][1] + b + length)
                 for i, a, b in repeated_strings([t for _, _, t in held], length, keep_first)]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                          ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in sorted_groups(batches, "anchor", 1 << 40):
            rows = dict.fromkeys(zip(*(group.column(c).to_pylist() for c in ("doc_id", "first", "bytes"))))
            held += rows
            size += sum(len(t) for _, _, t in rows)
            if size > ARRAY_BYTES:
                yield spans(held)
                held, size = [], 0
        if held:
            yield spans(held)

    return (cut.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "first")
            .mapInArrow(run, "doc_id long, start int, end int"))


def repeated_spans(documents: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """(doc_id, start, end): byte ranges, which may overlap, of all strings of
    ``length`` bytes that occur elsewhere in ``documents`` (doc_id, text).  With
    ``keep_first`` the first occurrence, by doc_id and place, is left out."""
    alike, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "digest")
    seen = stored(_runs(documents, length).select(
        "*", F.count("*").over(alike).alias("n_alike"), F.count("*").over(same).alias("n_same"),
        F.dense_rank().over(same.orderBy("doc_id", "first")).alias("copy")).where("n_alike > 1")
        .select("*", F.max("copy").over(same).alias("n_copies"), F.count_if(F.col("copy") == 1).over(alike).alias("n_runs")), "runs")
    whole = seen.where("copy > 1" if keep_first else "n_copies > 1")
    spans = whole.select("doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    differ = seen.where("copy = 1 and n_same < n_alike")
    few, many = (_bytes_of(differ.where(c), documents, length) for c in (F.col("n_runs") <= MOST_IN_ARRAY, F.col("n_runs") > MOST_IN_ARRAY))
    spans = spans.unionByName(_compared(few, length, keep_first))
    return spans.unionByName(_counted(many, length, keep_first)) if differ.where(F.col("n_runs") > MOST_IN_ARRAY).head(1) else spans


def remove_repeats(documents: DataFrame, length: int = 200, keep_first: bool = True,
                   whole_characters: bool = False) -> DataFrame:
    """``documents`` with ``kept`` (the bytes left), ``n_removed`` and ``n_spans``
    (removed ranges that do not touch).

    A range may begin or end within a character; ``whole_characters`` removes
    what is left of it too, so that ``kept`` is valid text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, counts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("_spans").to_pylist()):
                data = (text.as_py() or "").encode()
                parts, at, count = [], 0, 0
                for span in sorted(spans or (), key=lambda s: s["start"]):
                    if span["start"] > at or not count:
                        parts.append(data[at:span["start"]])
                        count += 1
                    at = max(at, span["end"])
                parts.append(data[at:])
                if whole_characters:
                    parts = [part.decode("utf-8", "ignore").encode() for part in parts]
                kept.append(b"".join(parts))
                removed.append(len(data) - len(kept[-1]))
                counts.append(count)
            yield batch_with(batch.drop_columns("_spans"), kept=pa.array(kept, pa.binary()), n_removed=pa.array(removed, pa.int64()),
                             n_spans=pa.array(counts, pa.int64()))

    spans = repeated_spans(documents, length, keep_first).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("_spans"))
    schema = schema_with(documents, kept="binary", n_removed="long", n_spans="long")
    return documents.join(spans, "doc_id", "left").select(*documents.columns, "_spans").mapInArrow(run, schema)


def passage_digests(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without any passage of 200 bytes or more
    that occurs twice, as sizes and a digest."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    left = remove_repeats(documents, keep_first=False)
    return left.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
