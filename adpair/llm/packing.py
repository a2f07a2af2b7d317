"""Packing documents into token sequences of one length by minimum bin slack.

A document's full windows are sequences of their own.  What remains of each
document is shorter than a window, so a block of documents comes down to how
many remainders there are of each length.  For every sequence a subset-sum over
a bitset finds the lengths that fill it best beside the longest one left, and
walking back through the bitset's layers tells how many of each it takes.  Where
no set of whole remainders fills a sequence, one of them is cut to fit.

Partitions are packed apart and block by block, so nothing is shuffled or sent to
the driver, and a lost task repeats only its own partition.  Its last tokens, fewer
than a window, go into sequences whose lengths are powers of two and need no padding.

Defined results:

* a null or empty text is a document of its end token alone; repeated rows are
  documents of their own; an empty table gives an empty result;
* texts of any length are encoded whole; other input columns are left out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpair.llm.bpe import WORD, vocabulary
from adpair.plans.inputs import table

WINDOW = 1024
BLOCK_TOKENS = 4_000_000
Piece = tuple[int, int, int]  # document (its place in the block), first token, number of tokens


def token_bytes(df: DataFrame, tokenizer_file: str, text: str = "text", end: int = 0) -> DataFrame:
    """``doc_id`` and ``tokens``: the ids of ``text`` and then ``end``, as
    little-endian unsigned 32-bit numbers.

    The ids of the tokenizer file must follow the order of its merges, as those of
    byte-level vocabularies do."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = df.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, added, _ = vocabulary(definition.value)
        bpe = tiktoken.Encoding("file", pat_str=WORD.pattern, mergeable_ranks=ids, special_tokens=added)
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            tokens = [bpe.encode_to_numpy(t, allowed_special="all").astype("<u4").tobytes() + last
                      for t in pc.fill_null(batch.column(1), "").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    return df.select("doc_id", text).mapInArrow(encode, f"doc_id {df.schema['doc_id'].dataType.simpleString()}, tokens binary")


def best_fill(counts: list[int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to put into one sequence, the longest that
    fits among them, so that the fewest of its ``capacity`` tokens stay free.
    ``counts[n]`` pieces of length n are there."""
    lengths = [n for n in range(min(capacity, len(counts) - 1), 0, -1) if counts[n]]
    if not lengths:
        return {}
    room = capacity - lengths[0]
    reached, within, layers = 1, (2 << room) - 1, []
    for length in lengths:
        if reached >> room & 1:
            break
        if length > room:
            continue
        layers.append((length, reached))
        for _ in range(min(counts[length] - (length == lengths[0]), room // length)):
            reached |= reached << length & within
    filled, taken = reached.bit_length() - 1, {lengths[0]: 1}
    for length, before in reversed(layers):
        while not before >> filled & 1:
            filled -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Packer:
    """The pieces of one partition that wait for a sequence, by length."""

    def __init__(self, window: int) -> None:
        self.window, self.total = window, 0
        self.waiting: list[list[Piece]] = [[] for _ in range(window + 1)]
        self.counts = [0] * (window + 1)

    def add(self, piece: Piece) -> None:
        self.waiting[piece[2]].append(piece)
        self.counts[piece[2]] += 1
        self.total += piece[2]

    def take(self, length: int) -> Piece:
        self.counts[length] -= 1
        self.total -= length
        return self.waiting[length].pop()

    def sequences(self, last: bool) -> Iterator[list[Piece]]:
        """Full sequences until fewer tokens than a window are left, and with
        ``last`` those too."""
        while self.total >= self.window or last and self.total:
            capacity = self.window if self.total >= self.window else 1 << self.total.bit_length() - 1
            taken = best_fill(self.counts, capacity)
            free = capacity - sum(length * n for length, n in taken.items())
            times = 1 if free else min(self.counts[length] // n for length, n in taken.items())
            for _ in range(times if capacity == self.window else 1):
                sequence = [self.take(length) for length, n in taken.items() for _ in range(n)]
                if free:
                    # Every piece left is longer than the room: a shorter one would be in.
                    document, start, length = self.take(max(n for n, count in enumerate(self.counts) if count))
                    sequence.append((document, start, free))
                    self.add((document, start + free, length - free))
                yield sequence


PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


def pack_sequences(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` (doc_id, tokens as ``token_bytes`` gives them) cut into pieces,
    one row each: ``start`` and ``length`` in its document of ``doc_tokens``, its
    ``sequence_id``, its ``offset`` there and its own ``tokens``.

    Sequences hold ``window`` tokens, except the last ones of a partition, whose
    lengths are powers of two.  The rows of a sequence follow each other."""
    schema = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, next_id = Packer(window), TaskContext.get().partitionId() << 40
        ids: list = []
        tokens: list[bytes] = []
        kind = None

        def laid(last: bool) -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            full = [[(d, at, window)] for d in range(fresh, len(ids)) for at in range(0, len(tokens[d]) // 4 - window + 1, window)]
            for d in range(fresh, len(ids)):
                if rest := len(tokens[d]) // 4 % window:
                    packer.add((d, len(tokens[d]) // 4 - rest, rest))
            for sequence in (*full, *packer.sequences(last)):
                offset = 0
                for d, start, length in sequence:
                    rows.append((ids[d], start, length, len(tokens[d]) // 4, next_id, offset, tokens[d][4 * start:4 * (start + length)]))
                    offset += length
                next_id += 1
            columns = list(zip(*rows)) or [()] * 7
            kinds = [kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])

        def kept() -> None:
            """Forget all documents but those with pieces that still wait."""
            nonlocal ids, tokens
            pieces = [piece for waiting in packer.waiting for piece in waiting]
            place = {d: i for i, d in enumerate(sorted({d for d, _, _ in pieces}))}
            ids, tokens = [ids[d] for d in place], [tokens[d] for d in place]
            packer.waiting = [[(place[d], start, length) for d, start, length in waiting] for waiting in packer.waiting]

        fresh = held = 0
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                tokens.append(own)
                held += len(own) // 4
                if held >= BLOCK_TOKENS:
                    yield laid(False)
                    kept()
                    fresh, held = len(ids), 0
        if ids:
            yield laid(True)

    return documents.select("doc_id", "tokens").mapInArrow(run, f"doc_id {schema}, {PIECES}")


def packed_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document in training sequences of 1024 tokens, one row per piece, with
    a checksum of the piece's ids to compare runs by."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_sequences(token_bytes(table(spark, tables, "documents"), path))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
