"""Language identification by a byte convolutional network.

Filters of several widths slide over the bytes of fixed-length windows; their
largest responses feed a softmax over the languages.  The network is trained
in numpy on a bounded sample of labelled texts and applied to every window of
every text in batches.

Defined results:

* a null text, or one without any letter, is ``und`` with score 0;
* a text of any length is read whole: its score is the mean probability of the
  chosen language over all its windows, weighted by their bytes; of languages
  with equal scores the first in alphabetical order is chosen;
* without any labelled text no language is known, and every text is ``und``;
* given ``KnownText``, so is a text unlike all labelled ones, with score 0: the
  network has to choose one of its languages and can be sure of a wrong one;
* rows and extra columns stay; columns named like the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpair.llm.frames import batch_with, hashed_sample, release_models, schema_with
from adpair.plans.inputs import table

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
BATCH_WINDOWS = 2048
SHORT = 64


@dataclass(frozen=True)
class ByteNetwork:
    """``filters[i]``: (width, 256, n) weights of the filters of one width;
    ``bias`` for all filters; ``weights`` and ``offset`` of the softmax."""

    labels: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Per width, what each filter answers at each position: (n, positions, filters)."""
        for taps in self.filters:
            places = windows.shape[1] - len(taps) + 1
            yield sum(tap[windows[:, k:k + places]] for k, tap in enumerate(taps))

    def pair_tables(self) -> list[list[np.ndarray]]:
        """The filters with neighbouring bytes looked up as one 16-bit number."""
        return [[(taps[k][:, None] + taps[k + 1][None]).reshape(65536, -1) if k + 1 < len(taps) else taps[k]
                 for k in range(0, len(taps), 2)] for taps in self.filters]

    def probabilities(self, windows: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        doubled = windows[:, :-1].astype(np.uint16) * 256 + windows[:, 1:]
        pooled = []
        for taps, tables in zip(self.filters, pairs):
            places = windows.shape[1] - len(taps) + 1
            found = None
            for i, rows in enumerate(tables):
                at = (doubled if len(rows) == 65536 else windows)[:, 2 * i:2 * i + places]
                found = rows.take(at, axis=0) if found is None else np.add(found, rows.take(at, axis=0), out=found)
            pooled.append(found.max(axis=1))
        return softmax(np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0) @ self.weights + self.offset)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(texts: Sequence[str], languages: Sequence[str], filters: int = 8, epochs: int = 8,
                  windows_per_text: int = 4, seed: int = 7) -> ByteNetwork:
    """Fit to windows drawn from ``texts``; a quarter of them is cut short, so
    that short texts are known too.  Adam with cross-entropy loss."""
    rng = np.random.default_rng(seed)
    labels = tuple(sorted(set(languages)))
    if not labels:
        return ByteNetwork((), (), *(np.zeros(0, np.float32) for _ in range(3)))
    drawn, wanted = [], []
    for text, language in zip(texts, languages):
        data = np.frombuffer(text.encode(), np.uint8)
        for _ in range(windows_per_text if len(data) > WINDOW else 1):
            start = int(rng.integers(0, max(1, len(data) - WINDOW + 1)))
            size = int(rng.integers(8, WINDOW)) if rng.random() < 0.25 else WINDOW
            piece = data[start:start + size]
            drawn.append(np.pad(piece, (0, WINDOW - len(piece))))
            wanted.append(labels.index(language))
    windows, wanted = np.array(drawn), np.array(wanted)
    taps = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
    n = filters * len(WIDTHS)
    rest = [np.zeros(n, np.float32), rng.normal(0, 0.1, (n, len(labels))).astype(np.float32), np.zeros(len(labels), np.float32)]
    params = [*taps, *rest]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
            batch, step = windows[at], step + 1
            net = ByteNetwork(labels, tuple(params[:len(WIDTHS)]), *params[len(WIDTHS):])
            best, pooled = [], []
            for found in net.responses(batch):
                best.append(found.argmax(axis=1))
                pooled.append(np.take_along_axis(found, best[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, axis=1) + net.bias, 0)
            error = softmax(hidden @ net.weights + net.offset)
            error[np.arange(len(at)), wanted[at]] -= 1
            error /= len(at)
            back = (error @ net.weights.T) * (hidden > 0)
            slopes = []
            for i, w in enumerate(WIDTHS):
                slope, own = np.zeros_like(params[i]), back[:, i * filters:(i + 1) * filters]
                for k in range(w):
                    seen = np.take_along_axis(batch, best[i] + k, axis=1)
                    np.add.at(slope[k], (seen, np.arange(filters)[None]), own)
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for p, g, (m, v) in zip(params, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(labels, tuple(params[:len(WIDTHS)]), *params[len(WIDTHS):])


def labelled_sample(labelled: DataFrame, per_language: int = 500, excerpt: int = 2000,
                    text: str = "text", language: str = "lang", key: str = "doc_id") -> tuple[list[str], list[str]]:
    """About ``per_language`` excerpts a language, each from a random place of a
    text chosen by the hash of its key.  This is all that training sees."""
    order = F.xxhash64(F.col(key).cast("string"))
    known = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(language).isNotNull())
    rows = hashed_sample(known.select(F.col(language).alias("language"), order.alias("order"), F.col(text).alias("text")),
                         per_language, "order", "language")
    start = F.lit(1) + F.pmod(F.shiftright("order", 8), F.greatest(F.lit(1), F.length("text") - excerpt + 1)).cast("int")
    found = rows.select("language", "order", F.substring(F.col("text"), start, F.lit(excerpt)).alias("excerpt")).collect()
    found.sort(key=lambda r: (r.order, r.language, r.excerpt))
    return [r.excerpt for r in found], [r.language for r in found]


def _predict(texts: pa.Array, net: ByteNetwork, pairs: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the language and its score, per text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    sizes = np.diff(offsets)
    count = np.maximum(1, -(-sizes // WINDOW))
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = offsets[:-1][owner] + place * WINDOW
    sizes = np.clip(offsets[1:][owner] - starts, 0, WINDOW)
    total = np.zeros((len(texts), len(net.labels)))
    for i in range(0, len(owner), BATCH_WINDOWS):
        part = slice(i, i + BATCH_WINDOWS)
        at = starts[part, None] + np.arange(WINDOW)
        inside = np.arange(WINDOW) < sizes[part, None]
        windows = np.where(inside, data.take(at, mode="clip"), np.uint8(0)) if len(data) else np.zeros(at.shape, np.uint8)
        np.add.at(total, owner[part], net.probabilities(windows, pairs) * np.maximum(sizes[part, None], 1))
    total /= total.sum(axis=1, keepdims=True)
    return total.argmax(axis=1), total.max(axis=1)


@dataclass(frozen=True)
class KnownText:
    """What text in the learned languages looks like: the ``bits`` that a byte
    takes after the one before it, the ``usual`` mean of a text, and the ``most``
    that still counts as known."""

    bits: np.ndarray
    usual: float
    most: float

    def means(self, texts: pa.Array) -> np.ndarray:
        """Bits a byte of each text; short ones are drawn towards the usual mean,
        as a few odd bytes say little."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].tolist()
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        found = np.empty(len(texts))
        for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
            total = 0.0
            for at in range(start, end, WINDOW * BATCH_WINDOWS):
                part = data[at:min(end, at + WINDOW * BATCH_WINDOWS + 1)]
                total += float(self.bits[part[:-1].astype(np.uint16) * 256 + part[1:]].sum())
            found[i] = (total + SHORT * self.usual) / (end - start + SHORT)
        return found


def known_text(seen: Sequence[str], unseen: Sequence[str]) -> KnownText:
    """Learned from ``seen`` texts.  The limit is twice the bits that 99 of 100
    ``unseen`` texts in the same languages stay below; without any there is none."""
    counts = np.zeros(65536)
    for text in seen:
        data = np.frombuffer(text.encode(), np.uint8).astype(np.int64)
        counts += np.bincount(data[:-1] * 256 + data[1:], minlength=65536)
    counts = counts.reshape(256, 256)
    single = (counts.sum(axis=0) + 0.5) / (counts.sum() + 128)
    bits = -np.log2((counts + 5 * single) / (counts.sum(axis=1, keepdims=True) + 5)).ravel().astype(np.float32)
    if not unseen:
        return KnownText(bits, 0.0, np.inf)
    texts = pa.array(unseen, pa.string())
    usual = float(np.median(KnownText(bits, 0.0, np.inf).means(texts)))
    return KnownText(bits, usual, 2 * float(np.quantile(KnownText(bits, usual, np.inf).means(texts), 0.99)))


def identify_language(df: DataFrame, network: ByteNetwork, text: str = "text", language: str = "lang_pred",
                      score: str = "score", known: KnownText | None = None) -> DataFrame:
    """``df`` with the language of ``text`` and its score between 0 and 1."""
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_models()
        pairs = network.pair_tables()
        names = np.array(network.labels, object)
        for batch in batches:
            texts = pc.fill_null(batch.column(text), "").cast(pa.string())
            if len(texts) and len(names):
                best, likely = _predict(texts, network, pairs)
                told = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False).astype(bool)
                if known:
                    told &= known.means(texts) <= known.most
                found, sure = np.where(told, names[best], UNKNOWN), np.where(told, likely, 0.0)
            else:
                found, sure = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            yield batch_with(batch, **{language: pa.array(found, pa.string()), score: pa.array(sure)})

    return df.mapInArrow(identify, schema_with(df, **{language: "string", score: "double"}))


def held_out(key: Column) -> Column:
    """The quarter of the documents that training never sees."""
    return F.crc32(key.cast("string")) % 4 == 2


def trained_on(documents: DataFrame, **settings) -> ByteNetwork:
    """A network trained on the labelled documents that are not held out."""
    return train_network(*labelled_sample(documents.where(~held_out(F.col("doc_id"))), **settings))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, with the held-out ones marked."""
    documents = table(spark, tables, "documents").select("doc_id", "text", "lang")
    network = trained_on(documents)
    found = identify_language(documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), network)
    return found.select("doc_id", "held_out", "lang_pred", "score")
