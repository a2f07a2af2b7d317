"""Byte-level BPE encoding and decoding by trie traversal.

The distinct words of a slice of texts form a trie.  Walking it depth first,
each node gets the last token of the prefix it stands for; the rest of the
prefix's encoding is the node where that token starts.  A prefix shared by
many words is therefore encoded once, and no word is merged from its letters.

A token may end a prefix only if merging leaves it and the token before it
apart, which decides the last token of every prefix uniquely.

Defined results:

* a null or empty text has no tokens, and no tokens decode to an empty text;
* the strings of added tokens such as ``<|endoftext|>`` become their ids
  wherever they stand in a text, as the tokenizer file says;
* texts of any length are encoded whole; rows and extra columns stay, and a
  column named like the new one is replaced.  Giving both the same name
  replaces the text by its ids, or the ids by their text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpair.llm.frames import batch_with, kept_model, schema_with
from adpair.plans.inputs import table

# How byte-level BPE splits a text before merging; the vocabulary relies on it.
WORD = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
# A space at either end, or beside white space or a control character.
UNEVEN_SPACES = r"^ | $| [\s\pZ\pC]|[\s\pZ\pC] "
SLICE_BYTES = 4_000_000
DECODED_ROWS = 500
MOST_WORDS, MOST_PAIRS = 300_000, 400_000
NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> tuple[dict[bytes, int], dict[str, int], list[bytes]]:
    """Ids of the tokens, ids of the added tokens, and what each id spells."""
    spec, letters = json.loads(definition), _byte_letters()
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ids = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
           if token not in added and all(c in letters for c in token)}
    spelled = [b""] * (1 + max([*ids.values(), *added.values()]))
    for token, i in chain(ids.items(), ((content.encode(), i) for content, i in added.items())):
        spelled[i] = token
    return ids, added, spelled


class ByteBpe:
    """Vocabulary and merges of one tokenizer file, with what has been encoded."""

    def __init__(self, definition: str) -> None:
        self.ids, added, self.bytes_of = vocabulary(definition)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in json.loads(definition)["model"]["merges"])
        self.rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.added_word = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.added = {content: np.int32(i).tobytes() for content, i in added.items()}
        self.uneven = "|".join([UNEVEN_SPACES, *(f"\\Q{content}\\E" for content in added)])
        self.longest = max(map(len, self.ids))
        self.packed = [np.int32(i).tobytes() for i in range(len(self.bytes_of))]
        self.words: dict[str, bytes] = dict(self.added)
        self.apart: dict[int, bool] = {}
        self.steps: dict[int, list[tuple[int, bytes, bytes]]] = {}

    def merges(self, token: int) -> list[tuple[int, bytes, bytes]]:
        """How merging forms ``token`` from its bytes: the rank of each next
        merge with the first and last part before it.  The final entry has an
        endless rank; a token that merging never forms has none."""
        steps = self.steps.get(token)
        if steps is None:
            text, steps = self.bytes_of[token], []
            parts = [text[i:i + 1] for i in range(len(text))]
            while len(parts) > 1:
                rank, at = min((self.rank.get(pair, NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                steps.append((rank, parts[0], parts[-1]))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            steps = self.steps[token] = [*steps, (NEVER, text, text)] if len(parts) == 1 else []
        return steps

    def stays_apart(self, before: int, token: int) -> bool:
        """Whether merging leaves ``before`` and ``token`` two tokens (-1:
        nothing is before it).

        Both form side by side, lowest rank first.  They grow together if a
        merge across their border ever comes before the next one inside."""
        right = self.merges(token)
        if before < 0:
            return bool(right)
        left = self.merges(before)
        if not left or not right:
            return False
        i = j = 0
        while True:
            (left_next, _, end), (right_next, start, _) = left[i], right[j]
            across = self.rank.get((end, start), NEVER)
            if across < left_next and across <= right_next:
                return False
            if left_next == right_next == NEVER:
                return True
            if left_next <= right_next:
                i += 1
            else:
                j += 1

    def encode_words(self, words: set[str]) -> None:
        """Encode distinct words in depth-first order of their trie: sorted, with
        the last token of each prefix of the path and where that token starts."""
        ids, apart, packed = self.ids, self.apart, self.packed
        path, last, starts = b"", [-1], [0]
        for spelled in sorted(words):
            word = spelled.encode()
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    pair = last[start] << 24 | token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.stays_apart(last[start], token)
                    if fits:
                        break
                else:
                    raise ValueError(f"the vocabulary lacks the byte {word[end - 1]}")
                last.append(token)
                starts.append(start)
            # From the end, each token leads to the one before it.
            tokens, at = [], len(word)
            while at:
                tokens.append(packed[last[at]])
                at = starts[at]
            self.words[spelled] = b"".join(reversed(tokens))
            path = word

    def split(self, text: str) -> list[str]:
        if not self.added_word or not self.added_word.search(text):
            return WORD.findall(text)
        parts = self.added_word.split(text)
        return [w for part in parts for w in ([part] if part in self.added else WORD.findall(part))]

    def encode_split(self, split: list[list[str]]) -> list[bytes]:
        """Packed ids of texts given as words."""
        known = self.words
        self.encode_words(set(filterfalse(known.__contains__, chain.from_iterable(split))))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Ids of each text.

        A single space between two other characters always starts a new word.
        Texts without other spaces are cut there, and each distinct chunk is
        encoded once; the rest, and each text's first chunk, go as they are."""
        if len(self.words) > MOST_WORDS:
            self.words = dict(self.added)
        if len(self.apart) > MOST_PAIRS:
            self.apart = {}
        whole = pc.match_substring_regex(texts, self.uneven)
        chunks = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = chunks.offsets.to_numpy()
        distinct = chunks.values.dictionary_encode()
        heads = pc.if_else(whole, texts, chunks.values.take(chunks.offsets[:-1])).to_pylist()
        spaced = [" " + chunk for chunk in distinct.dictionary.to_pylist()]
        packed = dict.fromkeys(spaced, b"") | {c: self.words[c] for c in filter(self.words.__contains__, spaced)}
        new = [chunk for chunk, ids in packed.items() if not ids]
        packed.update(zip(new, self.encode_split([WORD.findall(chunk) for chunk in new])))
        encoded = _lists([*packed.values(), *self.encode_split([self.split(head) for head in heads])])
        order = distinct.indices.to_numpy().copy()
        order[starts[:-1]] = len(spaced) + np.arange(len(texts))
        laid = encoded.take(pa.array(order))
        return pa.ListArray.from_arrays(laid.offsets.take(chunks.offsets), laid.values)


def _lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _slices(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """Texts in runs of about ``SLICE_BYTES``, to bound the words held."""
    if not len(texts):
        return
    run = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start)


def _definition(df: DataFrame, tokenizer_file: str):
    """The tokenizer file, read once and sent to the executors (about 2 MB)."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of ``text`` as an array of integers."""
    definition = _definition(df, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = kept_model(("bpe", definition.value), lambda: ByteBpe(definition.value))
        for batch in batches:
            texts = pc.fill_null(batch.column(text), "")
            parts = [bpe.encode(run) for run in _slices(texts)] or [_lists([])]
            yield batch_with(batch, **{ids: pa.concat_arrays(parts)})

    return df.mapInArrow(encode, schema_with(df, **{ids: "array<int>"}))


def decode_tokens(df: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``df`` with the text that the token ids in ``ids`` spell.

    Bytes that are not valid UTF-8 become U+FFFD; a null array gives an empty text."""
    definition = _definition(df, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(vocabulary(definition.value)[2], pa.large_binary())
        for batch in batches:
            texts = []
            for run in range(0, len(batch), DECODED_ROWS):
                tokens = batch.column(ids).slice(run, DECODED_ROWS)
                joined = spelled.take(tokens.flatten())
                places = np.frombuffer(joined.buffers()[1], np.int64) if len(joined) else np.zeros(1, np.int64)
                sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()
                ends = places[np.cumsum([0, *sizes])]
                data = joined.buffers()[2].to_pybytes() if len(joined) else b""
                texts += [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield batch_with(batch, **{text: pa.array(texts, pa.string())})

    return df.mapInArrow(decode, schema_with(df, **{text: "string"}))


def token_digests(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens, and
    digests of its ids and of the decoded text to compare runs by."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(table(spark, tables, "documents").select("doc_id", "text"), path, ids="text")
    ids = F.col("text")
    listed = encoded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                            F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"), ids)
    return decode_tokens(listed, path, ids="text").select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
