"""Grouping spelling variants: words one edit apart, where the rare one is a
misspelling or variant of the frequent one.

The vocabulary is scanned as a sorted list.  For each word, an edit matrix against
the words after it is kept row by row, a row standing for a prefix of the word at
hand.  Rows have three cells, as words one edit apart never drift further.  The
next word reuses the rows of the prefix that it shares with the one before it, and
as soon as a row exceeds one edit, all words with that prefix are skipped.

Two words one edit apart share the first or the last half of their letters.  So the
list is divided by halves, sorted forwards for first halves and backwards for last
ones, and no task needs the whole vocabulary.

Defined results:

* a null or empty text has no words; an empty table gives an empty result;
* repeated rows count as often as they occur; other input columns are left out.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpair.session import stored

LETTERS = r"([A-Za-zÀ-ÿ]+)"
LEAST_LETTERS, LEAST_COUNT, RATIO = 6, 5, 5
BATCH = 20_000
FAR = 9


def document_words(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``, one row per run of Latin letters in ``text``, with A
    to Z in lower case."""
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(1))).alias("word"))


def one_edit_apart(words: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs in ``words``, sorted and distinct, that differ by one
    inserted, deleted or replaced letter."""
    shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    for i, word in enumerate(words):
        letters, size = word + "\0\0\0", len(word)  # the last three match no letter
        rows, at = [(FAR, 0, 1)], i + 1
        while at < len(words):
            # A word after a skipped range shares no more with the skipped ones.
            other, depth = words[at], min(shared[at], len(rows) - 1)
            del rows[depth + 1:]
            left, middle, right = rows[depth]
            for depth in range(depth, len(other)):
                letter = other[depth]
                left = min(left + (letter != letters[depth - 1]), middle + 1) if depth else 1
                middle = min(middle + (letter != letters[depth]), right + 1, left + 1)
                right = min(right + (letter != letters[depth + 1]), middle + 1)
                if left > 1 and middle > 1 and right > 1:
                    at = bisect_right(words, other[:depth + 1] + "\U0010ffff", at)
                    break
                rows.append((left, middle, right))
            else:
                if -2 < size - len(other) < 2 and rows[-1][size - len(other) + 1] == 1:
                    yield i, at
                at += 1


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, in both directions: ``word``, ``near`` and
    ``near_n``, for a ``vocabulary`` of distinct words with their count ``n``.

    A half is shared by the shorter word's measure, so a word stands under its
    own length and under that of a word one letter shorter."""
    def part(shorter: int, backwards: bool):
        length = F.length("word") - shorter
        word = F.reverse("word") if backwards else F.col("word")
        return F.struct(length.alias("length"), F.lit(backwards).alias("backwards"),
                        F.substring(word, F.lit(1), F.floor(length / 2).cast("int")).alias("half"), word.alias("spelled"))

    parts = F.explode(F.array(*(part(s, b) for s in (0, 1) for b in (False, True))))
    listed = vocabulary.select(parts.alias("part"), "n").select("part.*", "n")
    key = ["length", "backwards", "half"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple[str, str, int]] = []
        for (length, backwards, half), group in groupby(rows, key=lambda row: row[:3]):
            words, counts = zip(*((row[3], row[4]) for row in group))
            for i, j in one_edit_apart(words) if len(words) > 1 else ():
                a, b = (w[::-1] if backwards else w for w in (words[i], words[j]))
                # Longer pairs meet under their own length, and pairs alike in their
                # first halves meet there.
                if min(len(a), len(b)) == length and not (backwards and a[:length // 2] == b[:length // 2]):
                    found += (a, b, counts[j]), (b, a, counts[i])
            if len(found) >= BATCH:
                yield batch_of(found)
                found = []
        yield batch_of(found)

    def batch_of(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
        word, near, n = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(near, pa.string()), pa.array(n, pa.int64())],
                                          ["word", "near", "near_n"])

    # The rows are few for the work they make, so their partitions are not merged.
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = listed.repartition(tasks, *key).sortWithinPartitions(*key, "spelled")
    return ordered.mapInArrow(run, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """The vocabulary of ``words`` (``word``, one row per occurrence) with each
    word's standard form.

    Words of at least ``least_letters`` letters and ``least_count`` occurrences
    count.  ``form`` is the most frequent word one edit away, on a tie the smallest,
    if it occurs ``ratio`` times as often; ``root`` follows forms to the last.  Also
    the number of occurrences ``n``, of near words ``n_near``, and ``form_n``."""
    vocabulary = stored(words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.less") >= ratio * F.col("n")
    known = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n")), "forms")
    return known.join(last_forms(known), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(known: DataFrame) -> DataFrame:
    """``word`` and the last of its forms, ``root``, for the words that have one.

    Every pass doubles how many forms are followed.  Counts grow from form to form,
    so there is no circle."""
    roots = stored(known.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")
