"""Document fingerprints by SimHash, as column expressions.

Each n-gram of words has a 64-bit hash and votes on every bit: for 1 or for 0.
An n-gram votes as often as it occurs.  The majority sets the bit, so texts
that share most n-grams differ in few bits.

``within_radius`` finds all fingerprints that differ in at most some bits.  It
cuts them into blocks and keeps a table for every choice of blocks that a close
pair may have in common: equal keys in any table make a candidate.

Defined results:

* words are what white space separates; a text of fewer words than an n-gram
  has one n-gram of all of them; a null or blank text has the fingerprint 0;
* on a tie the bit is 0; equal texts have equal fingerprints.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Eight counters in one 64-bit number take up to 127 votes each without a sign.
COUNTERS, MOST_VOTES = 0x0101010101010101, 127


def ngram_hashes(text: Column, size: int = 5) -> Column:
    """The hashes of all n-grams of words, repeated ones included."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    return _let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(_starts(F.size(w) - (size - 1)), lambda i: F.xxhash64(F.slice(w, i, size)))))


def _starts(last: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(last, F.lit(1)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _votes(hashes: Column) -> Column:
    """How many of up to ``MOST_VOTES`` hashes have each bit set."""
    lanes = [f"v{k}" for k in range(8)]
    start = F.struct(*(F.lit(0).cast("bigint").alias(lane) for lane in lanes))
    packed = F.aggregate(hashes, start, lambda sums, h: F.struct(*(
        (sums[lane] + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(COUNTERS))).alias(lane) for k, lane in enumerate(lanes))))
    return _let(packed, lambda p: F.array(*(
        F.shiftrightunsigned(p[lanes[bit % 8]], bit - bit % 8).bitwiseAND(F.lit(MOST_VOTES)) for bit in range(BITS))))


def simhash_of(hashes: Column) -> Column:
    """The fingerprint that weighted term hashes vote for, as a 64-bit number."""
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / MOST_VOTES).cast("int")),
                        lambda i: F.slice(hashes, i * MOST_VOTES + 1, MOST_VOTES))
    votes = F.aggregate(parts, F.array_repeat(F.lit(0).cast("bigint"), BITS),
                        lambda sums, part: F.zip_with(sums, _votes(part), lambda a, b: a + b))
    bits = F.zip_with(votes, F.sequence(F.lit(0), F.lit(BITS - 1)),
                      lambda n, bit: F.when(2 * n > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(F.lit(0)))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))


def simhash(text: Column, size: int = 5) -> Column:
    """The fingerprint of a text as a 64-bit number."""
    return _let(ngram_hashes(text, size), lambda h: F.when(F.size(h) > 0, simhash_of(h)).otherwise(F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def block_keys(fingerprint: Column, radius: int, spare: int = 3) -> Column:
    """One (table, key) per choice of ``spare`` blocks out of ``radius + spare``.

    Two fingerprints within the radius differ in at most ``radius`` blocks and
    so agree on ``spare`` others: they share the key of that table."""
    count = radius + spare
    bounds = [BITS * i // count for i in range(count + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    return F.array(*(F.struct(F.lit(t).alias("table"), fingerprint.bitwiseAND(F.lit(signed(sum(chosen)))).alias("key"))
                     for t, chosen in enumerate(combinations(masks, spare))))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """(query, found, distance) for the distinct values of ``fingerprint`` in both
    tables that differ in at most ``radius`` bits; a value finds itself."""
    def tables(df: DataFrame, name: str) -> DataFrame:
        values = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return values.withColumn("at", F.explode(block_keys(F.col(name), radius)))

    pairs = tables(queries, "query").join(tables(fingerprints, "found"), "at")
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    return pairs.select("query", "found", distance.alias("distance")).where(F.col("distance") <= radius).distinct()
