"""Near-duplicate join on the Jaccard similarity of word n-grams.

MinHash tables find the candidates.  Each table groups the documents by a few of
their minimum hashes, as many as still let a pair at the threshold share all of
them in some table with the wanted probability.  Candidates are then grouped, and
within each group the similarity is computed exactly.

Documents with equal n-gram sets are joined once and counted with their copies.
Pairs are never listed: large groups are compared in blocks, and each document
keeps its class and number of links.

Defined results:

* words are what white space separates; a text of fewer words than an n-gram
  has one n-gram of all of them; null and blank texts are linked to nothing;
* the class of a document is the smallest id that links lead to, its own if none;
* repeated rows are copies of each other and get the same result;
* an empty table gives an empty result; other input columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpair.llm.frames import release_models, sorted_groups
from adpair.operators.components import connected_components
from adpair.plans.inputs import table
from adpair.session import stored

TREES, LONGEST_PREFIX = 16, 8
BLOCK = 1000
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix that still finds pairs at ``threshold`` often enough."""
    for length in range(LONGEST_PREFIX, 1, -1):
        if 1 - (1 - threshold**length) ** TREES >= recall:
            return length
    return 1


def ngram_sets(texts: pa.StringArray, size: int) -> list[np.ndarray]:
    """The distinct n-grams of each text as sorted 64-bit hashes."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    ends = words.offsets.to_numpy()
    distinct = words.values.dictionary_encode()
    known = pd.util.hash_array(distinct.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    known[distinct.dictionary.to_numpy(zero_copy_only=False) == ""] = 0
    hashes = known[distinct.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        rolled[:len(hashes) - k] = rolled[:len(hashes) - k] * _PRIME + hashes[k:]
    rolled ^= rolled >> np.uint64(29)
    rolled *= _PRIME
    out = []
    for start, end in zip(ends, ends[1:]):
        if end - start >= size:
            out.append(np.unique(rolled[start:end - size + 1]))
        else:
            own = hashes[start:end]
            whole = np.bitwise_xor.reduce(own * (_PRIME + np.arange(1, 2 * len(own), 2, dtype=np.uint64))) if own.any() else 0
            out.append(np.array([whole], np.uint64) if own.any() else np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` minimum hashes of each set that is not empty."""
    factors = np.random.default_rng(11).integers(1, 1 << 62, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sets), count), np.uint32)
    for i in range(0, len(sets), 64):
        part = sets[i:i + 64]
        flat, starts = np.concatenate(part), np.cumsum([0, *(len(s) for s in part[:-1])])
        for k, factor in enumerate(factors):
            out[i:i + 64, k] = np.minimum.reduceat((flat * factor) >> np.uint64(32), starts)
    return out


def profiles(documents: DataFrame, size: int, prefix: int) -> DataFrame:
    """(doc_id, set_key, trees, signature): equal sets have equal keys; ``trees``
    holds one bucket number per tree.  Documents without n-grams are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_models()
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sets = ngram_sets(pc.fill_null(batch.column("text"), ""), size)
                some = np.flatnonzero([len(s) for s in sets])
                sets = [sets[i] for i in some]
                if not sets:
                    continue
                marks = signatures(sets, TREES * prefix)
                keys = [b"%x-%x-%x" % (int(s.sum()), int((s * s).sum()), len(s)) for s in sets]
                buckets = np.zeros((len(sets), TREES), np.uint64)
                for k in range(prefix):
                    buckets = (buckets + marks[:, k::prefix]) * _PRIME
                    buckets ^= buckets >> np.uint64(31)
                buckets += np.arange(TREES, dtype=np.uint64)
                ends = np.arange(0, buckets.size + 1, TREES, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(some)), pa.array(keys).cast(pa.string()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.ravel().view(np.int64))),
                     pa.array([m.tobytes() for m in marks.astype(np.uint16)], pa.binary())],
                    ["doc_id", "set_key", "trees", "signature"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, set_key string, trees array<long>, signature binary")


def _roots(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id in each one's component; ``near`` is a symmetric matrix."""
    near = near | np.eye(len(ids), dtype=bool)
    roots = ids
    while True:
        least = np.array([roots[row].min() for row in near])
        if (least == roots).all():
            return roots
        roots = least


def _bucket_links(buckets: DataFrame, least: float) -> DataFrame:
    """Links between the members of each bucket that look alike by signature.

    Buckets of ``BLOCK`` members or more can come in parts.  All their members
    are linked, so that every pair is compared exactly, whatever part it is in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, head = [], [], (None, 0)
        for group in sorted_groups(batches, "bucket", BLOCK):
            ids = group.column("doc_id").to_numpy()
            marks = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint16).reshape(len(ids), -1)
            bucket = group.column("bucket")[0].as_py()
            further = bucket == head[0]
            if not further:
                head = (bucket, ids[0])
            if further or len(ids) >= BLOCK:
                roots = np.full(len(ids), head[1])
            elif len(ids) == 2:
                roots = np.where((marks[0] == marks[1]).mean() >= least, ids.min(), ids)
            else:
                roots = _roots(np.array([(marks == own).mean(axis=1) >= least for own in marks]), ids)
            a.append(ids[ids != roots]), b.append(roots[ids != roots])
            if len(a) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return (buckets.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
            .mapInArrow(run, "a long, b long"))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, as products of n-gram columns in slices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(seen > 1)
    place = np.full(len(seen), -1)
    place[shared] = np.arange(len(shared))
    place = place[column]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    for first in range(0, len(shared), 4096):
        start, end = np.searchsorted(place[order], (first, first + 4096))
        rows = order[start:end]
        has = np.zeros((len(sets), min(4096, len(shared) - first)), np.float32)
        has[owner[rows], place[rows] - first] = 1
        common += has @ has.T
    return common


def _exact_links(members: DataFrame, size: int, threshold: float) -> DataFrame:
    """(doc_id, root, links) from ``members`` (part, block, other, doc_id, text, copies)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "part", 1 << 40):
            ids = group.column("doc_id").to_numpy()
            group = group.take(np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]))
            ids, copies = group.column("doc_id").to_numpy(), group.column("copies").to_numpy()
            sets = ngram_sets(group.column("text").combine_chunks(), size)
            sizes = np.array([len(s) for s in sets], float)
            common = overlaps(sets).astype(float)
            near = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
            np.fill_diagonal(near, False)
            roots = _roots(near, ids)
            own = group.column("own").to_numpy()
            # Two blocks meet in one part only; pairs within a block count where it meets itself.
            counted = near if own[0] < 0 else near & (own[:, None] != own)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(roots), pa.array(counted @ copies)], ["doc_id", "root", "links"])

    return (members.repartition("part").sortWithinPartitions("part", "doc_id")
            .mapInArrow(run, "doc_id long, root long, links long"))


def _in_blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each member once for every block that its own block is compared with.

    A group of up to ``BLOCK`` members is one part; ``own`` is then -1."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (members.join(sizes, "root").withColumn("blocks", blocks).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return dealt.select("doc_id", "copies", F.xxhash64("root", low, high).alias("part"),
                        F.when(low == high, -1).otherwise(F.col("block")).alias("own"))


def near_duplicates(documents: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.998) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of ``documents`` (doc_id, text).

    Two documents are linked if their sets of ``size``-word n-grams have a
    Jaccard similarity of ``threshold`` or more.  ``n_links`` counts the other
    documents linked to one, copies included; ``class_id`` is the smallest id
    among all that links connect.  A pair at the threshold is found with
    probability ``recall``, a closer one with a higher one."""
    prefix = prefix_length(threshold, recall)
    profile = stored(profiles(documents, size, prefix), "profiles")
    sets = stored(profile.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "sets")
    firsts = profile.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    buckets = firsts.select("doc_id", F.explode("trees").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    crowded = buckets.join(shared, "bucket").join(firsts.select("doc_id", "signature"), "doc_id")
    doubt = 4 * sqrt(threshold * (1 - threshold) / (TREES * prefix))
    groups = stored(connected_components(_bucket_links(crowded, threshold - doubt)), "groups")
    members = groups.withColumnRenamed("node", "doc_id").join(
        sets.select(F.col("first").alias("doc_id"), "copies"), "doc_id")
    parts = _in_blocks(members, groups.groupBy("root").agg(F.count("*").alias("members")))
    exact = stored(_exact_links(parts.join(documents.select("doc_id", "text"), "doc_id"), size, threshold), "exact")
    classes = connected_components(exact.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = exact.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = (sets.join(classes.select(F.col("node").alias("first"), "root"), "first", "left")
             .join(links.withColumnRenamed("doc_id", "first"), "first", "left")
             .select("set_key", F.coalesce("root", "first").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    known = (profile.select("doc_id", "set_key").join(found, "set_key").groupBy("doc_id")
             .agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")))
    return documents.select("doc_id").join(known, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def document_links(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(table(spark, tables, "documents"))
