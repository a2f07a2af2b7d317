"""Approximate nearest neighbours with a permutation index.

A few vectors serve as pivots.  Every vector is represented by the order of its
nearest pivots and posted in the inverted file of each of them.  A query reads
the files of its own nearest pivots and ranks what it finds there by footrule
distance, the sum of the differences in pivot position.  The best are reranked
by their exact inner product.

Pivots are a bounded sample; every vector is indexed.  The table is dealt into
blocks of bounded size with inverted files of their own, and the queries visit
each block, so no pivot, vector or query makes one task large.

Defined results:

* vectors that are null, zero, of another length than most, or hold null or
  non-finite components take no part, neither as query nor as candidate;
* of rows with the same id one counts;
* nearness is the inner product in double precision; ties go to the smaller id;
* a query does not find its own row, but finds others with an equal vector;
* an empty table gives an empty result; other input columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpair.llm.frames import hashed_sample
from adpair.plans.inputs import table

PIVOTS = 128
POSTED, PROBED = 12, 12
BLOCK_ROWS = 8192
QUERY_ROWS = 256


class PermutationIndex:
    """The inverted files of one block of vectors, in ascending order of id."""

    def __init__(self, pivots: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.pivots, self.ids, self.vectors = pivots, ids, vectors
        order, self.places = self.permuted(vectors)
        posted = order[:, :POSTED].ravel()
        rows = np.repeat(np.arange(len(ids)), min(POSTED, len(pivots)))
        by_pivot = np.argsort(posted, kind="stable")
        self.files = np.split(rows[by_pivot], np.searchsorted(posted[by_pivot], np.arange(1, len(pivots))))

    def permuted(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, the pivots from near to far, and each pivot's place in that."""
        order = np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")
        places = np.empty(order.shape, np.int8)
        np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int8)[None], axis=1)
        return order, places

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int, share: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query id, found ids, scores), nearest first."""
        order, places = self.permuted(vectors)
        seen = np.zeros(len(self.ids), bool)
        for own, vector, near, place in zip(ids, vectors, order, places):
            seen[:] = False
            for pivot in near[:PROBED]:
                seen[self.files[pivot]] = True
            most = max(20 * k, int(share * len(self.ids)))
            if np.count_nonzero(seen) <= most:
                seen[:] = True
            found = np.flatnonzero(seen & (self.ids != own))
            if len(found) > most:
                footrule = np.abs(self.places[found] - place).sum(axis=1, dtype=np.int16)
                found = found[np.argsort(footrule, kind="stable")[:most]]
            scores = self.vectors[found].astype(float) @ vector.astype(float)
            best = np.lexsort((self.ids[found], -scores))[:k]
            yield own, self.ids[found[best]], scores[best]


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) without the rows that take no part."""
    v = F.col("vector")
    whole = vectors.select("vec_id", F.col(vector).alias("vector")).dropDuplicates(["vec_id"]).where(
        ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0))
    return whole.where(F.size(v) == (whole.agg(F.mode(F.size(v), True)).first()[0] or 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.1) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest ``vectors`` found for each
    of ``queries``, both (vec_id, vector) as ``usable`` gives them.

    ``share`` of each block is reranked exactly: more finds more and costs more.
    Where the inverted files hold fewer vectors than that, all are."""
    sample = hashed_sample(vectors, PIVOTS + 50, "vec_id").orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()
    pivots = np.array([r.vector for r in sample], np.float32)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))

    def found(pairs: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q for q, _, _ in pairs], [len(i) for _, i, _ in pairs]).astype(np.int64)),
             pa.array(np.concatenate([i for _, i, _ in pairs])), pa.array(np.concatenate([s for _, _, s in pairs]))],
            ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, index = None, [], None
        for whole in batches:
            for at in range(0, len(whole), QUERY_ROWS):
                batch = whole.slice(at, QUERY_ROWS)
                key, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks", "vec_id"))
                data = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
                for b in np.unique(key):
                    if b != block:
                        block, rows, index = b, [], None
                    stored, asking = (key == b) & ~asks, (key == b) & asks
                    if stored.any():
                        rows.append((ids[stored], data[stored]))
                    if asking.any() and rows:
                        index = index or PermutationIndex(pivots, *(np.concatenate(part) for part in zip(*rows)))
                        yield found(list(index.search(ids[asking], data[asking], k, share)))

    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    asking = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "vec_id", "vector")
    best = (dealt.unionByName(asking).repartition("block").sortWithinPartitions("block", "asks", "vec_id")
            .mapInArrow(run, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = usable(table(spark, tables, "embeddings"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
