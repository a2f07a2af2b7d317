"""Small helpers shared by the operators that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schema_with(df: DataFrame, **types: str) -> str:
    """The schema of ``df`` with columns added; columns of these names are replaced."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in types]
    return ", ".join([*kept, *(f"`{name}` {kind}" for name, kind in types.items())])


def batch_with(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """One batch of the rows that ``schema_with`` describes."""
    kept = [n for n in batch.schema.names if n not in columns]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *columns.values()], [*kept, *columns])


_kept: dict[Any, Any] = {}


def kept_model(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept for the next tasks of this Python worker.

    Spark gives a worker to one operator after the other.  So that their models and
    caches don't add up in its memory, only the last one asked for is kept."""
    if key not in _kept:
        release_models()
        _kept[key] = make()
    return _kept[key]


def release_models() -> None:
    """Free what operators before this one have kept in this Python worker."""
    if _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str, most: int) -> Iterator[pa.Table]:
    """Runs of equal ``key`` in sorted rows; runs over ``most`` rows come in parts."""
    release_models()
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if held and (held[0].column(key)[0].as_py() != keys[start] or sum(map(len, held)) >= most):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


MOST_GROUPS = 1000


def hashed_sample(df: DataFrame, most: int, key: str, group: str | None = None) -> DataFrame:
    """About ``most`` rows (of each ``group``), chosen by a hash of ``key``: all
    rows of smaller tables, and the same rows on every run.

    Rows are counted first and then kept by their hash, so none is moved.  Of
    the groups, the ``MOST_GROUPS`` largest are sampled."""
    place = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) / (1 << 30)
    if group is None:
        return df.where(place < most / max(1, df.count()))
    shares = df.groupBy(group).agg((F.lit(most) / F.count("*")).alias("_share")).orderBy("_share", group).limit(MOST_GROUPS)
    return df.join(F.broadcast(shares), group).where(place < F.col("_share")).drop("_share")
