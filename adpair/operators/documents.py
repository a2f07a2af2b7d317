"""Attribution documents: what the index stores, their replay-safe ids and
the bulk request lines that write them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_FIELDS = ("user_id", "creative_id", "country", "ts")


def pair_doc_id(click_ids: Sequence[str], reg_ids: Sequence[str]) -> Column:
    """A document id fixed by the identities of the two paired records.

    Distinct pairs give distinct ids by construction (no hashing), and a
    rerun over the same records gives the same ids, so rewriting a document
    replaces it instead of adding a copy."""
    parts = [F.lit("c")] + _joined(click_ids) + [F.lit("-g")] + _joined(reg_ids)
    return F.concat(*parts)


def _joined(cols: Sequence[str]) -> list[Column]:
    out: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            out.append(F.lit(":"))
        out.append(F.col(c).cast("string"))
    return out


def documents(pairs: DataFrame, with_id: bool = True) -> DataFrame:
    """Index documents of topic pairs (``side_columns`` layout): the user and
    time of the registration, creative and country of the click."""
    cols = []
    if with_id:
        cols.append(pair_doc_id(["click_partition", "click_offset"], ["reg_partition", "reg_offset"]).alias("doc_id"))
    return pairs.select(*cols, "user_id", "creative_id", "country", F.col("reg_ts").alias("ts"))


def encode(docs: DataFrame) -> Column:
    """The JSON document: integers as exact JSON numbers, texts as strings."""
    return F.to_json(F.struct(*[F.col(c) for c in DOC_FIELDS]))


def index_action(index: str, doc_id: Column | None) -> Column:
    """The bulk action line ``{"index": {"_index": ..., "_id": ...}}``.

    Without an id the index assigns one, so a retried write adds a copy."""
    inner = [F.lit(index).alias("_index")]
    if doc_id is not None:
        inner.append(doc_id.alias("_id"))
    return F.to_json(F.struct(F.struct(*inner).alias("index")))
