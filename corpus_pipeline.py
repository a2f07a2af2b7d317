"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
written and read again before the next, so that a lost executor costs at most
one stage.  All stages but the last return the columns of `documents`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpair.llm.bpe import encode_texts
from adpair.llm.jaccard import near_duplicates
from adpair.llm.language import UNKNOWN, held_out, identify_language, known_text, labelled_sample, train_network
from adpair.llm.mixing import mix_sources
from adpair.llm.passages import remove_repeats
from adpair.plans.inputs import table
from adpair.session import stored


def identified(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents in a known language, which is filled in where ``lang`` is null.
    Those without a letter go, and of those without a ``lang`` the ones unlike all
    labelled documents.  Where no document is labelled, no language is known and all
    with a letter stay."""
    unseen = held_out(F.col("doc_id"))
    texts, languages = labelled_sample(documents.where(~unseen))
    if not texts:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    known = known_text(texts, labelled_sample(documents.where(unseen))[0])
    found = identify_language(documents, train_network(texts, languages), language="_language", score="_score", known=known)
    filled = F.coalesce("lang", "_language").alias("lang")
    labelled = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    return found.where(labelled | (F.col("_language") != UNKNOWN)).select(*(filled if c == "lang" else c for c in documents.columns))


def deduplicated(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    first = near_duplicates(documents).where("doc_id = class_id").select("doc_id")
    return documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def without_repeats(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left empty go."""
    left = remove_repeats(documents, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return (left.where("n_removed = 0 or octet_length(kept) > 0")
            .select(*(changed.get(c, F.col(c)).alias(c) for c in documents.columns)))


def mixed(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mix_sources(documents).select(*documents.columns)


def tokenized(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents as token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = encode_texts(documents.select("doc_id", "lang", "source", "text"), path, ids="text")
    return ids.select("doc_id", "lang", "source", F.size("text").alias("n_tokens"), F.col("text").alias("token_ids"))


STAGES = [
    ("identify language", identified),
    ("remove near duplicates", deduplicated),
    ("remove repeated passages", without_repeats),
    ("mix sources", mixed),
    ("tokenize", tokenized),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over `documents`."""
    documents = table(spark, tables, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables), name.replace(" ", "-"))
    return documents
