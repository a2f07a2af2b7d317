"""The corpus pipeline on documents that the test makes up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from adpair.session import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_what_they_should(spark):
    rng = random.Random(1)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "st") for b in ("a", "en", "ing", "tor", "x")]
    clean = [" ".join(rng.choices(words, k=80)) for _ in range(30)]
    passage = " ".join(rng.choices(words, k=70))
    texts = [*clean, clean[0], clean[1] + " more", passage + " " + clean[2][:90], clean[3][:90] + " " + passage, None, "123 456", ""]
    documents = spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        documents = stored(stage(spark, documents, "unused"), "stage")
        kept.append({r.doc_id: r for r in documents.collect()})
        if name != corpus_pipeline.STAGES[-1][0]:
            assert documents.columns == COLUMNS
    identified, distinct, unrepeated, mixed, tokens = kept
    assert set(identified) == set(range(34))
    assert set(distinct) == set(identified) - {30, 31}
    assert set(unrepeated) == set(distinct)
    assert all(unrepeated[i].text == clean[i] for i in range(30))
    assert passage in unrepeated[32].text and passage[:200] not in unrepeated[33].text
    assert set(mixed) == set(tokens) == set(unrepeated)
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in tokens.values())


def test_empty_documents(spark):
    documents = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        documents = stored(stage(spark, documents, "unused"), "stage")
        assert documents.count() == 0


def test_language_stage_uses_what_it_finds(spark):
    rng = random.Random(2)
    words = {"en": "the of and with that river stone", "fr": "été être où là français leçon"}
    known = [(" ".join(rng.choices(words[lang].split(), k=rng.randint(2, 90))), lang) for lang in ("en", "fr") for _ in range(80)]
    # Made up for this test: noise with a letter, and text in a language that no label names.
    strange = [("".join(rng.choices("0123456789#%/+=", k=400)) + "a", None), ("Это обычный текст о погоде. " * 9, None)]
    rows = [*known, ("the river and that stone " * 5, None), ("où là français " * 9, None), *strange, ("12 34", None), (None, "en")]
    documents = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, (t, lang) in enumerate(rows)], SCHEMA)
    found = {r.doc_id: r.lang for r in corpus_pipeline.identified(spark, documents, "unused").collect()}
    assert found == {i: lang for i, (_, lang) in enumerate(known)} | {160: "en", 161: "fr"}
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.identified(spark, unlabelled, "unused").collect()} == set(range(164))
