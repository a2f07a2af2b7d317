"""Fingerprints, neighbours, mixing, tokens, near duplicates and repeated
passages against brute force, on rows that the tests make up."""

import os
import random
import tracemalloc
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpair.llm import bpe, fingerprints, jaccard, mixing, neighbours, passages
from adpair.operators.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "ré", "st") for b in ("a", "en", "ing", "tor", "ß", "x")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Originals, exact and near copies, shared passages and odd texts; invented."""
    rng = random.Random(1)
    out = [prose(rng, rng.choice([3, 30, 120, 400])) for _ in range(60)]
    shared = prose(rng, 80)
    for i in range(0, 40, 2):
        words = out[i].split()
        words[rng.randrange(len(words))] = "changed"
        out += [" ".join(words), out[i]]
    out += [prose(rng, 20) + " " + shared + " " + prose(rng, rng.randint(0, 40)) for _ in range(25)]
    return out + [None, "", " \n ", "one", "one", "a" * 3000, "ab " * 9000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With columns named like some that the operators make on the way."""
    rows = [(3 * i + 1, t, "s%d" % (i % 4 % 3) if i % 7 else None) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.withColumn("start", F.lit("own")).withColumn("whole", F.lit("own")).withColumn("anchor", F.lit("own"))


def test_near_duplicates(documents, texts):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    near = [[i != j and bool(a) and bool(b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min([classes[i], *(classes[j] for j, linked in enumerate(row) if linked)]) for i, row in enumerate(near)]
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard.near_duplicates(documents).collect()}
    assert found == {3 * i + 1: (3 * classes[i] + 1, sum(near[i])) for i in range(len(texts))}


def test_near_duplicates_in_blocks(spark, monkeypatch):
    rng = random.Random(2)
    base = prose(rng, 200).split()
    rows = []
    for i in range(40):
        words = list(base)
        words[rng.randrange(200)] = f"w{i}"
        rows.append((i, " ".join(words)))
    documents = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    monkeypatch.setattr(jaccard, "BLOCK", 7)
    found = jaccard.near_duplicates(documents).collect()
    assert len(found) == 41 and {r.class_id for r in found} == {0}
    assert {r.n_links for r in found if r.doc_id} == {40}


def test_crowded_buckets_lose_no_pair(spark):
    # 50 unlike signatures in one bucket; only the second and the last are alike.
    marks = [bytes([i + 1] * 160) for i in range(49)] + [bytes([2] * 160)]
    buckets = spark.createDataFrame([(i, 1, m) for i, m in enumerate(marks)], "doc_id long, bucket long, signature binary")
    block, size = jaccard.BLOCK, spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    jaccard.BLOCK = 10
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        roots = {r.node: r.root for r in connected_components(jaccard._bucket_links(buckets, 0.7)).collect()}
    finally:
        jaccard.BLOCK = block
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert roots[1] == roots[49]


def test_prefix_is_shortened_until_the_recall_is_reached():
    for recall in (0.5, 0.9, 0.998):
        length = jaccard.prefix_length(0.8, recall)
        hit = lambda n: 1 - (1 - 0.8**n) ** jaccard.TREES
        assert hit(length) >= recall and (length == jaccard.LONGEST_PREFIX or hit(length + 1) < recall)


def test_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(40)] + [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    root = {n: n for edge in edges for n in edge}
    for _ in range(100):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: r for n, r in root.items() if any(n in e and e[0] != e[1] for e in edges)}


@pytest.mark.parametrize("in_array", [0, 3, 5000])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages(documents, texts, keep_first, in_array, monkeypatch):
    monkeypatch.setattr(passages, "MOST_IN_ARRAY", in_array)
    length, data = 200, [(t or "").encode() for t in texts]
    seen, total = Counter(), Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    expected = {}
    for n, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            string = d[i:i + length]
            seen[string] += 1
            if seen[string] > 1 if keep_first else total[string] > 1:
                gone[i:i + length] = b"\1" * length
        expected[3 * n + 1] = (bytes(b for b, g in zip(d, gone) if not g), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"))
    left = passages.remove_repeats(documents, length, keep_first)
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in left.collect()} == expected


def test_repeated_rows_keep_their_first_passage(spark):
    text = prose(random.Random(6), 100)
    documents = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    left = passages.remove_repeats(documents, whole_characters=True).orderBy("doc_id").collect()
    assert [bytes(r.kept).decode() for r in left] == [text, text, ""]


def test_tokens_equal_the_tokenizers_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, reference = random.Random(7), Tokenizer.from_file(path)
    parts = ["ab", " c", "'s", "  ", "\n", ".", "1", "é", " ", "　", "中", "😀", "<|endoftext|>", "\x1c", "Hello", " world"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *odd])], "n int, text string").withColumn("token_ids", F.lit("old"))
    found = bpe.decode_tokens(bpe.encode_texts(rows, path).withColumnRenamed("text", "before"), path).collect()
    assert all(r.token_ids == reference.encode(r.before or "", add_special_tokens=False).ids for r in found)
    assert all(r.text == (r.before or "") for r in found)


def test_mixing_meets_weights_and_keeps_every_document(documents):
    mixed = mixing.mix_sources(documents).collect()
    tokens, times = Counter(), Counter((r.doc_id, r.source, r.text) for r in mixed)
    assert len(times) == documents.count() and set(times.values()) <= {1, 2}
    sizes = Counter()
    for (_, source, text), n in times.items():
        sizes[source or ""] += len((text or "").split())
        tokens[source or ""] += n * len((text or "").split())
    rounds = mixing.repetition(sizes, mixing.tempered(sizes, mixing.fit_exponent(sizes)))
    assert max(rounds.values()) == pytest.approx(2, abs=1e-6)
    longest = max(len((text or "").split()) for _, _, text in times)
    assert all(abs(tokens[s] - r * sizes[s]) <= longest for s, r in rounds.items())


def test_exponent_meets_entropy():
    tokens = {"a": 900, "b": 90, "c": 10, "empty": 0}
    exponent = mixing.fit_exponent(tokens, target_entropy=0.9)
    assert mixing.entropy(mixing.tempered(tokens, exponent)) == pytest.approx(0.9)
    assert mixing.fit_exponent(tokens, target_entropy=log(3) + 1) == 0
    assert mixing.fit_exponent({}) == 0


def test_fingerprints(spark, documents):
    found = documents.select("text", fingerprints.simhash(F.col("text")).alias("fingerprint"),
                             fingerprints.ngram_hashes(F.col("text")).alias("grams")).collect()
    for r in found:
        words = (r.text or "").split()
        assert len(r.grams) == (max(1, len(words) - 4) if words else 0)
        votes = sum((((h >> np.arange(64)) & 1) for h in np.array(r.grams, np.int64)), np.zeros(64, int))
        expected = sum(1 << int(b) for b in np.flatnonzero(2 * votes > len(r.grams)))
        assert r.fingerprint % (1 << 64) == expected


def test_all_fingerprints_within_the_radius(spark):
    rng = random.Random(8)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in values for k in (1, 2, 3, 4, 5)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in [*signed, signed[0], None]], "fingerprint long")
    expected = {(a, b) for x, a in zip(values, signed) for y, b in zip(values, signed) if (x ^ y).bit_count() <= 3}
    assert {(r.query, r.found) for r in fingerprints.within_radius(frame, frame, 3).collect()} == expected


def test_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 1000)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(20, 16))
    data = (centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 16))).astype(np.float32)
    data[50:90] = data[49]  # equal vectors
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0, 2.0]), (9005, [float("inf")] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + odd + [(7, data[7].tolist())]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("vector", F.lit(1)))
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores, hits = data.astype(float) @ data.astype(float).T, 0
    for query, pairs in found.items():
        own = np.delete(np.arange(3000), query)
        best = own[np.lexsort((own, -scores[query][own]))[:20]]
        hits += len(set(best.tolist()) & {i for i, _ in pairs})
        assert len(pairs) == 20 and all(s == pytest.approx(scores[query, i], rel=1e-12) for i, s in pairs)
        assert pairs == sorted(pairs, key=lambda p: (-p[1], p[0]))
    assert len(found) == 60 and hits >= 0.9 * 60 * 20


def test_empty_tables(spark, documents):
    none, path = documents.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vectors = neighbours.usable(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    for empty in (jaccard.near_duplicates(none), passages.remove_repeats(none), mixing.mix_sources(none),
                  bpe.decode_tokens(bpe.encode_texts(none, path), path), none.select(fingerprints.simhash(F.col("text"))),
                  neighbours.nearest_neighbours(vectors, vectors)):
        assert empty.count() == 0


def test_memory_grows_with_the_length_of_a_word():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    word = "".join(random.Random(6).choices("acgtACGTé", k=1_000_000))
    with open(path, encoding="utf-8") as f:
        tokenizer = bpe.ByteBpe(f.read())
    tracemalloc.start()
    ids = tokenizer.encode(pa.array([word]))[0].values.to_numpy()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 * len(word)
    assert ids.tolist() == Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids
