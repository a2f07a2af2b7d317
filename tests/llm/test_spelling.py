"""Spelling variants against comparisons of all pairs."""

import random

from adpair.llm.spelling import document_words, near_words, one_edit_apart, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_scan_finds_all_pairs():
    rng = random.Random(1)
    for _ in range(100):
        words = sorted({"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(40)})
        pairs = {(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])}
        assert set(one_edit_apart(words)) == pairs


def test_divided_list_finds_all_pairs_once(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("ab", k=rng.randint(1, 9))): rng.randint(1, 50) for _ in range(300)}
    found = near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    expected = sorted((a, b, words[b]) for a in words for b in words if a != b and one_edit(a, b))
    assert sorted(map(tuple, found)) == expected


def test_forms_and_roots(spark):
    counts = {"colour": 150, "colours": 30, "coloers": 5, "color": 900, "letter": 4, "Straße": 7, "straée": 50, "other": 9,
              "planet": 30, "planets": 6, "planer": 6}
    texts = [(i, f"{word}, 7{word}!" if n % 2 == 0 else word, "x") for i, (word, n) in enumerate(counts.items())
             for _ in range(n // 2 if n % 2 == 0 else n)] + [(98, None, "x"), (99, " 12 ", "x")]
    words = document_words(spark.createDataFrame(texts, "doc_id long, text string, word string"))
    found = {r.word: tuple(r)[1:] for r in spelling_variants(words).collect()}
    assert found == {
        "colour": (None, "colour", 150, 1, None), "colours": ("colour", "colour", 30, 2, 150),
        "coloers": ("colours", "colour", 5, 1, 30), "straße": ("straée", "straée", 7, 1, 50),
        "straée": (None, "straée", 50, 1, None), "planet": (None, "planet", 30, 2, None),
        "planets": ("planet", "planet", 6, 1, 30), "planer": ("planet", "planet", 6, 1, 30)}
    assert spelling_variants(words.limit(0)).count() == 0
