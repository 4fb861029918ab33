"""Spelling variants against a plain Python version, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.llm import spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words() -> list[str]:
    """Frequent words, and words that lie one to three edits from one of them."""
    rng = random.Random(3)
    alphabet = "abcéßn"
    words = []
    for _ in range(25):
        word = "".join(rng.choices(alphabet, k=rng.randrange(4, 14)))
        words += [word] * rng.randrange(2, 200)
        for _ in range(12):
            near = word
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(near) + 1)
                near = near[:at] + rng.choice(["", *alphabet]) + near[at + rng.randrange(2):]
            words += [near] * rng.randrange(1, 30)
    return words + ["aaaaaaaa"] * 50 + ["aaaaaaa"] * 9 + ["aaaaaaaab"] * 5


@pytest.mark.parametrize("length", [4, 6])
def test_variants_equal_a_search_of_all_pairs(spark, length):
    words = made_up_words()
    rows = spark.createDataFrame([(w, 1) for w in words] + [(None, 1), ("", 1)], "word string, n int").repartition(3)
    n = {w: k for w, k in Counter(words).items() if len(w) >= length and k >= 5}
    near = {w: [o for o in n if one_edit_apart(w, o)] for w in n}
    best = {w: min(near[w], key=lambda o: (-n[o], o), default=None) for w in n}
    form = {w: o if o and n[o] >= 5 * n[w] else None for w, o in best.items()}
    expected = {}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        expected[word] = (form[word], root, n[word], len(near[word]), n.get(form[word]))
    got = spelling_variants.group_variants(rows, length=length).collect()
    assert {r.word: tuple(r[1:]) for r in got} == expected
    assert any(form.values()) and len(got) == len(expected)


def test_words_of_texts(spark):
    rows = spark.createDataFrame([("Éa's ÄB_c1D",), ("",), (None,)], "text string")
    found = [r[0] for r in rows.select(spelling_variants.words_of(F.col("text"))).collect()]
    assert found == [["Éa", "s", "Äb", "c", "d"], [], None]


def test_no_words_have_no_variants(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_pivots_are_disjoint_and_rarest():
    rng = random.Random(1)
    for _ in range(300):
        ranks = [rng.randrange(9) for _ in range(rng.randrange(3, 12))]
        i, j = spelling_variants.pivots(ranks)
        assert j - i >= 2
        assert ranks[i] + ranks[j] == min(ranks[a] + ranks[b] for b in range(len(ranks)) for a in range(b - 1))
