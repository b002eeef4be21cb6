"""Spelling variants against a comparison of all pairs of words; the words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from vitalake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    bases = ["".join(rnd.choices("abé", k=rnd.randint(6, 9))) for _ in range(60)]
    texts = [None, "", "12 ÷× 7", "Chains chains chains chains chains"]
    for base in bases:
        for times in (200, 30, 5):
            at = rnd.randrange(len(base))
            word = rnd.choice((base, base[:at] + base[at + 1:], base[:at] + rnd.choice("abé") + base[at:], base[:at] + "b" + base[at + 1:]))
            texts.append(rnd.choice((" ", "-", "\n", "5")).join(rnd.choice((word, word.replace("a", "A"))) for _ in range(times)))
            base = word
    return texts


@pytest.mark.parametrize("group_words", [3, spelling.GROUP_WORDS])
def test_variants_equal_a_comparison_of_all_pairs(spark, texts, group_words):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    counts = Counter(w.replace("A", "a").lower() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    want = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        want.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    got = spelling.spelling_variants(spelling.letter_runs(docs), group_words=group_words).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert sum(r["root"] != r["word"] for r in got) > 20 and any(r["form"] not in (None, r["root"]) for r in got)


def test_no_words(spark):
    assert spelling.spelling_variants(spelling.letter_runs(spark.createDataFrame([(1, None), (2, "few words here")], "doc_id long, text string"))).count() == 0
