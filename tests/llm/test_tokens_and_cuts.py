"""Token counts and rearranged texts against the tokenizer itself and plain slices of the texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalake.llm import fill_in_middle, token_counts
from vitalake.llm.pieces import PieceIds

#: Made-up parts that meet in every way: white space of all kinds, endings after apostrophes, special strings, several scripts.
PARTS = ["the", "ing", " ", "  ", "\n", "\t", "\r\n", "'", "'re", "'r", "'ll", "s", "é", "à", "×", "ж", "中文", "\xa0", "\u2003", "\u3000", "\x1c",
         "½", "5", "12", "!", "--", "_", "<|endoftext|>", "<|", "|>", "😀", "<P>", "<", "P>"]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    return [None, "", " ", *("".join(rnd.choices(PARTS, k=rnd.randint(1, 14))) for _ in range(600)), "word " * 9000, "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 7 else None, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], "x", 1), (3, "another", "y", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, counts string, form long").repartition(4).cache()


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def count(content):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(content)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix_is_counted_exactly(docs, texts, content, count):
    got = token_counts.prefix_counts(docs, content).select("doc_id", "counts", token_counts.token_count(F.col("counts")).alias("n")).collect()
    assert len(got) == len(texts) + 2
    got = {r["doc_id"]: r for r in got if r["doc_id"] != 3}
    for i, text in enumerate(texts):
        if i in (3, 7):
            continue
        text = text or ""
        ends = range(1, len(text) + 1) if len(text) < 100 else (1, len(text) // 3, len(text))
        assert len(got[i]["counts"]) == len(text)
        assert [got[i]["counts"][k - 1] for k in ends] == [count(text[:k]) for k in ends], text
        assert got[i]["n"] == count(text)


def test_longest_prefix_within_a_budget(docs, texts, content, count):
    fits = token_counts.longest_prefix(F.col("counts"), 4)
    for r in token_counts.prefix_counts(docs.where("doc_id > 7 and doc_id < 300"), content).select("doc_id", fits.alias("k")).collect():
        text = texts[r["doc_id"]]
        assert r["k"] == max(k for k in range(len(text) + 1) if count(text[:k]) <= 4)


def test_pieces_give_the_ids_of_whole_texts(texts, content):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(content)
    data, begins = PieceIds(content, "<u4")(texts, np.array([2], "<u4").tobytes())
    for i, text in enumerate(texts):
        assert data[begins[i]:begins[i + 1]].view("<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_texts_are_cut_at_the_drawn_characters(docs, texts):
    got = {r["doc_id"]: r for r in fill_in_middle.rearranged(docs).withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
           if r["doc_id"] not in (3, None)}
    forms = set()
    for i, text in enumerate(texts):
        if i in (3, 7):
            continue
        text, digest = text or "", hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or "<P>" in text or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert tuple(got[i])[1:] == (len(text), *want, text)
        forms.add(want[0])
    assert forms == {"plain", "psm", "spm"}


def test_texts_are_cut_between_words(docs, texts):
    for r in fill_in_middle.rearranged(docs.where("doc_id > 3"), unit="word", plain_percent=0).where("form != 'plain'").collect():
        text = texts[r["doc_id"]]
        for at in (r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]):
            assert at in (0, len(text)) or (text[at - 1] in " \t\n\r\x0b\x0c" and text[at] not in " \t\n\r\x0b\x0c")


def test_empty_tables(docs, content):
    assert token_counts.prefix_counts(docs.limit(0), content).count() == 0
    assert fill_in_middle.rearranged(docs.limit(0)).count() == 0
