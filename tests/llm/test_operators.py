"""Operators on small made-up texts, against plain Python versions, with nulls, repeats, ties and empty tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalake.llm import (decontamination, language_model, line_dedup, mixing, quality_model, quality_rules, sharding,
                          similarity_join, token_files, toxicity)
from vitalake.llm.words import words

SCHEMA = "doc_id long, text string, source string, shard string, score string"
SPACE = " \t\n\x0b\x0c\r"


def prose(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choices("abcdeé", k=rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: near and exact copies, shared lines, odd white space, nulls, repeated rows and keys."""
    rnd = random.Random(3)
    shared = prose(rnd, 12)
    found = [(i, prose(rnd, rnd.randint(1, 150)) + ("\n  " + shared.upper() + "\t" if i % 4 == 0 else ""), f"s{i % 3}") for i in range(60)]
    base = prose(rnd, 120).split()
    for i in range(60, 90):
        copy = list(base)
        for _ in range(rnd.randint(0, 3)):
            copy[rnd.randrange(len(copy))] = "changed"
        found.append((i, " ".join(copy), "s0"))
    found += [(90, None, None), (91, "", "s1"), (92, " \n\t ", None), (None, "no key here", "s1"), (None, None, "s2"), (5, found[5][1], "s2"),
              (5, found[5][1], "s2"), (7, "another text under the same key", "s2"), (95, prose(rnd, 30_000), "s1")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_shards_match_the_mixture(docs, rows, nothing):
    got = sharding.interleaved_shards(docs, 4).collect()
    again = sharding.interleaved_shards(docs.repartition(3), 4).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, n in Counter(r[2] for r in rows).items():
        held = Counter(r["shard"] for r in got if r["source"] == source)
        assert all(abs(held[s] - n / 4) <= 2 for s in range(4))
    assert sharding.interleaved_shards(nothing, 4).count() == 0


def test_mix_meets_its_targets(docs, rows, nothing):
    got = mixing.mixed(docs, F.size(words(F.col("text")))).collect()
    assert len(got) == len(rows)
    largest = max(r["size"] for r in got)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["size"] * r["times"] for r in own) - own[0]["target"]) <= largest / 2 + 1
        assert all(0 <= r["times"] <= 3 for r in own) and own[0]["target"] <= 3 * own[0]["source_size"]
    assert mixing.mixed(nothing, F.lit(1)).count() == 0


def test_mixed_rows_stay_as_they_are(docs):
    """Columns named like those that the mix works with keep their values."""
    named = docs.select("doc_id", "text", "source", *(F.lit(n).alias(n) for n in ("time", "size", "target", "times", "row", "amount")))
    size = F.size(words(F.col("text")))
    taken = Counter(map(tuple, mixing.repeated(named, size).collect()))
    want = Counter()
    for r in mixing.mixed(named, size).collect():
        want[r["doc_id"], r["text"], r["source"], "time", "size", "target", "times", "row", "amount"] += r["times"]
    assert taken == +want


def test_excess_is_shared_again(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 10), (None, 1000)], "source string, total long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources, (1, 2, 3), 3).collect()}
    assert got["b"] == 30 and got["a"] == pytest.approx(1080 / 4) and got[None] == pytest.approx(1080 * 3 / 4)


def test_text_statistics(spark, nothing):
    run = "one two three four five six seven eight"
    texts = [None, "", f"{run} {run}\n# a\n# a\n \n \n", f"{run} nine {run} {run}", "x " * 40, "é #|<> é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.text_statistics(docs).collect():
        text = r["text"] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        at = defaultdict(list)
        for i in range(len(found) - 7):
            at[tuple(found[i:i + 8])].append(i)
        covered = {k for v in at.values() if len(v) > 1 for i in v for k in range(i, i + 8)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(covered))
    assert quality_rules.judged(nothing).count() == 0


def test_rules_keep_prose_and_drop_symbols(spark):
    docs = spark.createDataFrame([(1, "A plain line of text about nothing."), (2, "$$$ *** ### %%% $$$"), (3, "ALL OF THIS IS LOUD"), (4, None)],
                                 "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.judged(docs).collect()} == {1: True, 2: False, 3: False, 4: True}


@pytest.mark.parametrize(("width", "percent", "block_shingles"), [(3, 90, 300), (5, 80, similarity_join.BLOCK_SHINGLES)])
def test_similar_groups(docs, rows, nothing, width, percent, block_shingles, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(similarity_join, "SKETCH_BLOCK", 3 if block_shingles == 300 else similarity_join.SKETCH_BLOCK)
    sets = []
    for _, text, _ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
        sets.append({tuple(found[i:i + width]) for i in range(max(len(found) - width + 1, 1))} if found else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                links[a] += 1
                links[b] += 1
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], len(s), least[g], n) for r, s, g, n in zip(rows, sets, group, links, strict=True)]
    got = similarity_join.similar_groups(docs, width=width, percent=percent).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    kept = similarity_join.one_of_each_group(docs, width=width, percent=percent)
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + sum(not s for s in sets)
    assert similarity_join.similar_groups(nothing).count() == 0


def test_benchmark_items_are_found(spark, docs, nothing):
    rnd = random.Random(8)
    items = [(i, prose(rnd, n)) for i, n in enumerate((2, 6, 9, 14, 20, 33, 60, 200))] + [(8, None), (9, "")]
    planted = [(1000 + i, f"{prose(rnd, 17 + i)} {text.encode().upper().decode() if i % 2 else text}\n{prose(rnd, 9)}") for i, text in items[:8]]
    planted.append((1100, " ".join(prose(rnd, 11).split() + items[6][1].split()[3:])))
    mixed = docs.select("doc_id", "text").unionByName(spark.createDataFrame(planted, "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(mixed, benchmark).collect()}
    assert {(1000 + i, i) for i in range(2, 8)} | {(1100, 6)} <= got
    assert all(doc >= 1000 or item < 2 for doc, item in got if doc is not None)
    assert decontamination.contaminated(nothing, benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.where("item_id > 7")).count() == 0


def test_edited_benchmark_items_are_found_at_their_best_place(spark):
    """Copies with a word inserted or deleted, or a part moved, against a comparison with every run of the item's length."""
    rnd = random.Random(12)

    def shingles(run):
        return {tuple(run[i:i + 5]) for i in range(len(run) - 4)}

    def weight(found):
        return sum(min(sum(map(len, s)), 63) for s in found)

    items = [prose(rnd, n).split() for n in (24, 45, 52, 59, 90)]
    planted, want = [], {}
    for key in range(200):
        number = key % len(items)
        item = items[number]
        at = rnd.randrange(1, len(item))
        copy = (item[:at] + ["added"] + item[at:], item[:at] + item[at + 1:], item[at:] + item[:at])[key // 5 % 3]
        text = prose(rnd, rnd.randint(1, 30)).split() + copy + prose(rnd, rnd.randint(1, 30)).split()
        planted.append((key, " ".join(text)))
        of_item = shingles(item)
        runs = ((start, shingles(text[max(start, 0):start + len(item)])) for start in range(5 - len(item), len(text)))
        similarity, before = max((weight(run & of_item) / weight(run | of_item), -start) for start, run in runs)
        if similarity >= 0.8:
            want[key, number] = -before, pytest.approx(similarity)
    got = decontamination.contaminated(spark.createDataFrame(planted, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")).collect()
    assert len(want) > 50
    assert {(r["doc_id"], r["item_id"]): (r["start"], r["similarity"]) for r in got} == want


@pytest.mark.parametrize("bits", [1 << 10, 1 << 20])
def test_shared_lines(docs, rows, nothing, bits):
    holders = defaultdict(set)
    for key, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[folded(line.strip(SPACE))].add(key)
    want = []
    for key, text, _ in rows:
        own = (text or "").split("\n")
        left = [x for x in own if len(k := folded(x.strip(SPACE))) < 40 or len(holders[k]) < 5 or key == max(h for h in holders[k] if h is not None)]
        want.append((key, "\n".join(left), len(own), len(own) - len(left)))
    got = line_dedup.without_shared_lines(docs, filter_bits=bits).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert line_dedup.without_shared_lines(nothing, filter_bits=bits).count() == 0


def test_perfect_hash_is_minimal_and_tells_unknown_keys():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    value, slot = token_files.perfect_hash(keys)
    assert sorted(slot) == list(range(5000))
    assert (token_files.slots_of(keys, value, 5000) == slot).all()


def test_token_files_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    files = token_files.write_tokens(docs, content, 2)
    got = token_files.read_tokens(files, docs).orderBy("start").collect()
    ids = [np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for r in rows]
    assert sorted((str(r["doc_id"]), zlib.crc32(r["ids"])) for r in got) == sorted((str(r[0]), zlib.crc32(i)) for r, i in zip(rows, ids, strict=True))
    assert [r["start"] for r in got] == [sum(len(x["ids"]) // 4 for x in got[:k]) for k in range(len(got))]
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k or 0))
    assert token_files.read_tokens(files, docs.sparkSession.range(5000, 5100).toDF("doc_id")).count() == 0
    assert token_files.read_tokens(token_files.write_tokens(nothing, content, 2), docs).count() == 0


def test_language_model(docs, rows, nothing):
    model = language_model.kneser_ney(docs)
    scorer = language_model.Scorer(model)
    for word in (0, 3, model.size):
        every = np.arange(model.size + 1)
        pairs = np.full(2 * len(every), word)
        pairs[1::2] = every
        assert (10 ** scorer(pairs)[::2]).sum() == pytest.approx(1)
    counts = Counter(w for r in rows for w in [*re.findall(r"[^\x20\x09-\x0D]+", folded(r[1])), None])
    total = sum(counts.values())
    got = {r["doc_id"]: r for r in language_model.text_scores(docs, model).collect()}
    for key, text, _ in rows[:60]:
        own = [*re.findall(r"[^\x20\x09-\x0D]+", folded(text)), None]
        if key not in (5, 7):
            assert got[key]["n_tokens"] == got[key]["n_known"] == len(own)
            assert got[key]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())
    assert language_model.text_scores(docs, language_model.kneser_ney(nothing)).count() == len(rows)


def test_best_segments():
    """Every segment is found by joining neighbours only where that raises the score."""
    at, scores = np.array([2, 4, 40, 41]), np.array([1.0, 2.0, 1.0, 1.0])
    assert [(round(s, 1), a, b) for s, a, b in toxicity.passages(at, scores)] == [(2.9, 2, 4), (2.0, 40, 41)]
    assert toxicity.passages(np.array([0, 5]), np.array([3.0, 3.0])) == [(pytest.approx(5.6), 0, 5)]


def test_toxic_and_poor_texts_score_higher(spark, docs, nothing):
    """The insult and the symbols are made up for the test."""
    rnd = random.Random(2)
    texts = [(i, prose(rnd, 40) + (" zzgrub you zzgrub" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    made = spark.createDataFrame(texts, "doc_id long, text string, label int")
    labels = made.where("doc_id < 300").unionByName(made.limit(1).select(F.lit(None).cast("long").alias("doc_id"), "text", "label"))
    lexicon = toxicity.toxic_words(made, labels, label="label")
    scored = toxicity.toxicity_scores(made, lexicon).collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 5 == 0) for r in scored)
    assert toxicity.without_toxic(docs, lexicon, 0.3).columns == docs.columns
    assert toxicity.toxicity_scores(docs, toxicity.toxic_words(docs, labels.limit(0), label="label")).count() == docs.count()
    assert toxicity.toxicity_scores(nothing, lexicon).count() == 0
    loud = made.withColumn("text", F.when(F.col("label") == 1, F.upper("text")).otherwise(F.col("text")))
    scored = quality_model.quality_scores(loud, labels, label="label").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in scored)
    assert quality_model.quality_scores(docs, labels.limit(0), label="label").count() == docs.count()


def test_few_texts_are_joined_with_the_candidates(spark, monkeypatch):
    """All wanted rows are found, also without a key, and most others stay out before anything is shuffled."""
    rows = spark.range(20_000).selectExpr("nullif(id, 7) AS key", "xxhash64(id % 5000) AS text_hash", "repeat('word ', 20) AS text")
    wanted = rows.where("key % 200 = 3 OR key IS NULL").select(F.struct("key", "text_hash").alias("one"))
    names = {(r["one"]["key"], r["one"]["text_hash"]) for r in wanted.collect()}
    found = similarity_join.possible_matches(rows, ["key", "text_hash"], wanted, ["one.key", "one.text_hash"])
    got = [(r["key"], r["text_hash"]) for r in found.collect()]
    assert len(names) == 101 and names <= set(got) and len(got) < 1_000 and found.columns == rows.columns
    assert similarity_join.possible_matches(rows, ["key"], wanted.limit(0), ["one.key"]).count() == 0
    monkeypatch.setattr(similarity_join, "MOST_BITS", 8)  # a map that is too small lets more rows pass, but loses none
    assert names <= {(r["key"], r["text_hash"]) for r in similarity_join.possible_matches(
        rows, ["key", "text_hash"], wanted, ["one.key", "one.text_hash"]).collect()}


def test_sketches_reject_no_similar_pair():
    """Sets that differ in as many elements as the limit lets them, beside unlike ones, which are mostly told apart."""
    draw = np.random.default_rng(5)
    for size in (1, 5, 40, 700, 5_000, 40_000):
        one = np.unique(draw.integers(0, 2 ** 63, size, np.uint64))
        gone = len(one) // 5  # what is left has exactly four fifths of the union, if five divides the size
        sets = [one, one[gone:], np.unique(draw.integers(0, 2 ** 63, size, np.uint64)), one]
        first = similarity_join.near_by_sketch([similarity_join.sketch(s) for s in sets], np.array([len(s) for s in sets]), 80)
        assert first[3] == 0
        assert 100 * len(sets[1]) < 80 * len(one) or first[1] == 0
        assert first[2] == 2 or size > similarity_join.MOST_CELLS or size == 1
