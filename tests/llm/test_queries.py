"""Every document query and every pipeline stage against a plain Python version, on small made-up tables with nulls and repeats."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitalake.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\x0b\x0c\r"


def words(text):
    return WORD.findall(text or "")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def crc(key, parts):
    return zlib.crc32(str(key).encode()) % parts


def prose(rnd, n):
    return " ".join("".join(rnd.choices("abcdefgé", k=rnd.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """The insult, the symbols and the benchmark item are made up for the test."""
    rnd = random.Random(11)
    made = {i: prose(rnd, rnd.randint(15, 120)) for i in range(300)}
    for i in range(0, 300, 6):
        made[i] += " zzgrub you zzgrub"
    for i in range(1, 300, 6):
        made[i] = made[i].upper() + " $$$ ### $$$"
    shared = "A line of more than forty characters that many texts share"
    for i in range(2, 60, 6):
        made[i] += f"\n  {shared.upper() if i % 4 else shared}\t\n\n"
    made[300], made[301], made[302], made[303] = None, "", " \n\t", "one two"
    made[304] = made[305] = prose(rnd, 60)
    made[306] = " ".join([*made[304].split()[:-1], "changed"])
    made[307] = f"{prose(rnd, 20)} {ITEM} {prose(rnd, 20)}"
    made[308] = "x y z " * 20
    return made


ITEM = prose(random.Random(1), 30)


def write(spark, folder, texts, held_out_labels=None):
    source = {i: None if i % 9 == 8 else f"s{i % 4}" for i in texts}
    spark.createDataFrame([(i, t, "xx", source[i], len(t or ""), "kept", i) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long, time string, target long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 6 != 1), int(i % 6 == 0)) for i in range(300)]
    if held_out_labels is not None:
        labels = [(i, held_out_labels if crc(i, 5) == 0 else q, held_out_labels if crc(i, 4) == 2 else t) for i, q, t in labels]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("texts"), texts)


def rows(df, texts):
    found = {r["doc_id"]: r for r in df.collect()}
    assert set(found) == set(texts) and df.count() == len(texts)
    return found


@pytest.mark.parametrize(("query", "parts", "rest", "bad"), [(queries.toxic_documents, 4, 2, lambda i: i % 6 == 0),
                                                            (queries.quality_of_documents, 5, 0, lambda i: i % 6 != 1)])
def test_models_never_see_held_out_labels(spark, texts, folder, tmp_path, query, parts, rest, bad):
    got = rows(query(spark, folder), texts)
    for i, r in got.items():
        assert r["held_out"] == (crc(i, parts) == rest) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)
    assert sum(r["predicted"] == int(bad(i)) for i, r in got.items() if i < 300) >= 290
    other = rows(query(spark, write(spark, tmp_path, texts, held_out_labels=1)), texts)
    assert {i: r["score"] for i, r in other.items()} == pytest.approx({i: r["score"] for i, r in got.items()})


def test_token_ids(spark, texts, folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files, counts, start = rows(queries.token_ids_of_documents(spark, folder), texts), rows(queries.token_counts_of_documents(spark, folder), texts), 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert tuple(files[i]) == (i, start, len(ids), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)))
        assert tuple(counts[i])[:4] == (i, len((texts[i] or "").encode()), len(ids) - 1, len(ids) - 1 > 1024)
        start += len(ids)


def test_shards(spark, texts, folder):
    got = rows(queries.sharded_documents(spark, folder), texts)
    slots = defaultdict(list)
    for i, r in got.items():
        raw = (texts[i] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(raw) + 1, zlib.crc32(raw), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_probabilities(spark, texts, folder):
    tokens = {i: [*words(fold(t)), None] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if crc(i, 7) != 2 for w in own)
    total = sum(counts.values())
    for i, r in rows(queries.text_probabilities(spark, folder), texts).items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert tuple(r)[1:6] == (crc(i, 7) == 2, len(tokens[i]), sum(w in counts for w in tokens[i]), total, pytest.approx(base))
        assert r["score"] < 0


def test_mix(spark, texts, folder):
    got = rows(queries.mixed_documents(spark, folder), texts)
    sizes = {i: len(words(t)) for i, t in texts.items()}
    groups = defaultdict(list)
    for i, r in got.items():
        assert r["size"] == sizes[i] and r["taken"] in range(0, 3 * sizes[i] + 1)
        groups[r["source"]].append(r)
    weights = dict(zip(sorted(groups, key=lambda s: (s is None, s or "")), (1, 2, 3, 1, 2), strict=True))
    total = {s: sum(r["size"] for r in own) for s, own in groups.items()}
    target, full = {}, set()
    while True:  # share what full sources leave among the others
        left, shares = sum(total.values()) - sum(3 * total[s] for s in full), sum(w for s, w in weights.items() if s not in full)
        target = {s: 3.0 * total[s] if s in full else left * w / shares for s, w in weights.items()}
        over = {s for s in weights if target[s] > 3 * total[s]} - full
        if not over:
            break
        full |= over
    for s, own in groups.items():
        assert {r["source_size"] for r in own} == {total[s]} and own[0]["target"] == pytest.approx(target[s])
        assert abs(sum(r["taken"] for r in own) - target[s]) <= max(r["size"] for r in own)


def test_quality_counts(spark, texts, folder):
    for i, r in rows(queries.quality_verdicts(spark, folder), texts).items():
        own, windows = words(texts[i]), defaultdict(list)
        for k in range(len(own) - 7):
            windows[tuple(own[k:k + 8])].append(k)
        repeated = len({j for at in windows.values() if len(at) > 1 for k in at for j in range(k, k + 8)})
        failed = len(own) < 20 or 100 * repeated > 30 * len(own)
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["base_failed"]) == (len(own), sum(map(len, own)), repeated, failed)
        assert not (failed and r["kept"])


def test_lines_left(spark, texts, folder):
    lines, holders = {i: (t or "").split("\n") for i, t in texts.items()}, defaultdict(set)
    for i, own in lines.items():
        for line in own:
            holders[fold(line.strip(SPACE))].add(i)
    for i, r in rows(queries.documents_without_shared_lines(spark, folder), texts).items():
        left = [x for x in lines[i] if len(k := fold(x.strip(SPACE))) < 40 or len(holders[k]) < 5 or i == max(holders[k])]
        assert tuple(r) == (i, len(lines[i]), len(lines[i]) - len(left), hashlib.sha256("\n".join(left).encode()).hexdigest())
    assert any(len(h) >= 5 for k, h in holders.items() if len(k) >= 40)


def test_similar_documents(spark, texts, folder):
    sets = {i: {tuple(own[k:k + 3]) for k in range(max(len(own) - 2, 1))} if (own := words(fold(t))) else set() for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = rows(queries.similar_documents(spark, folder), texts)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in texts}
    assert group[305] == group[306] == 304


def test_pipeline_stages(spark, texts, folder):
    docs, columns = spark.read.parquet(f"{folder}/documents.parquet"), None
    seen = [set(texts)]
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.saved(stage(spark, docs, folder))
        assert docs.columns[:len(columns)] == columns, name
        seen.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    toxic, similar, leaks, mixed, shards = (before - after for before, after in zip(seen, seen[1:], strict=False))
    assert toxic == set(range(0, 300, 6))
    assert len(similar & {304, 305, 306}) == 2 and not similar - {304, 305, 306}
    assert leaks == {307} and not shards
    assert docs.where((F.col("time") != "kept") | (F.col("target") != F.col("doc_id"))).count() == 0
