"""Token ids of documents as raw binary shards, with constant-time access by document key.

A shard holds the ids of a range of keys in key order, two bytes each (four
for vocabularies over 65,536), and an index.  The index is a minimal perfect
hash: each key has a slot of its own and no slot is empty.  The slot holds a
fingerprint of the key, which tells unknown keys, and the place of the
document's ids.  Keys are first hashed to small buckets; each bucket stores
the multiplier that sends its keys to free slots, or the slot of its only key.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.pieces import PieceIds
from vitalake.llm.shared_files import mapped, new_folder, open_new, write
from vitalake.llm.words import chunked
from vitalake.session import saved

TEXT_PER_SHARD = 64 << 20
SLOT = np.dtype([("fingerprint", "<u4"), ("length", "<u4"), ("start", "<u8")])
WORD = (1 << 64) - 1


def perfect_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket values and the slot of each of the distinct 64-bit hashes."""
    n = len(hashes)
    if len(np.unique(hashes)) < n:
        raise ValueError("two keys of a shard have the same hash")
    buckets: dict[int, list[int]] = {}
    keys = hashes.tolist()
    for i, b in enumerate((hashes % np.uint64(n // 3 + 1)).tolist()):
        buckets.setdefault(b, []).append(i)
    value, slot, taken = np.zeros(n // 3 + 1, np.int64), np.zeros(n, np.int64), bytearray(n)
    free = 0
    for b, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
        if len(members) == 1:
            free = taken.index(0, free)
            places, value[b] = [free], -free - 1
        else:
            factor = 1
            while True:
                places = [((keys[i] * factor & WORD) >> 32) * n >> 32 for i in members]
                if not any(taken[p] for p in places) and len(set(places)) == len(places):
                    break
                factor += 2
            value[b] = factor
        for i, p in zip(members, places, strict=True):
            slot[i], taken[p] = p, 1
    return value, slot


def slots_of(hashes: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """The slot of each hash in an index of n keys; unknown keys get the slot of some other."""
    own = np.asarray(value)[(hashes % np.uint64(n // 3 + 1)).astype(np.int64)]
    spread = ((hashes * own.astype(np.uint64)) >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
    return np.where(own < 0, -own - 1, spread.astype(np.int64))


@dataclass
class TokenFiles:
    """A folder of shards and, in key order, a row for each with its files, key range and first token."""
    folder: str
    shards: list
    id_type: str


def _written(folder: str, pieces, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = pieces.value
        end = np.array([end_id], encode.id_type).tobytes()
        lengths, hashes, last = [], [], None
        name, out = open_new(folder, "ids")
        with out:
            for batch in batches:
                hashes.append(batch["hash"].to_numpy())
                last = batch["key"].slice(max(batch.num_rows - 1, 0)) if batch.num_rows else last
                for _, texts in chunked(batch["text"].to_pylist()):
                    ids, begins = encode(texts, end)
                    out.write(ids)
                    lengths.append(np.diff(begins) // len(end))
        if last is None:
            return
        keys, length = np.concatenate(hashes).view(np.uint64), np.concatenate(lengths)
        value, slot = perfect_hash(keys)
        table = np.zeros(len(keys), SLOT)
        table["fingerprint"][slot] = keys & np.uint64(0xFFFFFFFF)
        table["length"][slot] = length
        table["start"][slot] = np.cumsum(length) - length
        files = write(folder, buckets=value, slots=table)
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), last, pa.array([int(length.sum())]), pa.array([name]),
                                          *(pa.array([files[k]]) for k in ("buckets", "slots"))],
                                         ["shard", "last", "tokens", "ids", "buckets", "slots"])
    return run


def _identity(turn):
    return F.xxhash64("key", F.col("key").isNull(), turn.cast("int")).alias("hash")


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> TokenFiles:
    """Encode all texts (null as empty), each followed by `end_id`, into shards in ascending key order.

    `tokenizer` is the content of a byte-level tokenizer's file.  Rows without
    a key come first.  Rows that share a key lie side by side in the order of
    their texts' hashes.
    """
    spark = docs.sparkSession
    folder, model = new_folder(spark, "tokens"), json.loads(tokenizer)
    largest = max(*model["model"]["vocab"].values(), *(t["id"] for t in model["added_tokens"]), end_id)
    id_type = "<u2" if largest < 1 << 16 else "<u4"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turn = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("text")))
    ranged = rows.repartitionByRange(max(8, size // TEXT_PER_SHARD), "key").select("key", "text", _identity(turn))
    kind = rows.schema["key"].dataType.simpleString()
    done = saved(ranged.mapInArrow(_written(folder, spark.sparkContext.broadcast(PieceIds(tokenizer, id_type)), end_id),
                                   f"shard int, last {kind}, tokens long, ids string, buckets string, slots string"))
    return TokenFiles(folder, done.orderBy("shard").collect(), id_type)


def _read(files: TokenFiles):
    lasts = np.array([s["last"] for s in files.shards if s["last"] is not None])
    nameless = len(files.shards) - len(lasts)
    before = np.cumsum([0, *(s["tokens"] for s in files.shards)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = {}
        for batch in batches:
            keys, hashes = batch["key"], batch["hash"].to_numpy().view(np.uint64)
            named = np.flatnonzero(keys.is_valid())
            shard = np.zeros(len(keys), np.int64)
            shard[named] = nameless + np.searchsorted(lasts, np.array(keys.take(pa.array(named)).to_pylist()))
            for k in np.unique(shard[shard < len(files.shards)]):
                if k not in opened:
                    own = files.shards[k]
                    opened[k] = (mapped(files.folder, own["ids"], files.id_type), mapped(files.folder, own["buckets"], np.int64),
                                 mapped(files.folder, own["slots"], SLOT))
                ids, buckets, slots = opened[k]
                rows = np.flatnonzero(shard == k)
                found = slots[slots_of(hashes[rows], buckets, len(slots))]
                known = found["fingerprint"] == (hashes[rows] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                rows, found = rows[known], found[known]
                for at in range(0, len(rows), 500):
                    part = found[at:at + 500]
                    yield pa.RecordBatch.from_arrays([
                        keys.take(pa.array(rows[at:at + 500])), pa.array((part["start"] + np.uint64(before[k])).astype(np.int64)),
                        pa.array([ids[s:s + n].astype("<u4").tobytes() for s, n in zip(part["start"].tolist(), part["length"].tolist(), strict=True)],
                                 pa.binary())], ["key", "start", "ids"])
    return run


def read_tokens(files: TokenFiles, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(<key>, start, ids)`` of the documents with the given keys; unknown keys give no row.

    ``start`` counts the tokens of all documents before it, ``ids`` are
    little-endian unsigned 32-bit numbers.  A key asked for n times gives the
    first n documents that share it.
    """
    asked = keys.select(F.col(key).alias("key")).groupBy("key").count()
    turns = asked.select("key", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("turn")).select("key", _identity(F.col("turn")))
    kind = asked.schema["key"].dataType.simpleString()
    return turns.mapInArrow(_read(files), f"key {kind}, start long, ids binary").withColumnRenamed("key", key)
