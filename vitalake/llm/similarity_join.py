"""Documents whose sets of word shingles are similar, by PartEnum signatures and an exact comparison.

Two sets of a and b elements with Jaccard similarity t differ in at most
``(a + b)(1 - t) / (1 + t)`` elements.  Sizes are grouped in bands so that
similar sets share one.  In a band that allows k differences the range of
shingle hashes is cut into more than k / 2 partitions, so in some partition
two similar sets differ once at most.  That partition is cut into three
parts, and every pair of parts gives a signature of the elements in it: one
pair is the same in both sets.  Similar sets thus always share a signature.

Sets that share a signature are first compared by sketches: the parity of
the number of elements in each of about as many cells as the set has
elements.  Two sketches never differ in more cells than their sets differ in
elements, so this rejects no similar pair, and a sketch takes a fiftieth of
its text.  The pairs that remain form candidate groups.  In each the sets
are sorted by size and compared exactly in tiles of bounded size, of which
only a spanning forest of the links leaves the task.  Equal sets are
compared once, however many documents have them.  Most texts are in no
candidate group; a bitmap of those that are keeps the rest from being shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.words import chunked, hashed_words, mix
from vitalake.operators.graph import components
from vitalake.session import saved

PARTS = 3
#: Cells of the smallest and the largest sketch; sets far beyond the largest are compared by their texts alone.
LEAST_CELLS, MOST_CELLS = 64, 1 << 15
#: Sketches on either side of a comparison, those compared in one call, and 64-bit words that numpy holds at once.
SKETCH_BLOCK = 2_048
SKETCH_PACK = 20_000
SKETCH_WORDS = 1 << 21
#: Documents on either side of a tile, and their shingles, at most (a longer text is a side of its own).
BLOCK = 256
BLOCK_SHINGLES = 1_000_000
#: Documents of small groups that are compared in one call, and their shingles, on average.
PACK = 2_000
PACK_SHINGLES = 1_000_000
#: Bits for each row that is looked for among the texts, bits at most (16 MB for an executor), and bits in one of Spark's bitmaps.
BITS_A_ROW, MOST_BITS, BITMAP_BITS = 64, 1 << 27, 1 << 15


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of `width` words of each text; all words, if fewer, are one run."""
    hashes, first = hashed_words(texts)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        n = min(width, b - a)
        runs = np.zeros(max(b - a - n + 1, 0) if n else 0, np.uint64)
        for k in range(n):
            runs = mix(runs * np.uint64(3) + hashes[a + k:a + k + len(runs)])
        sets.append(np.unique(runs))
    return sets


def _node(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(mix(mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))[None]).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """Whether the number of elements in each cell is odd, one bit a cell."""
    cells = min(max(1 << len(shingles).bit_length(), LEAST_CELLS), MOST_CELLS)
    held = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little").tobytes()


def near_by_sketch(sketches: list[bytes], size: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first of those that it may be linked with, directly or through others."""
    width = min(map(len, sketches))
    cells = np.zeros((len(sketches), width // 8), np.uint64)
    for at, s in enumerate(sketches):  # halves laid over each other make the next smaller sketch
        cells[at] = np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8))
    n = len(cells)
    near = np.zeros((n, n), bool)
    step = max(1, SKETCH_WORDS // cells.size)
    for a in range(0, n, step):
        differ = np.bitwise_count(cells[a:a + step, None] ^ cells[None]).sum(axis=2, dtype=np.int64)
        near[a:a + step] = (100 + percent) * differ <= (100 - percent) * (size[a:a + step, None] + size[None])
    first = np.arange(n)
    while True:
        found = np.where(near, first[None], n).min(axis=1)
        found = found[found]
        if (found == first).all():
            return first
        first = found


def size_bands(size: int, percent: int) -> list[tuple[int, int]]:
    """``(first, last)`` sizes of the one or two bands in which a set of this size looks for partners."""
    low, high, found = 1, 1, []
    while low <= size:
        high = max(low * 10_000 // percent ** 2, low)
        if size <= high:
            found.append((low, high))
        low = high + 1
    if 100 * size >= percent * low:
        found.append((low, max(low * 10_000 // percent ** 2, low)))
    return found


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set in its size bands.

    A pair of parts without elements tells nothing.  Some partitions more
    than needed are cut, so that a set may leave out the signatures of as
    many partitions with an empty pair; a set with still more of them keeps
    them all.
    """
    found = []
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
    for low, high in size_bands(len(shingles), percent):
        differences = 2 * high * (100 - percent) // (100 + percent)
        if not differences:
            continue
        needed = differences // 2 + 1
        spare = 2 + needed // 25
        cuts = (needed + spare) * PARTS
        bounds = np.arange(1, cuts, dtype=np.uint64) * np.uint64((1 << 64) // cuts)
        at = np.concatenate([[0], np.searchsorted(shingles, bounds), [len(shingles)]])
        count, held = np.diff(at).reshape(-1, PARTS), (total[at[1:]] - total[at[:-1]]).reshape(-1, PARTS)
        place = np.arange(cuts, dtype=np.uint64).reshape(-1, PARTS)
        subsets = mix(held.sum(axis=1, keepdims=True) - held + mix(place + np.uint64(low << 32)))
        empty = count.sum(axis=1, keepdims=True) == count
        found.append(subsets[~empty] if empty.any(axis=1).sum() <= spare else subsets.ravel())
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def _members(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunked(batch["text"].to_pylist()):
                sets = shingle_sets(texts, width)
                yield pa.RecordBatch.from_arrays([
                    batch["key"].slice(at, len(texts)), batch["text_hash"].slice(at, len(texts)),
                    pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array([sketch(s) for s in sets], pa.binary())],
                    ["key", "text_hash", "node", "n_shingles", "sketch"])
    return run


def _signed(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task sign once
        for batch in batches:
            for _, texts in chunked(batch["text"].to_pylist()):
                nodes, signed = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for s in shingle_sets(texts, width):
                    if len(s) and (node := _node(s)) not in seen:
                        seen.add(node)
                        signed.append(signatures(s, percent))
                        nodes.append(np.full(len(signed[-1]), node, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signed)), pa.array(np.concatenate(nodes))], ["signature", "node"])
    return run


def _sketches_compared(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, tile in rows.groupby(["signed", "tile_i", "tile_j"]):
            node = tile["node"].to_numpy()
            first = near_by_sketch(tile["sketch"].tolist(), tile["size"].to_numpy(), percent)
            out.append(np.stack([node, node[first]], axis=1)[first != np.arange(len(node))])
        return pd.DataFrame(np.unique(np.concatenate(out), axis=0), columns=["node", "first"])
    return run


def _candidates(signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)``: groups of sets that share signatures and have similar sketches.

    The same sets often share many signatures; they are compared once.  A
    signature of very many sets is dealt to blocks, each pair of them a task.
    """
    same = Window.partitionBy("signature")
    met = signed.select("node", F.min("node").over(same).alias("least"), F.max("node").over(same).alias("most"),
                        F.bit_xor("node").over(same).alias("all"), F.count("node").over(same).alias("n")).where("least < most")
    groups = saved(met.select(F.xxhash64("least", "most", "all", "n").alias("signed"), "n", "node").distinct())
    packs = max(1, groups.count() // SKETCH_PACK)
    blocks = F.ceil(F.col("n") / SKETCH_BLOCK)
    dealt = groups.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).select(
        "signed", "node", F.least("block", "other").alias("tile_i"), F.greatest("block", "other").alias("tile_j"),
        F.when(F.col("n") <= SKETCH_BLOCK, F.pmod("signed", F.lit(packs))).otherwise(
            F.xxhash64("signed", F.least("block", "other"), F.greatest("block", "other"))).alias("pack"))
    near = dealt.join(sets.select("node", "size", "sketch"), "node").groupBy("pack").applyInPandas(
        _sketches_compared(percent), "node long, first long")
    return components(near.distinct(), "node", "first")


def shared_elements(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each left set has in common with each right one."""
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    split = sum(len(s) for s in left)
    both = np.zeros(len(values), np.int8)
    both[column[:split]] = 1
    both[column[split:]] |= 2
    place = np.cumsum(both == 3) - 1
    common = np.zeros((len(left), len(right)), np.float32)
    use = both[column] == 3
    row, column = row[use], place[column[use]]
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        here = (column >= start) & (column < start + 4096)
        table = np.zeros((len(left) + len(right), 4096), np.float32)
        table[row[here], column[here] - start] = 1
        common += table[:len(left)] @ table[len(left):].T
    return common.astype(np.int64)


def _compared(width: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, i, j), tile in rows.drop_duplicates(["tile_i", "tile_j", "node"]).groupby(["component", "tile_i", "tile_j"]):
            sets = [s for _, texts in chunked(tile["text"]) for s in shingle_sets(texts, width)]
            block, node, copies = tile["block"].to_numpy(), tile["node"].to_numpy(), tile["copies"].to_numpy()
            left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
            size = np.array([len(s) for s in sets])
            common = shared_elements([sets[k] for k in left], [sets[k] for k in right])
            linked = 100 * common >= percent * (size[left][:, None] + size[right][None] - common)
            links = np.zeros(len(sets), np.int64)
            links[left] += linked @ copies[right]
            if i == j:
                links -= copies  # each set meets itself
            else:
                links[right] += linked.T @ copies[left]
            both = np.zeros((len(sets), len(sets)), bool)
            both[np.ix_(left, right)] = linked
            both |= both.T
            root = np.full(len(sets), -1)
            for k in range(len(sets)):
                front = [k] if root[k] < 0 else []
                while front:
                    root[front] = k
                    front = np.flatnonzero(both[front].any(axis=0) & (root < 0))
                    front = front.tolist()
            out.append(pd.DataFrame({"node": node, "root": node[root], "links": links}))
        return pd.concat(out)
    return run


def possible_matches(rows: DataFrame, by: list[str], wanted: DataFrame, wanted_by: list[str]) -> DataFrame:
    """The rows whose `by` columns `wanted` may hold: all that it does hold and few others, without a shuffle of `rows`.

    Beyond two million wanted rows more and more others pass, up to all of them.
    """
    bits = min(max(BITS_A_ROW * wanted.count(), BITMAP_BITS), MOST_BITS)

    def spot(columns: list[str]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(bits))

    part, place = F.floor(F.col("__spot") / BITMAP_BITS), F.col("__spot") % BITMAP_BITS
    maps = wanted.select(spot(wanted_by).alias("__spot")).groupBy(part.alias("__part")).agg(F.bitmap_construct_agg(place).alias("__map"))
    byte = F.conv(F.hex(F.substring("__map", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.withColumn("__spot", spot(by)).withColumn("__part", part)
    return placed.join(F.broadcast(maps), "__part").where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)


def _groups(docs: DataFrame, key: str, text: str, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Rows with the node of their shingle set, and for each linked node its component and links to other sets."""
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    kind = source.schema["key"].dataType.simpleString()
    members = saved(source.mapInArrow(_members(width), f"key {kind}, text_hash long, node long, n_shingles long, sketch binary"))
    signed = source.select("text").mapInArrow(_signed(width, percent), "signature long, node long")
    sets = members.where("node is not null").groupBy("node").agg(
        F.min(F.struct("key", "text_hash")).alias("one"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    candidates = _candidates(signed, sets, percent)
    by_size = Window.partitionBy("component").orderBy("size", "node")
    ahead = F.sum("size").over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    share = (F.row_number().over(by_size) - 1) / BLOCK + F.coalesce(ahead, F.lit(0)) / BLOCK_SHINGLES
    placed = saved(candidates.join(sets.drop("sketch"), "node").withColumn("block", F.floor(share)))
    blocks = placed.groupBy("component", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    i, j = blocks.alias("i"), blocks.alias("j")
    tiles = i.join(j, (F.col("i.component") == F.col("j.component")) & (F.col("i.block") <= F.col("j.block")) & (
        100 * F.col("i.most") >= percent * F.col("j.least"))).select(
        F.col("i.component").alias("component"), F.col("i.block").alias("tile_i"), F.col("j.block").alias("tile_j"))
    sides = tiles.withColumn("block", F.explode(F.array_distinct(F.array("tile_i", "tile_j"))))
    alone = F.max("block").over(Window.partitionBy("component")) == 0
    rows, shingles = placed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    packs = max(1, rows // PACK, shingles // PACK_SHINGLES)
    # As a table of known size it is sent to the texts if it is small, so that they are not shuffled.
    work = saved(placed.withColumn("alone", alone).join(sides, ["component", "block"]).withColumn("pack", F.when(
        F.col("alone"), F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.xxhash64("component", "tile_i", "tile_j"))))
    compared = possible_matches(source, ["key", "text_hash"], work, ["one.key", "one.text_hash"])
    texts = compared.join(work, (compared["text_hash"] == F.col("one.text_hash")) & compared["key"].eqNullSafe(F.col("one.key")))
    found = saved(texts.select("pack", "component", "tile_i", "tile_j", "block", "node", "copies", "text").groupBy("pack").applyInPandas(
        _compared(width, percent), "node long, root long, links long"))
    linked = components(found.where("node <> root"), "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    return members, links.join(linked, "node", "left")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``(<key>, n_shingles, component_id, n_links)`` for every row.

    Rows are linked when their sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` / 100, ASCII case aside; ``component_id``
    is the smallest key reachable by links and ``n_links`` the number of other
    rows linked directly.  A text with fewer words is one shingle; null and
    empty texts have none and are linked with nothing.  Repeated rows are
    copies of each other.  Null keys never name a component that has others.
    """
    members, linked = _groups(docs, key, text, width, percent)
    copies = members.where("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("least"))
    nodes = saved(copies.join(linked, "node", "left").select(
        "node", "copies", "least", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "node").alias("component")))
    named = nodes.join(nodes.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return members.join(named, "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("copies") - 1 + F.col("links"), F.lit(0)).alias("n_links"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows without those that similar rows with a smaller key stand for; rows without words all stay."""
    members, linked = _groups(docs, key, text, width, percent)
    equal = members.groupBy("node", "key", "text_hash").agg(F.count(F.lit(1)).alias("rows"))
    grouped = equal.join(linked.select("node", "component"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    one = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash", "rows")).alias("one")
    kept = grouped.where("node is not null").groupBy("component").agg(one).select("one.key", "one.text_hash", (F.col("one.rows") > 1).alias("repeated"))
    wordless = grouped.where("node is null").select("key", "text_hash", F.lit(False).alias("repeated"))
    chosen = saved(kept.unionByName(wordless).select(F.col("key").alias("__key"), F.col("text_hash").alias("__hash"), F.col("repeated").alias("__repeated")))
    hashed = docs.withColumn("__text_hash", F.xxhash64(text))

    def rows(of: DataFrame, among: DataFrame = hashed) -> DataFrame:
        return among.join(of, (F.col("__text_hash") == F.col("__hash")) & F.col(key).eqNullSafe(F.col("__key")))

    turn = F.row_number().over(Window.partitionBy("__text_hash", key).orderBy("__hash"))
    repeated = chosen.where("__repeated")
    first = rows(repeated, possible_matches(hashed, [key, "__text_hash"], repeated, ["__key", "__hash"])).withColumn("__turn", turn).where("__turn = 1")
    return rows(chosen.where("not __repeated")).select(*docs.columns).unionByName(first.select(*docs.columns))
