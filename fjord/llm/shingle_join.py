"""Join of texts with a high Jaccard similarity of their word shingles, without missing one.

All sets list their shingles in one order, rare ones first. Two sets that are similar enough differ
in few shingles, so the first of those they share stands near the start of both lists. These first
shingles are a set's keys, and only sets with a common key can be similar. Lines and passages that
many unlike texts hold are frequent and come last, so they are seldom keys.

Sets that share keys form blocks. A block is named by the least mark of its sets, the mark being a
set's most frequent key. Close copies of one text have such keys in common, so they come to lie in
few blocks; one most of whose sets lie in a larger one is merged into it. In a block, each set is a
point: how many of its shingles fall into each of 256 hash groups. The points are packed into an
R-tree. The sum of the smaller counts bounds an overlap from above, for a pair of points and for a
point and all below a node. Pairs that pass are compared exactly, unless links already join them.

Texts with equal sets are one set everywhere, named by its hash. Sets are never compared one by
one across the corpus, and a block of any size is split into tiles that fit a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjord.llm.components import connected_components
from fjord.llm.frames import new_folder, packed_texts, saved, text_slices, unpacked
from fjord.llm.word_hashes import sequence_hashes, text_hash, word_hashes

# Shingles are counted in this many hash buckets, sent between machines in ranges.
BUCKETS = 1 << 22
RANGE = 1 << 16
POINT_GROUPS = 256
# Children of a tree node.
NODE = 32
# Shingles and point groups of the sets in half a tile, the work of one task.
TILE = 1 << 22


class Similarity(NamedTuple):
    """Sets link if ``whole`` x intersection >= ``part`` x union; shingles have ``words`` words."""

    words: int = 5
    part: int = 80
    whole: int = 100

    def least_overlap(self, sizes):
        """The smallest intersection of two linked sets whose sizes add up to ``sizes``."""
        return -(-self.part * sizes // (self.part + self.whole))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``, in lower case (A-Z only). A
    text of fewer words is one shingle; one without words has none."""
    found = word_hashes(text or b"", fold_case=True)
    return np.unique(sequence_hashes(found, min(words, len(found)))) if len(found) else found


def shingle_levels(docs: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each hash bucket are in all ``docs`` (id, text), on a scale of
    half powers of two. Its size is fixed, whatever the number of texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for rows in text_slices(batches):
            for text in rows.column(1).to_pylist():
                np.add.at(total, _buckets(shingle_set(text, words)), 1)
        yield from ranges(total)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start, packed in zip(*(c.to_pylist() for c in batch.columns)):
                total[start:start + RANGE] += np.frombuffer(unpacked(packed, 8 * RANGE), np.int64)
        yield from ranges(total)

    def ranges(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = [i for i in range(0, BUCKETS, RANGE) if total[i:i + RANGE].any()]
        packed = [pa.Codec("zstd").compress(total[i:i + RANGE].tobytes(), asbytes=True) for i in starts]
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int32()), pa.array(packed, pa.binary())], names=["start", "counts"])

    schema = "start int, counts binary"
    total = np.zeros(BUCKETS, np.int64)
    for start, packed in docs.select("id", "text").mapInArrow(count, schema).repartition("start").mapInArrow(add, schema).collect():
        total[start:start + RANGE] = np.frombuffer(unpacked(bytes(packed), 8 * RANGE), np.int64)
    return (2 * np.log2(1 + total)).astype(np.uint8)


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20) & np.uint64(BUCKETS - 1)).astype(np.int64)


def rare_keys(shingles: np.ndarray, similarity: Similarity, levels: np.ndarray) -> np.ndarray:
    """Keys of which two linked sets have one in common at least, rare ones first. Linked sets share
    ``part / whole`` of either one's shingles, so the first shared one in any fixed order has at
    least that many behind it; ``levels`` only decides how few other sets have the same keys."""
    shared = -(-similarity.part * len(shingles) // similarity.whole)
    return shingles[np.argsort(levels[_buckets(shingles)], kind="stable")[:len(shingles) - shared + 1]]


def block_links(sets: list[np.ndarray], similarity: Similarity, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between ``sets`` (places in the list) that join all linked ones. With ``side``, only
    sets of different sides are compared."""
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size = size[order]
    levels = [np.array([np.bincount((sets[i] & np.uint64(POINT_GROUPS - 1)).astype(np.int64), minlength=POINT_GROUPS)
                        for i in order], np.int32)]
    while len(levels[-1]) > NODE:
        levels.append(np.array([levels[-1][i:i + NODE].max(axis=0) for i in range(0, len(levels[-1]), NODE)]))
    component, links = np.arange(len(order)), []
    for i in range(1, len(order)):
        low = int(np.searchsorted(size, -(-similarity.part * size[i] // similarity.whole)))
        near = np.arange(len(levels[-1]))
        for depth in range(len(levels) - 1, -1, -1):
            first = near * NODE ** depth   # the smallest set below a node
            near, first = near[(first + NODE ** depth > low) & (first < i)], first[(first + NODE ** depth > low) & (first < i)]
            if not depth:
                near = near[component[near] != component[i]]
                near = first = near if side is None else near[side[order[near]] != side[order[i]]]
            bound = np.minimum(levels[depth][near], levels[0][i]).sum(axis=1)
            near = near[bound >= similarity.least_overlap(size[i] + size[first])]
            if depth:
                near = (near[:, None] * NODE + np.arange(NODE)).ravel()
                near = near[near < len(levels[depth - 1])]
        while len(near):
            j, near = near[0], near[1:]
            overlap = len(np.intersect1d(sets[order[i]], sets[order[j]], assume_unique=True))
            if overlap >= similarity.least_overlap(size[i] + size[j]):
                links.append((int(order[i]), int(order[j])))
                component[component == component[j]] = component[i]
                near = near[component[near] != component[i]]
    return links


_SETS = "id long, n_shingles long, set long, mark long, point binary, blocks array<long>, pivots array<long>, keys array<long>"


def _key_sets(docs: DataFrame, similarity: Similarity, levels: np.ndarray) -> DataFrame:
    """Each document with its set's size, hash (``set``), most frequent key (``mark``) and keys. Within a slice of
    the input, only the first of equal sets has keys, and a key stays with the set of the least mark, the
    others' pivot. ``blocks`` are those of keys that sets of the slice share."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            ids, seen, names, sizes, points = rows.column(0).to_pylist(), set(), [], [], []
            keys, owner, marks = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(rows.num_rows, np.int64)
            for i, text in enumerate(rows.column(1).to_pylist()):
                shingles = shingle_set(text, similarity.words)
                sizes.append(len(shingles))
                points.append(small_point(shingles))
                names.append(int(text_hash(shingles).view(np.int64)) if len(shingles) and ids[i] is not None else None)
                if names[i] is not None and names[i] not in seen:
                    seen.add(names[i])
                    keys.append(rare_keys(shingles, similarity, levels).view(np.int64))
                    owner.append(np.full(len(keys[-1]), i))
                    marks[i] = keys[-1][-1]
            key, owner = np.concatenate(keys), np.concatenate(owner)
            order = np.lexsort((marks[owner], key))
            key, owner = key[order], owner[order]
            start = np.append(True, key[1:] != key[:-1])[:len(key)]
            pivot = owner[np.flatnonzero(start)[np.cumsum(start) - 1]] if len(key) else owner
            pivots: list[set[int]] = [set() for _ in ids]
            blocks: list[set[int]] = [set() for _ in ids]
            for i in np.flatnonzero(pivot != owner):
                pivots[owner[i]].add(names[pivot[i]])
                for held in (owner[i], pivot[i]):
                    blocks[held].add(int(marks[pivot[i]]))
            kept, owned = key[start], owner[start]
            order = np.argsort(owned, kind="stable")
            offsets = np.append(0, np.cumsum(np.bincount(owned, minlength=len(ids)))).astype(np.int32)
            lists = [pa.array([sorted(x) for x in each], pa.list_(pa.int64())) for each in (blocks, pivots)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(marks), pa.array(points, pa.binary()), *lists,
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(kept[order]))],
                names=["id", "n_shingles", "set", "mark", "point", "blocks", "pivots", "keys"])

    return docs.mapInArrow(sets, _SETS)


def _blocks(sets: DataFrame) -> DataFrame:
    """Blocks of sets that share keys: set, block. A key has one row for each slice of the input at
    most, however many sets share it."""
    by_key = Window.partitionBy("key")
    across = (sets.select(F.explode("keys").alias("key"), F.col("set").alias("pivot"), "mark")
              .select("pivot", F.min("mark").over(by_key).alias("block"), F.min("pivot").over(by_key).alias("first"),
                      F.max("pivot").over(by_key).alias("last"))
              .where("first < last").select("pivot", "block").distinct())
    below = sets.select("set", F.explode("pivots").alias("pivot")).distinct()
    return (below.join(across.hint("merge"), "pivot").select("set", "block").union(across)
            .union(sets.select("set", F.explode("blocks"))).distinct())


def small_point(shingles: np.ndarray) -> bytes:
    """How many of ``shingles`` fall into each of 128 hash groups, a byte each; empty if one has more than that holds."""
    counts = np.bincount((shingles & np.uint64(127)).astype(np.int64), minlength=128)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def may_link(sizes: list[int], points: list[bytes], similarity: Similarity) -> np.ndarray:
    """Which sets have a partner among the others, as far as their small points tell."""
    size, known = np.array(sizes), np.array([len(p) > 0 for p in points])
    counts = np.array([np.frombuffer(p or bytes(128), np.uint8) for p in points])
    bound = np.minimum(counts[:, None], counts[None]).sum(axis=2, dtype=np.int64)
    near = (bound >= similarity.least_overlap(size[:, None] + size)) | ~known[:, None] | ~known
    np.fill_diagonal(near, False)
    return near.any(axis=1)


def _likely(blocks: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """``blocks`` without the sets of small ones that can't link with any other there. Unlike texts
    that share a rare phrase by chance go here, before texts are sent."""

    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, kept = None, [], []

        def close() -> None:
            if len(rows) > 1:
                names, sizes, points = zip(*rows)
                kept.extend((names[i], block) for i in np.flatnonzero(may_link(sizes, points, similarity)))

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], names=["set", "block"])

        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if key != block:
                    close()
                    block, rows = key, []
                rows.append(row)
            yield found()
            kept.clear()
        close()
        yield found()

    sizes = blocks.groupBy("block").agg(F.count("*").alias("size"))
    sized = blocks.join(sizes.hint("merge"), "block")
    points = sets.groupBy("set").agg(F.first("n_shingles").alias("n_shingles"), F.first("point").alias("point"))
    small = (sized.where(F.col("size") <= NODE).join(points.hint("merge"), "set")
             .select("block", "set", "n_shingles", "point").repartition("block").sortWithinPartitions("block"))
    return sized.where(F.col("size") > NODE).select("set", "block").union(small.mapInArrow(likely, "set long, block long"))


def _merged(blocks: DataFrame) -> DataFrame:
    """``blocks`` without those that have half of their sets or more in one and the same larger block,
    the largest that these sets lie in: all their sets join that one."""
    sizes = blocks.groupBy("block").agg(F.count("*").alias("size"))
    sized = blocks.join(sizes.hint("merge"), "block")
    homes = sized.groupBy("set").agg(F.max(F.struct("size", "block")).alias("home")).select("set", F.col("home.block").alias("into"))
    held = sized.join(homes.hint("merge"), "set")
    merged = (held.groupBy("block", "size", "into").agg(F.count("*").alias("n")).where("2 * n >= size")
              .groupBy("block").agg(F.max("into").alias("into")).where("into != block"))
    # a block that is itself merged takes none in
    merged = merged.join(merged.select(F.col("block").alias("into")).hint("merge"), "into", "left_anti")
    return (blocks.join(merged.hint("merge"), "block", "left")
            .select("set", F.coalesce("into", "block").alias("block")).distinct())


def _tiles(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Blocks cut into parts of about ``TILE``, each pair of parts being a tile. A set is there as the
    document ``id`` that has it."""
    one = sets.groupBy("set").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    blocks = blocks.join(one.hint("merge"), "set")
    sizes = blocks.groupBy("block").agg(F.ceil(F.sum(F.col("n_shingles") + POINT_GROUPS) / TILE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (blocks.join(sizes.hint("merge"), "block").select("id", "set", "block", part.alias("part"), other.alias("other"))
            .select("id", "set", "block", "part", F.least("part", "other").alias("tile_a"),
                    F.greatest("part", "other").alias("tile_b")))


def _tile_links(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Links (a, b) between sets within each tile of ``texts``: block, tile_a, tile_b, part, set, size, text."""

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(tile: tuple, rows: list[tuple]) -> pa.RecordBatch:
            side = None if tile[1] == tile[2] else np.array([r[0] for r in rows])
            pairs = block_links([r[2] for r in rows], similarity, side)
            return pa.RecordBatch.from_arrays(
                [pa.array([rows[i][1] for i, _ in pairs], pa.int64()), pa.array([rows[j][1] for _, j in pairs], pa.int64())],
                names=["a", "b"])

        tile, rows = None, []
        for batch in text_slices(batches, 6):
            for *key, part, name, size, text in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and tile != key:
                    yield found(tile, rows)
                    rows = []
                tile, shingles = key, shingle_set(unpacked(text, size), similarity.words)
                if len(shingles) and text_hash(shingles).view(np.int64) == name:   # else another text of the same id
                    rows.append((part, name, shingles))
        if rows:
            yield found(tile, rows)

    tile = ["block", "tile_a", "tile_b"]
    return (texts.select(*tile, "part", "set", "size", "text").repartition(*tile).sortWithinPartitions(*tile)
            .mapInArrow(links, "a long, b long"))


def similar_documents(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles (of its distinct shingles) and component_id,
    the smallest id that links lead to, its own included.

    Texts without words, null ones too, link with nothing. Rows that repeat an id count as
    linked. A null id has no component. Other columns are ignored. Shingles and whole sets are
    compared by 64-bit hashes.
    """
    folder = new_folder(docs.sparkSession, "similar")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    sets = saved(_key_sets(docs, similarity, shingle_levels(docs, similarity.words)), f"{folder}/sets")
    named = sets.where("set is not null")
    blocks = saved(_likely(saved(_blocks(named), f"{folder}/blocks"), named, similarity), f"{folder}/likely")
    blocks = saved(_merged(blocks), f"{folder}/merged")
    tiles = saved(_tiles(blocks, named), f"{folder}/tiles")
    links = _tile_links(packed_texts(docs).join(tiles.hint("merge"), "id"), similarity)
    # sets of rows that share an id
    least = named.groupBy("id").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a < b").select("id", "a")
    repeated = named.join(least.hint("merge"), "id").select("a", F.col("set").alias("b"))
    components = connected_components(links.union(repeated)).withColumnRenamed("id", "set")
    firsts = (named.groupBy("set").agg(F.min("id").alias("first")).join(components.hint("merge"), "set", "left")
              .select("set", "first", F.coalesce("component_id", "set").alias("component")))
    least = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    firsts = saved(firsts.join(least.hint("merge"), "component").select("set", "component_id"), f"{folder}/components")
    return (sets.join(firsts.hint("merge"), "set", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
