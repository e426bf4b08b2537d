"""Documents linked by the Jaccard similarity of their word shingles.

Every link is found, without comparing all pairs:

1. Documents with equal shingle sets become one set with a number of copies.
2. All shingles have one order, by hash. Two linked sets share ``need`` or more
   shingles among their first ones in this order. Shingles are counted over all
   documents; a set with fewer than ``need`` shared ones among its first has no
   link and leaves.
3. Of the shared shingles, the ``need - 1`` most frequent of each set are left
   out. Linked sets still share one, but passages that many documents repeat no
   longer bring unrelated documents together. What still shares a shingle
   forms a block.
4. Blocks are cut into tiles of similar sizes. Within a tile, hashed parity
   bitmaps bound the overlap of two sets from above; the pairs that remain are
   intersected exactly.

Tables that grow with the documents are joined by ``merge``: they are small when
written, but sent whole to every task they would fill the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condmon.llm.components import components
from condmon.llm.flat import mix, ragged_index, row_slices, shingle_hashes, words
from condmon.llm.shipping import ship_package
from condmon.llm.stored import stored

#: Sets, and shingles in them, in each half of a tile; larger blocks are cut.
TILE_ROWS = 2000
TILE_SHINGLES = 500_000
BITMAP_BITS = 8192


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the texts: sorted distinct shingles, and each text's offsets."""
    for i, j in row_slices(texts):
        h, rows = shingle_hashes(words(texts[i:j]), size)
        order = np.lexsort((h, rows))
        h, rows = h[order], rows[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (rows[1:] != rows[:-1])
        yield h[new], np.searchsorted(rows[new], np.arange(j - i + 1))


def needed(n, percent: int):
    """Of the first shingles of a set of ``n``, how many it shares with each linked set."""
    return 1 + -(-percent * n // 100) // 10


def _summary(text: Column, size: int) -> Column:
    """Number of shingles and a hash of the set."""

    @F.arrow_udf("struct<n: bigint, key: bigint>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for h, at in shingle_sets(texts, size):
                n = np.diff(at)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(h))])
                counts.append(n)
                keys.append(mix((sums[at[1:]] - sums[at[:-1]]) ^ n.astype(np.uint64)).view(np.int64))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (counts, keys)], ["n", "key"])

    return run(text)


def _first_shingles(text: Column, size: int, percent: int) -> Column:
    """The shingles of a set among which linked sets share some."""

    @F.arrow_udf("array<bigint>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            lengths, kept = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
            for h, at in shingle_sets(texts, size):
                n = np.diff(at)
                first = np.minimum(n, n - -(-percent * n // 100) + 1 + n // 10)
                lengths.append(first)
                kept.append(h[ragged_index(at[:-1], first)])
            offsets = pa.array(np.concatenate(lengths).cumsum(), pa.int32())
            yield pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(kept).view(np.int64)))

    return run(text)


def _whole_set(text: Column, size: int) -> Column:
    """All sorted shingles of a text, 8 bytes each."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [h[a:b].tobytes() for h, at in shingle_sets(texts, size) for a, b in zip(at[:-1], at[1:])], pa.binary()
            )

    return run(text)


def _bitmaps(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per set, for each bit whether an odd number of shingles hashes to it."""
    rows = len(at) - 1
    bits = min(BITMAP_BITS, 1 << int(2 * np.diff(at).max()).bit_length())
    bits = max(bits, 64)
    out = np.empty((rows, bits // 64), np.uint64)
    for i in range(0, rows, 256):
        j = min(i + 256, rows)
        own = shingles[at[i] : at[j]]
        place = np.repeat(np.arange(j - i), np.diff(at[i : j + 1])) * bits + (own % np.uint64(bits)).astype(np.int64)
        odd = (np.bincount(place, minlength=(j - i) * bits) & 1).astype(np.uint8)
        out[i:j] = np.packbits(odd).view(np.uint64).reshape(j - i, -1)
    return out


def link_tile(shingles: np.ndarray, at: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set in a tile, ordered by size, the later sets it is linked with."""
    n = np.diff(at)
    bitmaps = _bitmaps(shingles, at)
    _, local = np.unique(shingles, return_inverse=True)
    inside = np.zeros(int(local.max()) + 1, bool)
    for i in range(len(n) - 1):
        end = int(np.searchsorted(n, 100 * n[i] // percent, side="right"))
        if end <= i + 1:
            continue
        both = n[i] + n[i + 1 : end]
        apart = np.bitwise_count(bitmaps[i + 1 : end] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        # The overlap is at most (both - apart) / 2.
        near = i + 1 + np.flatnonzero((100 + percent) * (both - apart) >= 2 * percent * both)
        if not len(near):
            continue
        inside[local[at[i] : at[i + 1]]] = True
        hits = inside[local[ragged_index(at[near], n[near])]]
        common = np.add.reduceat(hits, np.cumsum(n[near]) - n[near], dtype=np.int64)
        inside[local[at[i] : at[i + 1]]] = False
        yield i, near[100 * common >= percent * (n[i] + n[near] - common)]


def _links(percent: int):
    """Links within one tile: per set the number of linked documents, and edges
    that connect each group of linked sets."""

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("n", "ascending"), ("id", "ascending")])
        column = {c: tile[c].to_numpy() for c in ("id", "n", "copies", "guest", "chunk")}
        shingles = np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
        at = np.concatenate([[0], np.cumsum(column["n"])])
        crossing = tile["first"][0].as_py() != tile["second"][0].as_py()
        ids, copies, guest, chunk = (column[c] for c in ("id", "copies", "guest", "chunk"))
        group = np.arange(len(ids))
        links = np.zeros(len(ids), np.int64)
        edges: list[tuple[int, int, int]] = []
        for i, found in link_tile(shingles, at, percent):
            # Each pair counts in one tile only.
            found = found[~(guest[i] & guest[found]) & ((chunk[i] != chunk[found]) == crossing)]
            links[i] += copies[found].sum()
            links[found] += copies[i]
            for other in np.unique(group[found]):
                if other != group[i]:
                    edges.append((ids[i], ids[found[group[found] == other][0]], 0))
                    group[group == other] = group[i]
        linked = np.flatnonzero(links)
        edges += zip(ids[linked].tolist(), ids[linked].tolist(), links[linked].tolist())
        a, b, n = zip(*edges) if edges else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array(n, pa.int64())})

    return run


def _blocks(rows: DataFrame, sets: DataFrame, same: DataFrame, size: int, percent: int) -> DataFrame:
    """``(id, block)`` of the sets that may have a link."""
    first = rows.select("id", F.explode(_first_shingles(F.col("text"), size, percent)).alias("shingle"))
    # Each aggregate is written before it is joined: a frequent shingle is then
    # split over several tasks.
    shared = stored(first.groupBy("shingle").count().where("count > 1").select("shingle"), "repeated-shingles")
    found = first.join(shared.hint("merge"), "shingle").join(same.hint("merge"), "id", "left").select(F.coalesce("one", "id").alias("id"), "shingle")
    found = stored(found.distinct(), "shared-shingles")
    counts = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("count")).where("count > 1")
    counts = stored(counts, "shingle-counts")
    own = Window.partitionBy("id")
    need = F.lit(1) + F.floor(F.ceil(F.col("n") * percent / 100) / 10)
    kept = (
        found.join(counts.hint("merge"), "shingle")
        .withColumn("all", F.count(F.lit(1)).over(own))
        .withColumn("place", F.row_number().over(own.orderBy(F.desc("count"), "shingle")))
        .join(sets.select("id", "n").hint("merge"), "id")
        .where((F.col("all") >= need) & (F.col("place") >= need))
        .select("id", "shingle")
    )
    kept = stored(kept, "rare-shingles")
    firsts = stored(kept.groupBy("shingle").agg(F.min("id").alias("first")), "first-sets")
    stars = kept.join(firsts.hint("merge"), "shingle").select("id", "first")
    return components(stars.where("id != first")).select(F.col("node").alias("id"), F.col("component").alias("block"))


def _tiles(candidates: DataFrame, percent: int) -> DataFrame:
    """Send each set to the tiles in which it meets all sets of similar size."""
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / TILE_ROWS), F.ceil(F.sum("n") / TILE_SHINGLES)).cast("int")
    sizes = candidates.groupBy("block").agg(parts.alias("parts"))
    large = F.col("parts") > 1
    # Sizes of linked sets differ by less than one band.
    band = F.when(large, F.floor(F.log("n") / float(np.log(100.0 / percent * 1.001)))).otherwise(0).cast("int")
    homes = F.when(large, F.array("home", F.col("home") + 1)).otherwise(F.array("home"))
    banded = (
        candidates.join(sizes.hint("merge"), "block")
        .withColumn("home", band)
        .withColumn("band", F.explode(homes))
        .withColumn("guest", F.col("band") != F.col("home"))
    )
    counts = banded.groupBy("block", "band").agg(parts.alias("chunks"))
    return (
        banded.join(counts.hint("merge"), ["block", "band"])
        .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("first", F.least("chunk", "other"))
        .withColumn("second", F.greatest("chunk", "other"))
        .select("id", "n", "copies", "block", "band", "guest", "chunk", "first", "second")
    )


def link_documents(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link documents whose shingle sets have a similarity of ``percent`` or more.

    Words are lower-cased (A-Z); a shingle is ``size`` words, or all words of a
    shorter text. Returns one row per document: its id, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links) and ``n_links``
    (documents linked with it). A text that is NULL or has no words has an empty
    set and no links. Ids are unique integers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    every = stored(rows.select("id", _summary(F.col("text"), size).alias("s")).select("id", "s.*"), "sets")
    sets = every.where("n > 0").groupBy("key").agg(
        F.min("id").alias("one"), F.first("n").alias("n"), F.count(F.lit(1)).alias("copies")
    )
    sets = stored(sets, "distinct-sets")
    repeated = sets.where("copies > 1").select("key", "one", "copies")
    same = stored(every.where("n > 0").join(repeated.hint("merge"), "key").select("id", "one", "copies"), "equal-sets")
    single = sets.select(F.col("one").alias("id"), "n", "copies")

    blocks = stored(_blocks(rows, single, same.select("id", "one"), size, percent), "blocks")
    candidates = stored(single.join(blocks.hint("merge"), "id"), "candidates")
    shingles = stored(
        rows.join(candidates.select("id"), "id").select("id", _whole_set(F.col("text"), size).alias("shingles")), "shingles"
    )
    links = stored(
        _tiles(candidates, percent)
        .join(shingles.hint("merge"), "id")
        .groupBy("block", "band", "first", "second")
        .applyInArrow(_links(percent), "a long, b long, links long"),
        "links",
    )
    joined = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = stored(joined.join(counts.hint("merge"), "node", "left"), "components")
    return (
        every.select("id", "n")
        .join(same.hint("merge"), "id", "left")
        .withColumn("node", F.coalesce("one", "id"))
        .join(found.hint("merge"), "node", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "node").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        )
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without those linked to a document with a smaller id that stays."""
    found = link_documents(docs, id_col=id_col, **settings)
    dropped = stored(found.where(F.col("component_id") != F.col(id_col)).select(id_col), "dropped")
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
