"""Exact copies of texts, found by composable polynomial fingerprints.

A text's fingerprint is a polynomial over its UTF-8 bytes in four bases modulo
2**31 - 1, with its length. Texts are hashed in chunks; the hash of two parts
follows from theirs: ``hash(a + b) = hash(a) * base**len(b) + hash(b)``. So a
huge document costs no more memory than its chunks.

Texts with equal fingerprints are then compared chunk by chunk. Copies of a
chunk meet as one row per task, so no task gets a large group of copies. If
different texts ever share a fingerprint, they are told apart by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from condmon.llm.flat import flat_bytes, ragged_index, row_slices
from condmon.llm.shipping import ship_package
from condmon.llm.stored import stored

PRIME = np.uint64(2**31 - 1)
BASES = np.array([1_103_515_245, 1_664_525_223, 69_069_477, 1_812_433_253], np.uint64)
CHUNK_BYTES = 4096
#: Bytes compared at once.
COMPARED_BYTES = 1 << 20

_TYPE = pa.struct([("high", pa.int64()), ("low", pa.int64()), ("bytes", pa.int64())])


def _power(base: np.uint64, exponents: np.ndarray) -> np.ndarray:
    """``base ** exponents`` modulo the prime."""
    result = np.ones(len(exponents), np.uint64)
    left, square = exponents.astype(np.uint64), base
    while left.any():
        odd = (left & np.uint64(1)).astype(bool)
        result[odd] = result[odd] * square % PRIME
        left >>= np.uint64(1)
        square = square * square % PRIME
    return result


_TABLES = [_power(b, np.arange(CHUNK_BYTES)) for b in BASES]


def combine(left: np.ndarray, right: np.ndarray, right_bytes: int) -> np.ndarray:
    """Hashes (one for each base) of two joined texts from the hashes of both."""
    shift = np.array([_power(b, np.array([right_bytes]))[0] for b in BASES])
    return (left * shift + right) % PRIME


def hash_rows(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges between offsets, one row for each base."""
    lengths = np.diff(at)
    chunks = -(-lengths // CHUNK_BYTES)
    row = np.repeat(np.arange(len(lengths)), chunks)
    begin = ragged_index(np.zeros(len(chunks), np.int64), chunks) * CHUNK_BYTES + at[row]
    end = np.minimum(begin + CHUNK_BYTES, at[row + 1])
    out = np.zeros((len(BASES), len(lengths)), np.uint64)
    if not len(row):
        return out
    place = np.repeat(end - 1, end - begin) - np.arange(at[0], at[-1])
    codes = data.astype(np.uint64) + np.uint64(1)
    filled = np.flatnonzero(chunks)
    first = np.concatenate([[0], np.cumsum(chunks[filled])[:-1]])
    for k, (base, table) in enumerate(zip(BASES, _TABLES)):
        part = np.add.reduceat(codes * table[place], begin - at[0]) % PRIME
        shifted = part * _power(base, at[row + 1] - end) % PRIME
        out[k, filled] = np.add.reduceat(shifted, first) % PRIME
    return out


def fingerprints(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text; NULL counts as an empty text."""
    data, at = flat_bytes(texts)
    parts = [hash_rows(data[at[i] : at[j]], at[i : j + 1]) for i, j in row_slices(texts)]
    h = np.concatenate(parts, axis=1) if parts else np.zeros((len(BASES), 0), np.uint64)
    high, low = ((h[k] << np.uint64(31) | h[k + 1]).astype(np.int64) for k in (0, 2))
    return pa.StructArray.from_arrays([pa.array(x) for x in (high, low, np.diff(at))], fields=list(_TYPE))


def fingerprint(text: Column) -> Column:
    """``struct<high, low, bytes>`` of a text column."""

    @F.arrow_udf("struct<high: bigint, low: bigint, bytes: bigint>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield fingerprints(texts)

    return run(text)


def _pieces(text: Column) -> Column:
    """A text's bytes in pieces of ``COMPARED_BYTES``."""

    @F.arrow_udf("array<binary>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, at = flat_bytes(texts)
            cuts = [range(a, b, COMPARED_BYTES) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            ends = at[1:].tolist()
            yield pa.array(
                [[data[i : min(i + COMPARED_BYTES, e)].tobytes() for i in c] for c, e in zip(cuts, ends)],
                pa.list_(pa.binary()),
            )

    return run(text)


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint: Callable[[Column], Column] = fingerprint,
) -> DataFrame:
    """Say for each document which of its copies stays: the one with the largest id.

    Returns ``docs`` without its text, with ``keep_id`` (the id that stays),
    ``group_size`` (documents with that text) and ``kept``; columns that already
    have these names are replaced. Ids are unique. NULL counts as an empty text,
    and all empty texts are copies of each other. An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    replaced = (text_col.lower(), "keep_id", "group_size", "kept")
    # Other columns travel in a struct, so that their names can't clash.
    row = F.struct(*[c for c in docs.columns if c.lower() not in replaced]).alias("_row")
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = stored(docs.select(row, F.col(id_col).alias("_id"), fingerprint(F.col(text_col)).alias("_print")), "fingerprints")
    groups = marked.groupBy("_print").agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    groups = stored(groups.where("_size > 1"), "copies")

    repeated = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), fingerprint(F.col(text_col)).alias("_print")).join(
        groups.select("_print"), "_print", "left_semi"
    )
    compared = repeated.select("_print", F.posexplode(_pieces(F.col("_text"))).alias("_part", "_bytes")).distinct()
    clashes = compared.groupBy("_print", "_part").count().where("count > 1").select("_print").distinct()
    clashes = stored(clashes, "clashes")
    if clashes.isEmpty():
        found = marked.join(groups, "_print", "left")
    else:
        # Different texts with one fingerprint: group these by the text itself.
        apart = repeated.join(clashes, "_print", "left_semi")
        by_text = apart.groupBy("_text").agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
        told = apart.join(by_text, "_text").select("_id", "_keep", "_size")
        found = marked.join(clashes, "_print", "left_anti").join(groups, "_print", "left").unionByName(
            marked.join(told, "_id")
        )
    keep = F.coalesce("_keep", "_id")
    return found.select(
        "_row.*",
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("_id")).alias("kept"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each text: the one with the largest id."""
    copies = find_copies(docs.select(id_col, text_col), id_col, text_col)
    dropped = stored(copies.where(~F.col("kept")).select(id_col), "dropped")
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
