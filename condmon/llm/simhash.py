"""SimHash: 64-bit fingerprints that differ in few bits when texts differ little.

Each different word of a text votes with the bits of its hash, with its length
as weight: for a 1 if its bit is set, else for a 0. The majority decides each
bit. The votes of two bits are counted in one long: bit ``i`` in its lower
half, bit ``i + 32`` in its upper half.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: Longer words weigh no more than this.
MOST_WEIGHT = 16
_TWO_BITS = (1 << 32) + 1


def add_fingerprints(texts: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Replace ``text_col`` by the fingerprint of the text, a long.

    The other columns must tell the rows apart. Equal texts have equal
    fingerprints; NULL and texts without words have fingerprint 0.
    """
    keys = [c for c in texts.columns if c not in (text_col, name)]
    words = F.array_distinct(F.split(F.lower(F.trim(F.coalesce(text_col, F.lit("")))), r"\s+"))
    votes = texts.select(*keys, F.explode(words).alias("_word")).select(
        *keys,
        F.xxhash64("_word").alias("_bits"),
        F.least(F.char_length("_word"), F.lit(MOST_WEIGHT)).cast("long").alias("_weight"),
    )
    counts = votes.groupBy(*keys).agg(
        F.sum("_weight").alias("_all"),
        *[
            F.sum(F.shiftrightunsigned("_bits", i).bitwiseAND(F.lit(_TWO_BITS)) * F.col("_weight")).alias(f"_votes{i}")
            for i in range(BITS // 2)
        ],
    )
    bits = F.lit(0).cast("long")
    for i in range(BITS // 2):
        low = F.col(f"_votes{i}").bitwiseAND(F.lit((1 << 32) - 1))
        high = F.shiftrightunsigned(f"_votes{i}", 32)
        for place, n in ((i, low), (i + 32, high)):
            bits = bits.bitwiseOR(F.shiftleft((n * 2 > F.col("_all")).cast("long"), place))
    return counts.select(*keys, bits.alias(name))


def distance(a: Column, b: Column) -> Column:
    """Number of different bits."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the texts' word weights, 0 to 1, from their fingerprints."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(math.pi / BITS)))


def near_fingerprints(prints: DataFrame, radius: int = 3, blocks: int | None = None) -> DataFrame:
    """All pairs ``(a, b, distance)`` of different fingerprints within ``radius`` bits.

    ``prints`` has a column ``fingerprint``; NULLs and repeated values count
    once, so copies of a text make no pairs. The bits are cut into ``blocks``
    (by default ``radius + 2``). Two fingerprints within the radius agree in all
    but ``radius`` blocks, so they meet in one of the tables that are keyed by
    a choice of the others.
    """
    blocks = blocks or radius + 2
    if not radius < blocks <= BITS:
        raise ValueError("more blocks than the radius are needed, and at most 64")
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    tables = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        tables.append(F.struct(F.lit(number).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("key")))
    distinct = prints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    keyed = distinct.select("fingerprint", F.explode(F.array(*tables)).alias("t")).select("fingerprint", "t.*")
    left = keyed.withColumnRenamed("fingerprint", "a")
    right = keyed.withColumnRenamed("fingerprint", "b")
    pairs = left.join(right, ["table", "key"]).where("a < b").withColumn("distance", distance(F.col("a"), F.col("b")))
    return pairs.where(F.col("distance") <= radius).select("a", "b", "distance").distinct()
