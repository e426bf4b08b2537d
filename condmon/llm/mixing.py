"""Mixing sources to target weights by fitting documents into word budgets.

Each source gets a budget of words. Whole passes over a source take every
document once. What remains of its budget is filled by subset sum over document
lengths: documents are counted by exact length, a proportional share of each
length is taken, and dynamic programming over the lengths left (a bounded
knapsack) fits the last words. Which documents of a length are taken is a
seeded choice.

Only counts by source and length are planned with. A length that very many
documents share is ranked in parts, so no task has to sort a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condmon.llm.shipping import ship_package
from condmon.llm.stored import stored

#: Words that dynamic programming fits; larger rests take whole documents first.
FITTED_WORDS = 1 << 16
#: Documents ranked together.
RANKED_TOGETHER = 512

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take for ``budget`` words, never more.

    All sizes first give their share of the budget, rounded down. The documents
    that are left then fill the rest as closely as possible.
    """
    total = int((sizes * counts).sum())
    if total <= budget or total == 0:
        return counts.copy()
    taken = np.array([int(n) * budget // total for n in counts.tolist()], np.int64)
    rest = budget - int((taken * sizes).sum())
    order = np.argsort(-sizes, kind="stable")
    for k in order[sizes[order] > 0]:
        if rest <= FITTED_WORDS:
            break
        more = min(int(counts[k] - taken[k]), -(-(rest - FITTED_WORDS) // int(sizes[k])), rest // int(sizes[k]))
        taken[k] += more
        rest -= more * int(sizes[k])
    # Bounded knapsack: bundles of 1, 2, 4... documents of a size; for each sum
    # the bundle that reached it first.
    first = np.full(rest + 1, -1, np.int64)
    reached = np.zeros(rest + 1, bool)
    reached[0] = True
    bundles: list[tuple[int, int]] = []
    for k in order[(sizes[order] > 0) & (sizes[order] <= rest)]:
        left, bundle = min(int(counts[k] - taken[k]), rest // int(sizes[k])), 1
        while left and not reached[rest]:
            bundle = min(bundle, left)
            words = bundle * int(sizes[k])
            new = np.flatnonzero(reached[: rest + 1 - words] & ~reached[words:]) + words
            first[new] = len(bundles)
            reached[new] = True
            bundles.append((int(k), bundle))
            left -= bundle
            bundle *= 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        k, bundle = bundles[first[at]]
        taken[k] += bundle
        at -= bundle * int(sizes[k])
    return taken


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    """Passes over a source and further documents of each size, from its budget."""
    rows = rows.sort_values("_size").reset_index(drop=True)
    source_words, target = int(rows["_source_size"].iloc[0]), float(rows["_target"].iloc[0])
    passes = int(target // source_words) if source_words else 0
    rest = round(target) - passes * source_words
    more = fill_budget(rows["_size"].to_numpy(np.int64), rows["_n"].to_numpy(np.int64), max(rest, 0))
    if rest <= 0:
        more[:] = 0
    return pd.DataFrame({"_rank": rows["_rank"], "_size": rows["_size"], "_n": rows["_n"], "_passes": passes, "_more": more})


def source_targets(sizes: DataFrame, weights: Sequence[float], max_passes: int, power: float | None = None) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``_source`` and ``_source_size``. The sources by code point,
    NULL last, have the weights in turn; all words are shared by weight. A
    target stops at ``max_passes`` times its source; the excess goes to the
    others by weight. With ``power``, a source weighs its size to that power
    instead, and as many words are shared out as take the largest source once.
    """
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    ranked = sizes.withColumn("_rank", F.row_number().over(by_name))
    everything = Window.partitionBy()
    if power is None:
        turn = (F.col("_rank") - 1) % len(weights) + 1
        weighed = ranked.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        total = F.sum("_source_size").over(everything).cast("double")
    else:
        weighed = ranked.withColumn("_weight", F.pow(F.greatest("_source_size", F.lit(1)), F.lit(power)))
        total = F.max(F.col("_source_size") / F.col("_weight")).over(everything) * F.sum("_weight").over(everything)
    # Sources reach their limits in the order of limit / weight. Before each,
    # the level is what the others share for a weight of 1; the level of the
    # first source that stays below its limit holds for all after it.
    limit = F.col("_source_size") * F.lit(float(max_passes))
    weighed = weighed.withColumn("_total", total).withColumn("_limit", limit)
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    leveled = weighed.withColumn("_level", level)
    free = F.when(F.col("_level") <= F.col("_limit") / F.col("_weight"), F.col("_level"))
    shared = leveled.withColumn("_shared", F.max(free).over(everything))
    target = F.least("_limit", F.coalesce(F.col("_shared") * F.col("_weight"), F.col("_limit")))
    return shared.select("_source", "_source_size", "_rank", target.alias("_target"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_passes: int = 3,
    power: float | None = None,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: its id, ``size`` (words), ``source_size``,
    ``target`` (words to take from its source), ``copies`` and ``taken``
    (``size * copies``). A NULL source is a source of its own; documents without
    words are taken with each whole pass over their source. Reruns agree. See
    :func:`source_targets` for ``weights``, ``max_passes`` and ``power``.
    """
    ship_package(docs.sparkSession)
    sized = stored(
        docs.select(
            F.col(id_col).alias("_id"),
            F.col(source_col).alias("_source"),
            word_count(F.col(text_col)).alias("_size"),
        ),
        "sizes",
    )
    counts = sized.groupBy("_source", "_size").agg(F.count(F.lit(1)).alias("_n"))
    sums = counts.groupBy("_source").agg(F.sum(F.col("_size") * F.col("_n")).alias("_source_size"))
    targets = stored(source_targets(sums, weights, max_passes, power), "targets")
    sources = targets.withColumnRenamed("_source", "_name")
    same = F.col("_source").eqNullSafe(F.col("_name"))
    plan = stored(
        counts.join(sources, same)
        .groupBy("_rank")
        .applyInPandas(_plan, "_rank int, _size long, _n long, _passes long, _more long"),
        "plan",
    )
    # Documents of one source and size, in a seeded order of small parts.
    code = F.xxhash64(F.lit(seed), F.col("_id"))
    parts = F.ceil(F.col("_n") / RANKED_TOGETHER)
    placed = sized.join(sources, same).join(plan, ["_rank", "_size"]).withColumn("_part", F.pmod(code, parts))
    key = ["_rank", "_size", "_part"]
    earlier = Window.partitionBy("_rank", "_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begin = placed.groupBy(*key).count().select(*key, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_begin"))
    inside = F.row_number().over(Window.partitionBy(*key).orderBy(code, "_id"))
    copies = F.col("_passes") + (F.col("_begin") + F.col("_place") <= F.col("_more")).cast("long")
    return placed.withColumn("_place", inside).join(begin, key).select(
        F.col("_id").alias(id_col),
        F.col("_size").alias("size"),
        F.col("_source_size").cast("long").alias("source_size"),
        F.col("_target").alias("target"),
        copies.alias("copies"),
        (F.col("_size") * copies).alias("taken"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with each row as often as :func:`mix` takes it, other rows left out."""
    plan = mix(docs, id_col=id_col, **settings).select(id_col, F.col("copies").alias("_copies"))
    plan = stored(plan.where("_copies > 0").withColumnRenamed(id_col, "_id"), "copies")
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id")).join(plan, "_id")
    return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("_row.*")
