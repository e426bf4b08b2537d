"""Traces of causes: checkpoints that fail together, and the day a level changed."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condmon.functions.columns import as_timestamp, is_not_ok, month_start, phase_max, scrub_breaks
from condmon.operators.sequence import sums_in_key
from condmon.plans.analytics import CHECKPOINT_KEY, PRE
from condmon.workspace import shared_dir

#: What a sensor reports when a reading exceeds its range.
OVERFLOW = 999.99


def elements_failing_together(
    work_orders: DataFrame, checkpoints: DataFrame, least_cases: int = 3, one_in: int = 1000
) -> DataFrame:
    """Sets of checkpoint names that fail on one machine in the same month.

    A case is a machine and month with failures. A set counts if at least
    ``least_cases`` cases, and one ``one_in``-th of them, hold it. ``lift`` compares
    its share of the cases with that of independent failures. Checkpoints without
    exactly one name are left out.
    """
    shared_dir(work_orders.sparkSession)
    names = (
        checkpoints.groupBy(
            F.col("mnec_comp_code").alias("company_code"),
            F.col("mnec_mneq_code").alias("equipment_code"),
            F.col("mnec_chkpoint_code").alias("element_code"),
        )
        .agg(F.min(scrub_breaks("mnec_chkpoint_desc")).alias("name"), F.max(scrub_breaks("mnec_chkpoint_desc")).alias("_other"))
        .where(F.col("name") == F.col("_other"))
        .drop("_other")
    )
    failures = (
        work_orders.where(is_not_ok("mncw_status"))
        .select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            month_start("mncw_done_on").alias("month"),
        )
        .dropna()
        .distinct()
    )
    cases = (
        failures.join(names, CHECKPOINT_KEY)
        .groupBy("company_code", "equipment_code", "month")
        .agg(F.collect_set("name").alias("items"))
        .select("items")
        .checkpoint()
    )
    total = cases.count()
    least = max(least_cases, -(-total // one_in))
    # Half a case less than the bound keeps its share clear of rounding.
    share = min(1.0, (least - 0.5) / max(total, 1))
    sets = FPGrowth(itemsCol="items", minSupport=share).fit(cases).freqItemsets.where(F.col("freq") >= least).checkpoint()
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("name"), (F.col("freq") / total).alias("share"))
    return (
        sets.where(F.size("items") > 1)
        .select(F.array_sort("items").alias("elements"), F.col("freq").alias("cases"), F.explode("items").alias("name"))
        .join(single, "name")
        .groupBy("elements", "cases")
        .agg(F.product("share").alias("_chance"))
        .select("elements", "cases", (F.col("cases") / total / F.col("_chance")).alias("lift"))
    )


def _exact_gain():
    """Text that orders the splits of one checkpoint by how much error they remove.

    Integers of any length are compared, so equal gains are equal texts.
    """

    @F.udf("string")
    def gain(difference, before, after):
        # Different fractions differ by more than one in the fourth power of the points.
        digits = 4 * len(str(before + after))
        return str(int(difference) ** 2 * 10**digits // (before * after)).zfill(160)

    return gain("_difference", "n_before", "_n_after")


def level_shifts(work_orders: DataFrame, least_points: int = 5) -> DataFrame:
    """The time from which each checkpoint's readings ran at a new level.

    Of all splits into an earlier and a later part with ``least_points`` each, the
    one whose means leave the smallest squared error is taken; of equal ones the
    earliest. Sums are taken over whole hundredths, so they are exact.
    """
    cents = (phase_max([F.when(F.col(c) != OVERFLOW, F.col(c)) for c in PRE]) * 100).cast("decimal(12,0)")
    instants = (
        work_orders.select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            F.col("mncw_work_order_no").alias("work_order_no"),
            F.col("mncw_done_on").alias("done_on"),
            cents.alias("cents"),
        )
        .dropna()
        .distinct()
        .groupBy(*CHECKPOINT_KEY, "done_on")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("s"), F.sum(F.col("cents") * F.col("cents")).alias("q"))
    )
    sums = sums_in_key(instants, CHECKPOINT_KEY, "done_on", ["n", "s", "q"], month_start("done_on"))
    n, s = F.col("n_total"), F.col("s_total")
    splits = (
        sums.withColumn("_n_after", n - F.col("n_before"))
        .where((F.col("n_before") >= least_points) & (F.col("_n_after") >= least_points))
        .withColumn("_spread", F.col("q_total") * n - s * s)
        .where("_spread > 0")
        .withColumn("_difference", F.col("s_before") * n - s * F.col("n_before"))
        .withColumn(
            "_gain",
            # The optimizer may compute this before it drops empty parts.
            F.try_divide(F.pow(F.col("_difference").cast("double"), F.lit(2)), F.col("n_before").cast("double") * F.col("_n_after")),
        )
    )
    # Rounded gains leave few splits, which are then compared exactly.
    best = splits.groupBy(*CHECKPOINT_KEY).agg(F.max("_gain").alias("_best"))
    near = splits.join(best, CHECKPOINT_KEY).where(F.col("_gain") >= F.col("_best") * (1 - 1e-12))
    earlier = as_timestamp("9999-12-31 00:00:00") - F.col("done_on")
    chosen = near.groupBy(*CHECKPOINT_KEY).agg(
        F.max(
            F.struct(
                _exact_gain().alias("gain"),
                earlier.alias("earlier"),
                F.col("done_on").alias("shifted_on"),
                n.alias("points"),
                (F.col("s_before").cast("double") / F.col("n_before")).alias("before"),
                ((s - F.col("s_before")).cast("double") / F.col("_n_after")).alias("after"),
                (F.col("_gain") / F.col("_spread").cast("double")).alias("explained"),
            )
        ).alias("c")
    )
    return chosen.select(
        *CHECKPOINT_KEY,
        "c.points",
        "c.shifted_on",
        (F.col("c.before") / 100).alias("level_before"),
        (F.col("c.after") / 100).alias("level_after"),
        "c.explained",
    )
