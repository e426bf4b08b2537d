"""How long repairs hold, and whether oil checks confirm vibration findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condmon.functions.columns import OK_STATUS, as_timestamp, is_not_ok, technique_letter
from condmon.operators.sequence import events_around_in_key
from condmon.plans.analytics import CHECKPOINT_KEY


def _month(time: str) -> Column:
    return F.year(time) * 12 + F.month(time)


def repair_survival(work_orders: DataFrame, as_of) -> DataFrame:
    """Share of repairs that hold for each number of days, per technique.

    A repair is an OK recheck; it fails at the next not-OK recheck of the same
    checkpoint and technique. Repairs that haven't failed by ``as_of`` count among
    those at risk up to their age (the product-limit estimate).
    """
    now = as_timestamp(as_of)
    key = [*CHECKPOINT_KEY, "technique"]
    rows = (
        work_orders.where((F.col("mncw_done_on") <= now) & ((F.col("mncw_status") == OK_STATUS) | is_not_ok("mncw_status")))
        .select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            technique_letter("mncw_mnef_mncm_code").alias("technique"),
            F.col("mncw_done_on").alias("done_on"),
            (F.col("mncw_status") == OK_STATUS).alias("repair"),
        )
        .dropna(subset=key)
        .distinct()
    )
    # At one instant failures come first, as only later ones end a repair.
    failure = F.when(~F.col("repair"), F.struct("done_on"))
    repairs = events_around_in_key(rows, key, ["done_on", "repair"], failure, _month("done_on")).where("repair")
    held = F.coalesce(F.col("after.done_on"), now) - F.col("done_on")
    ages = (
        repairs.select(
            "technique", F.extract(F.lit("DAY"), held).cast("long").alias("age_days"), F.col("after").isNotNull().alias("failed")
        )
        .groupBy("technique", "age_days")
        .agg(F.count(F.lit(1)).alias("repairs"), F.count_if("failed").alias("failed"))
    )
    # One row per technique and day of age is left.
    by_age = Window.partitionBy("technique").orderBy("age_days")
    older = Window.partitionBy("technique").orderBy(F.desc("age_days"))
    at_risk = ages.withColumn("at_risk", F.sum("repairs").over(older)).where("failed > 0")
    surviving = F.product(1 - F.col("failed") / F.col("at_risk")).over(by_age)
    return at_risk.select("technique", "age_days", "at_risk", "failed", surviving.alias("surviving"))


def oil_confirmation(work_orders: DataFrame, within_days: int = 30) -> DataFrame:
    """Bad vibration findings, each with the oil check of the machine nearest in time.

    Only oil checks at most ``within_days`` away count, before or after; of two
    equally near ones the earlier.
    """
    machine = ["company_code", "equipment_code"]
    own = ["work_order_no", "checked_on", "health"]
    checks = (
        work_orders.select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_work_order_no").alias("work_order_no"),
            F.col("mncw_start_time").alias("checked_on"),
            F.col("mncw_hth_chk1").alias("health"),
            technique_letter("mncw_mnef_mncm_code").alias("technique"),
        )
        .where(
            ((F.col("technique") == "V") & F.col("health").isin("ALERT", "ALARM"))
            | ((F.col("technique") == "O") & F.col("health").isin("NORMAL", "ALERT", "ALARM"))
        )
        .dropna()
        .distinct()
    )
    oil = (
        checks.where("technique = 'O'")
        .groupBy(*machine, "checked_on")
        .agg(F.min(F.struct("work_order_no", "health")).alias("o"))
        .select(*machine, "o.work_order_no", "checked_on", "o.health", F.lit("O").alias("technique"))
    )
    rows = checks.where("technique = 'V'").unionByName(oil)
    event = F.when(F.col("technique") == "O", F.struct("checked_on", "work_order_no", "health"))
    # At one instant the oil check comes first, so that a finding has it before it.
    found = events_around_in_key(rows, machine, ["checked_on", "technique"], event, _month("checked_on"))
    back = F.col("checked_on") - F.col("before.checked_on")
    ahead = F.col("after.checked_on") - F.col("checked_on")
    reach = F.make_dt_interval(F.lit(within_days))
    nearest = F.when((back <= reach) & (ahead.isNull() | (back <= ahead)), F.col("before")).when(ahead <= reach, F.col("after"))
    return (
        found.where("technique = 'V'")
        .withColumn("oil", nearest)
        .select(
            *machine,
            *own,
            F.col("oil.work_order_no").alias("oil_work_order_no"),
            F.col("oil.checked_on").alias("oil_checked_on"),
            F.col("oil.health").alias("oil_health"),
            F.col("oil.health").isin("ALERT", "ALARM").alias("confirmed"),
        )
    )
