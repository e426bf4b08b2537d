"""Looking ahead and back: due rechecks, expected workload, lasting repairs and
the departments of shops over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condmon.functions.columns import OK_STATUS, as_timestamp, is_not_ok, is_reported, shop_code, technique_letter
from condmon.operators.sections import midnight
from condmon.operators.serial import serial_number
from condmon.plans.analytics import CHECKPOINT_KEY, reported_rows

#: Longest interval of a plan line that counts, in days.
LONGEST_INTERVAL = 3650


def recheck_calendar(plan_lines: DataFrame, work_orders: DataFrame, as_of) -> DataFrame:
    """When each planned checkpoint and technique is due for its next recheck.

    The shortest interval of a checkpoint's plan lines counts from its latest
    recheck closed by ``as_of``. Without one, the recheck is due on that day.
    """
    now = as_timestamp(as_of)
    today = now.cast("date")
    key = [*CHECKPOINT_KEY, "technique"]
    planned = (
        plan_lines.select(
            F.col("mnef_comp_code").alias("company_code"),
            F.col("mnef_mneq_code").alias("equipment_code"),
            F.col("mnef_mnec_chkpoint_code").alias("element_code"),
            technique_letter("mnef_mncm_code").alias("technique"),
            F.col("mnef_interval_days").alias("interval_days"),
        )
        .where(F.col("interval_days").between(1, LONGEST_INTERVAL))
        .dropna(subset=key)
        .groupBy(*key)
        .agg(F.min("interval_days").alias("interval_days"))
    )
    latest = (
        work_orders.where(is_reported("mncw_status") & (F.col("mncw_close_date") <= now))
        .groupBy(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            technique_letter("mncw_mnef_mncm_code").alias("technique"),
        )
        .agg(F.max("mncw_close_date").alias("last_recheck"))
    )
    next_date = F.date_add(F.col("last_recheck").cast("date"), F.col("interval_days").cast("int"))
    due = (
        F.when(F.col("due_date") < today, "overdue")
        .when(F.col("due_date") < F.date_add(today, 7), "this_week")
        .otherwise("later")
    )
    return (
        planned.join(latest, key, "left")
        .withColumn("due_date", F.coalesce(next_date, today))
        .select(*key, "interval_days", "last_recheck", "due_date", due.alias("due"))
    )


def recheck_workload(calendar: DataFrame, work_orders: DataFrame, as_of, weeks: int = 52) -> DataFrame:
    """Expected visits and labour per company, shop and week for ``weeks`` weeks
    from the day of ``as_of``.

    Overdue rechecks are visited on the first day; every visit is followed by
    others at the checkpoint's interval. A visit takes the mean labour of its
    company's rechecks by that technique.
    """
    first = as_timestamp(as_of).cast("date")
    days = F.datediff(F.greatest("due_date", first), first)
    visits = (
        calendar.withColumn("_first", days)
        .where(F.col("_first") < 7 * weeks)
        .select(
            "company_code",
            "technique",
            shop_code("equipment_code").alias("shop"),
            F.explode(F.sequence("_first", F.lit(7 * weeks - 1), F.col("interval_days").cast("int"))).alias("_day"),
        )
        .groupBy("company_code", "shop", "technique", F.trunc(F.date_add(first, F.col("_day")), "week").alias("week"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    hours = F.col("mncw_man_hours")
    labour = (
        reported_rows(work_orders)
        .groupBy(F.col("mncw_comp_code").alias("company_code"), technique_letter("mncw_mnef_mncm_code").alias("technique"))
        .agg((F.sum(hours).cast("double") / F.count(hours)).alias("_hours"))
    )
    return (
        visits.join(labour, ["company_code", "technique"], "left")
        .groupBy("company_code", "shop", "week")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum(F.col("visits") * F.coalesce("_hours", F.lit(0.0))).alias("man_hours"),
        )
    )


def crew_schedule(calendar: DataFrame, work_orders: DataFrame, as_of) -> DataFrame:
    """A day for every planned recheck on which the crew of its shop has room.

    A crew makes as many visits a day as its shop had rechecks closed on a day of
    the past year, rounded up. Visits take turns by the day from which they are
    possible, then by due date; each gets the first day with room.

    The visits of a shop fill places in a row, ``capacity`` to a day. Those
    possible from one day on begin at its first place or behind the earlier ones,
    so a scan over days, not visits, finds where they begin.
    """
    first = as_timestamp(as_of).cast("date")
    year_ago = F.add_months(first, -12)
    crew = ["company_code", "shop"]
    closed = F.col("mncw_close_date").cast("date")
    capacity = (
        reported_rows(work_orders)
        .where((closed >= year_ago) & (closed < first))
        .select(
            F.col("mncw_comp_code").alias("company_code"),
            shop_code("mncw_mneq_code").alias("shop"),
            "mncw_work_order_no",
            "mncw_close_date",
        )
        .distinct()
        .groupBy(*crew)
        .agg(F.ceil(F.count(F.lit(1)) / F.datediff(first, year_ago)).alias("capacity"))
    )
    visits = calendar.select(
        "company_code",
        shop_code("equipment_code").alias("shop"),
        "equipment_code",
        "element_code",
        "technique",
        "due_date",
        F.greatest("due_date", first).alias("_ready"),
    )
    turns = serial_number(visits, ["due_date", "equipment_code", "element_code", "technique"], [*crew, "_ready"], "_turn")
    days = Window.partitionBy(*crew).orderBy("_ready")
    begins = (
        turns.groupBy(*crew, "_ready")
        .agg(F.count(F.lit(1)).alias("_visits"))
        .join(capacity, crew, "left")
        .fillna(1, ["capacity"])
        .withColumn("_earlier", F.sum("_visits").over(days) - F.col("_visits"))
        .withColumn("_idle", F.max(F.datediff("_ready", first) * F.col("capacity") - F.col("_earlier")).over(days))
        .select(*crew, "_ready", "capacity", (F.col("_earlier") + F.col("_idle")).alias("_begin"))
    )
    day = F.floor((F.col("_begin") + F.col("_turn") - 1) / F.col("capacity")).cast("int")
    return (
        turns.join(begins, [*crew, "_ready"])
        .withColumn("planned_date", F.date_add(first, day))
        .select(
            *crew,
            "equipment_code",
            "element_code",
            "technique",
            "due_date",
            "planned_date",
            F.datediff("planned_date", "due_date").cast("long").alias("days_late"),
            "capacity",
        )
    )


def _named_measures(text: Column) -> Column:
    """The different countermeasures of a free text, in lower case and single spaces."""
    pieces = F.split(F.lower(text), r"[,;.\t\n\r]")
    return F.array_distinct(
        F.filter(F.transform(pieces, lambda p: F.trim(F.regexp_replace(p, " +", " "))), lambda p: p != "")
    )


def countermeasure_durability(work_orders: DataFrame, as_of, held_days: int = 90) -> DataFrame:
    """How often each countermeasure kept its checkpoint from failing for ``held_days``.

    Time is cut into periods of that length: the next failure within reach lies
    either in the repair's own period, where an ordered scan finds it, or is the
    first failure of the following period. So no scan covers a whole checkpoint.
    """
    until = midnight(as_timestamp(as_of)) - F.make_dt_interval(F.lit(held_days))
    done, text = F.col("done_on"), F.col("mncw_countermeasure1")
    period = F.floor(F.datediff(done.cast("date"), F.lit("1970-01-01").cast("date")) / held_days)
    rows = (
        work_orders.select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            F.col("mncw_done_on").alias("done_on"),
            "mncw_work_order_no",
            "mncw_countermeasure1",
            "mncw_status",
        )
        .dropna(subset=[*CHECKPOINT_KEY, "done_on"])
        .withColumn("_period", period)
    )
    repairs = (
        rows.where((F.col("mncw_status") == OK_STATUS) & (done <= until))
        .dropna(subset=["mncw_work_order_no", "mncw_countermeasure1"])
        .drop("mncw_status")
        .distinct()
        .select(*CHECKPOINT_KEY, "_period", "done_on", _named_measures(text).alias("_measures"), F.lit(None).alias("_failed"))
    )
    failures = (
        rows.where(is_not_ok("mncw_status"))
        .select(*CHECKPOINT_KEY, "_period", "done_on")
        .distinct()
        .withColumn("_measures", F.lit(None).cast("array<string>"))
        .withColumn("_failed", done)
    )
    # From late to early; at one instant repairs come before failures, which
    # are not later than they.
    later = Window.partitionBy(*CHECKPOINT_KEY, "_period").orderBy(F.desc("done_on"), F.col("_failed").isNotNull())
    own = (
        repairs.withColumn("_failed", F.col("_failed").cast("timestamp_ntz"))
        .unionByName(failures)
        .withColumn("_next", F.last("_failed", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_measures").isNotNull())
    )
    following = failures.groupBy(*CHECKPOINT_KEY, (F.col("_period") - 1).alias("_period")).agg(
        F.min("done_on").alias("_following")
    )
    reach = done + F.make_dt_interval(F.lit(held_days))
    failed = F.coalesce(F.coalesce("_next", "_following") <= reach, F.lit(False))
    return (
        own.join(following, [*CHECKPOINT_KEY, "_period"], "left")
        .select(F.explode("_measures").alias("countermeasure"), (~failed).cast("long").alias("_held"))
        .groupBy("countermeasure")
        .agg(F.count(F.lit(1)).alias("repairs"), F.sum("_held").alias("held"))
        .withColumn("held_rate", F.col("held") / F.col("repairs"))
    )


def section_history(sections: DataFrame) -> DataFrame:
    """Which departments each shop section belonged to, as runs of days.

    A row counts on the days whose midnight lies in its validity. A section's
    days are cut wherever a row begins or ends; neighbouring pieces with the
    same departments are then joined.
    """
    key = ["company_code", "section_code"]
    start, close = F.col("mndp_start_date"), F.col("mndp_close_date")
    begins = F.date_add(start.cast("date"), F.when(start > midnight(start), 1).otherwise(0))
    rows = (
        sections.select(
            F.col("mndp_comp_code").alias("company_code"),
            F.col("mndp_code").alias("section_code"),
            F.col("mndp_dept_code").alias("_department"),
            begins.alias("_begins"),
            close.cast("date").alias("_ends"),
        )
        .dropna(subset=[*key, "_department", "_begins"])
        .where(F.col("_ends").isNull() | (F.col("_begins") <= F.col("_ends")))
        .distinct()
    )
    order = Window.partitionBy(*key).orderBy("_from")
    pieces = (
        rows.select(*key, F.explode(F.array("_begins", F.date_add("_ends", 1))).alias("_from"))
        .dropna()
        .distinct()
        .withColumn("_to", F.date_sub(F.lead("_from").over(order), 1))
    )
    valid = (F.col("_begins") <= F.col("_from")) & (F.col("_ends").isNull() | (F.col("_from") <= F.col("_ends")))
    sets = (
        pieces.join(rows, key)
        .where(valid)
        .groupBy(*key, "_from", "_to")
        .agg(F.sort_array(F.collect_set("_department")).alias("departments"))
    )
    goes_on = (F.lag("departments").over(order) == F.col("departments")) & (
        F.date_add(F.lag("_to").over(order), 1) == F.col("_from")
    )
    runs = (
        sets.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("_run", F.sum("_new").over(order))
        .groupBy(*key, "_run", "departments")
        .agg(
            F.min("_from").alias("valid_from"),
            F.when(F.count("_to") == F.count(F.lit(1)), F.max("_to")).alias("valid_to"),
        )
    )
    before = F.lag("departments").over(Window.partitionBy(*key).orderBy("valid_from"))
    return runs.select(*key, "valid_from", "valid_to", "departments", before.alias("previous_departments"))
