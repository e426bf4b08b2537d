"""Analyses of recheck outcomes, readings and maintenance history.

Unless noted, outcome analyses work on the distinct work order rows with a
reported status (SNC is OK; DATC, DAMC and SNAC are not OK), so exact repeats
of a row count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from condmon.functions.columns import (
    as_timestamp,
    is_not_ok,
    is_ok,
    is_reported,
    month_start,
    phase_max,
    seconds_between,
    shop_code,
    technique_letter,
    vibration_band,
)
from condmon.operators.sequence import count_before_in_key, max_before, previous_in_key

PRE = [f"mncw_chk1_freq{i}" for i in range(1, 7)]
POST = [f"mncw_chk2_freq{i}" for i in range(1, 7)]
CHECKPOINT_KEY = ["company_code", "equipment_code", "element_code"]

SECONDS_PER_DAY = 86400.0


def reported_rows(work_orders: DataFrame) -> DataFrame:
    """Distinct work order rows with a reported status."""
    return work_orders.where(is_reported("mncw_status")).distinct()


def _outcome_counts(df: DataFrame, *keys: Column) -> DataFrame:
    ok = F.sum(F.when(is_ok("mncw_status"), 1).otherwise(0)).cast("long")
    not_ok = F.sum(F.when(is_not_ok("mncw_status"), 1).otherwise(0)).cast("long")
    out = df.groupBy(*keys).agg(ok.alias("ok_count"), not_ok.alias("not_ok_count"))
    return out.withColumn(
        "ok_rate", F.col("ok_count").cast("double") / (F.col("ok_count") + F.col("not_ok_count"))
    )


def recheck_outcome_by_shop_month(work_orders: DataFrame) -> DataFrame:
    """OK and not-OK counts and OK rate per company, shop and done month."""
    base = reported_rows(work_orders).where(F.col("mncw_done_on").isNotNull())
    return _outcome_counts(
        base,
        F.col("mncw_comp_code").alias("company_code"),
        shop_code("mncw_mneq_code").alias("shop"),
        month_start("mncw_done_on").alias("month"),
    )


def recheck_outcome_by_group_technique(work_orders: DataFrame) -> DataFrame:
    """OK and not-OK counts and OK rate per company, group and technique letter."""
    return _outcome_counts(
        reported_rows(work_orders),
        F.col("mncw_comp_code").alias("company_code"),
        F.col("mncw_group").alias("group_code"),
        technique_letter("mncw_mnef_mncm_code").alias("technique"),
    )


def repair_effect_by_checkpoint(work_orders: DataFrame) -> DataFrame:
    """Mean peak reading before and after repair, and mean reduction, per checkpoint."""
    base = reported_rows(work_orders).where(
        F.col("mncw_comp_code").isNotNull()
        & F.col("mncw_mneq_code").isNotNull()
        & F.col("mncw_mnec_chkpoint_code").isNotNull()
    )
    pre = phase_max(PRE).cast("double")
    post = phase_max(POST).cast("double")
    return base.groupBy(
        F.col("mncw_comp_code").alias("company_code"),
        F.col("mncw_mneq_code").alias("equipment_code"),
        F.col("mncw_mnec_chkpoint_code").alias("element_code"),
    ).agg(
        F.count(F.lit(1)).alias("rechecks"),
        F.avg(pre).alias("mean_pre_max"),
        F.avg(post).alias("mean_post_max"),
        F.avg(pre - post).alias("mean_reduction"),
    )


def health_transition_matrix(work_orders: DataFrame) -> DataFrame:
    """How verdicts move from first check to recheck, per company."""
    return reported_rows(work_orders).groupBy(
        F.col("mncw_comp_code").alias("company_code"),
        F.col("mncw_hth_chk1").alias("pre_health"),
        F.col("mncw_hth_chk2").alias("post_health"),
    ).agg(F.count(F.lit(1)).alias("work_orders"))


def verdict_band_mismatch(work_orders: DataFrame) -> DataFrame:
    """Rechecks whose stored verdict differs from the band of the peak post-repair reading."""
    base = reported_rows(work_orders).withColumn("post_max", phase_max(POST))
    band = vibration_band("post_max", ("NORMAL", "ALERT", "ALARM"))
    verdict = F.upper(F.trim("mncw_hth_chk2"))
    return (
        base.withColumn("band", band)
        .where(
            F.col("post_max").isNotNull()
            & verdict.isin("NORMAL", "ALERT", "ALARM")
            & (verdict != F.col("band"))
        )
        .select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_work_order_no").alias("work_order_no"),
            F.col("mncw_done_on").alias("done_on"),
            "post_max",
            F.col("mncw_hth_chk2").alias("post_health"),
            "band",
        )
        .distinct()
    )


def top_equipment_by_not_ok(work_orders: DataFrame, top: int = 10) -> DataFrame:
    """Per company, the ``top`` machines with the most not-OK work orders.

    ``row_number() <= top`` lets Spark cut each partition to ``top`` rows per
    company before the exchange, so a company's machines never meet in one task.
    """
    base = work_orders.where(
        is_not_ok("mncw_status")
        & F.col("mncw_comp_code").isNotNull()
        & F.col("mncw_mneq_code").isNotNull()
        & F.col("mncw_work_order_no").isNotNull()
    )
    counts = base.groupBy(
        F.col("mncw_comp_code").alias("company_code"), F.col("mncw_mneq_code").alias("equipment_code")
    ).agg(F.count_distinct("mncw_work_order_no").alias("not_ok_orders"))
    w = Window.partitionBy("company_code").orderBy(F.desc("not_ok_orders"), F.asc("equipment_code"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("company_code", F.col("rank").cast("int"), "equipment_code", "not_ok_orders")
    )


def man_hours_by_department_month(report: DataFrame) -> DataFrame:
    """Labour and distinct work orders per company, department and month of the daily report."""
    return report.groupBy(
        F.col("COMPANY_CODE").alias("company_code"),
        F.col("DEPARTMENT").alias("department"),
        month_start("DONE_DATE").alias("month"),
    ).agg(
        F.sum("MAN_HOURS").cast("decimal(20,2)").alias("man_hours"),
        F.count_distinct("WORK_ORDER_NO").alias("work_orders"),
    )


def open_recheck_backlog(work_orders: DataFrame, as_of) -> DataFrame:
    """Work orders without a recheck at ``as_of`` by company, shop and age band."""
    t = as_timestamp(as_of)
    open_rows = work_orders.where(
        F.col("mncw_close_date").isNull()
        & (F.col("mncw_status").isNull() | (F.col("mncw_status") != F.lit("CNCL")))
    )
    days = F.floor(seconds_between(F.col("mncw_start_time"), t) / SECONDS_PER_DAY)
    band = (
        F.when(F.col("mncw_start_time").isNull() | (F.col("mncw_start_time") > t), "unknown")
        .when(days <= 7, "0-7")
        .when(days <= 30, "8-30")
        .when(days <= 90, "31-90")
        .when(days <= 365, "91-365")
        .otherwise("over 365")
    )
    return open_rows.groupBy(
        F.col("mncw_comp_code").alias("company_code"),
        shop_code("mncw_mneq_code").alias("shop"),
        band.alias("age_band"),
    ).agg(
        F.count_distinct(F.struct("mncw_comp_code", "mncw_work_order_no")).alias("open_orders")
    )


def _candidates(work_orders: DataFrame) -> DataFrame:
    """Reported rows with company, equipment, checkpoint and recheck date."""
    return work_orders.where(
        is_reported("mncw_status")
        & F.col("mncw_comp_code").isNotNull()
        & F.col("mncw_mneq_code").isNotNull()
        & F.col("mncw_mnec_chkpoint_code").isNotNull()
        & F.col("mncw_close_date").isNotNull()
    ).select(
        F.col("mncw_comp_code").alias("company_code"),
        F.col("mncw_mneq_code").alias("equipment_code"),
        F.col("mncw_mnec_chkpoint_code").alias("element_code"),
        F.col("mncw_close_date").alias("close_date"),
        F.col("mncw_work_order_no").alias("work_order_no"),
        F.col("mncw_status").alias("status"),
        F.col("mncw_hth_chk2").alias("post_health"),
        phase_max(POST).alias("post_max"),
    )


def equipment_latest_health(work_orders: DataFrame) -> DataFrame:
    """Latest recheck of every checkpoint: close date, order, status, verdict, peak reading.

    The latest row is the greatest by close date, then work order number, then
    status, found with a partial ``max`` aggregation (no per-key window).
    """
    cand = _candidates(work_orders)
    last = F.max(
        F.struct("close_date", "work_order_no", "status", "post_health", "post_max")
    ).alias("last")
    return cand.groupBy(*CHECKPOINT_KEY).agg(last).select(
        *CHECKPOINT_KEY,
        F.col("last.close_date").alias("last_recheck"),
        F.col("last.work_order_no").alias("work_order_no"),
        F.col("last.status").alias("status"),
        F.col("last.post_health").alias("post_health"),
        F.col("last.post_max").alias("post_max"),
    )


def monthly_alarm_snapshot(work_orders: DataFrame, last_month="2024-06-01") -> DataFrame:
    """For each month end, how many checkpoints stood in alarm or alert.

    A checkpoint's state changes only in months holding one of its rechecks,
    so the latest recheck per (checkpoint, month) gives every change. Each
    change becomes +1/-1 deltas per company and month, and a running sum over
    a company's months (a small table) yields the snapshot.
    """
    end = F.lit(str(last_month)).cast("date")
    cand = _candidates(work_orders).withColumn("month", month_start("close_date"))
    monthly = cand.groupBy(*CHECKPOINT_KEY, "month").agg(
        F.max(F.struct("close_date", "work_order_no", "status", "post_health")).alias("last")
    )
    by_month = Window.partitionBy(*CHECKPOINT_KEY).orderBy("month")
    state = F.col("last.post_health")
    changes = monthly.select(
        *CHECKPOINT_KEY,
        "month",
        state.alias("state"),
        F.lag(state).over(by_month).alias("prev_state"),
        F.lag("month").over(by_month).isNull().alias("first"),
    )

    def flag(c, value):
        return F.when(F.col(c) == F.lit(value), 1).otherwise(0)

    deltas = (
        changes.where(F.col("month") <= end)
        .groupBy("company_code", "month")
        .agg(
            F.sum(F.col("first").cast("int")).alias("d_cp"),
            F.sum(flag("state", "ALARM") - flag("prev_state", "ALARM")).alias("d_alarm"),
            F.sum(flag("state", "ALERT") - flag("prev_state", "ALERT")).alias("d_alert"),
        )
    )
    first_month = cand.groupBy("company_code").agg(F.min("month").alias("first_month"))
    calendar = first_month.where(F.col("first_month") <= end).select(
        "company_code",
        F.explode(F.sequence("first_month", end, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    running = Window.partitionBy("company_code").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled = calendar.join(deltas, ["company_code", "month"], "left").fillna(
        0, ["d_cp", "d_alarm", "d_alert"]
    )
    return filled.select(
        "company_code",
        "month",
        F.sum("d_cp").over(running).cast("long").alias("checkpoints"),
        F.sum("d_alarm").over(running).cast("long").alias("alarm"),
        F.sum("d_alert").over(running).cast("long").alias("alert"),
    )


def repeat_not_ok_rechecks(work_orders: DataFrame, within_days: int = 90) -> DataFrame:
    """Not-OK rechecks following another not-OK recheck of the same checkpoint
    within ``within_days`` days (previous: greatest earlier done date, then
    greatest work order number)."""
    cand = (
        work_orders.where(
            is_not_ok("mncw_status")
            & F.col("mncw_comp_code").isNotNull()
            & F.col("mncw_mneq_code").isNotNull()
            & F.col("mncw_mnec_chkpoint_code").isNotNull()
            & F.col("mncw_work_order_no").isNotNull()
            & F.col("mncw_done_on").isNotNull()
        )
        .select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            F.col("mncw_work_order_no").alias("work_order_no"),
            F.col("mncw_done_on").alias("done_on"),
        )
        .distinct()
    )
    per_date = cand.groupBy(*CHECKPOINT_KEY, "done_on").agg(F.max("work_order_no").alias("last_wo"))
    with_prev = previous_in_key(
        per_date, CHECKPOINT_KEY, "done_on", ["last_wo"], month_start("done_on"), out="prev"
    ).select(
        *[F.col(k).alias(f"_p_{k}") for k in CHECKPOINT_KEY],
        F.col("done_on").alias("_p_done"),
        F.col("prev.done_on").alias("previous_done_on"),
        F.col("prev.last_wo").alias("previous_work_order_no"),
    )
    cond = F.col("done_on") == F.col("_p_done")
    for k in CHECKPOINT_KEY:
        cond = cond & (F.col(k) == F.col(f"_p_{k}"))
    gap = seconds_between(F.col("previous_done_on"), F.col("done_on"))
    return (
        cand.join(with_prev, cond, "inner")
        .where(F.col("previous_done_on").isNotNull() & (gap <= within_days * SECONDS_PER_DAY))
        .select(
            *CHECKPOINT_KEY,
            "work_order_no",
            "done_on",
            "previous_work_order_no",
            "previous_done_on",
            (gap / SECONDS_PER_DAY).alias("days_between"),
        )
    )


def failure_episodes(work_orders: DataFrame) -> DataFrame:
    """Runs of not-OK rechecks per checkpoint, each ended by the next OK recheck.

    Every event learns how many OK events precede it in its checkpoint's
    order; not-OK events sharing that count form one run, and the OK event
    with the same count is the one that ends it.
    """
    events = (
        work_orders.where(
            is_reported("mncw_status")
            & F.col("mncw_comp_code").isNotNull()
            & F.col("mncw_mneq_code").isNotNull()
            & F.col("mncw_mnec_chkpoint_code").isNotNull()
            & F.col("mncw_done_on").isNotNull()
            & F.col("mncw_work_order_no").isNotNull()
        )
        .select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            F.col("mncw_done_on").alias("done_on"),
            F.col("mncw_work_order_no").alias("work_order_no"),
            F.col("mncw_status").alias("status"),
        )
        .distinct()
    )
    numbered = count_before_in_key(
        events,
        CHECKPOINT_KEY,
        ["done_on", "work_order_no", "status"],
        is_ok("status"),
        month_start("done_on"),
        out="ok_before",
    )
    bad = is_not_ok("status")
    grouped = numbered.groupBy(*CHECKPOINT_KEY, "ok_before").agg(
        F.sum(F.when(bad, 1).otherwise(0)).cast("long").alias("not_ok_rechecks"),
        F.min(F.when(bad, F.struct("done_on", "work_order_no", "status"))).alias("first"),
        F.min(F.when(~bad, F.struct("done_on", "work_order_no", "status"))).alias("ender"),
    )
    return grouped.where(F.col("not_ok_rechecks") > 0).select(
        *CHECKPOINT_KEY,
        F.col("first.done_on").alias("episode_start"),
        F.col("first.work_order_no").alias("first_work_order_no"),
        F.col("ender.done_on").alias("episode_end"),
        "not_ok_rechecks",
        F.col("ender").isNotNull().alias("resolved"),
    )


def time_between_rechecks(work_orders: DataFrame) -> DataFrame:
    """Number of distinct recheck dates and mean days between them, per checkpoint.

    The mean gap between consecutive distinct dates is (last - first) / (n - 1),
    so a plain aggregation suffices.
    """
    cand = _candidates(work_orders)
    agg = cand.groupBy(*CHECKPOINT_KEY).agg(
        F.count_distinct("close_date").alias("rechecks"),
        F.min("close_date").alias("_first"),
        F.max("close_date").alias("_last"),
    )
    span = seconds_between(F.col("_first"), F.col("_last")) / SECONDS_PER_DAY
    return agg.select(
        *CHECKPOINT_KEY,
        "rechecks",
        F.when(F.col("rechecks") > 1, span / (F.col("rechecks") - 1)).alias("mean_days_between"),
    )


def reading_trend_by_checkpoint(work_orders: DataFrame, min_points: int = 3) -> DataFrame:
    """Least-squares slope of the first-check peak reading per year, per checkpoint."""
    points = (
        work_orders.select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            F.col("mncw_work_order_no").alias("work_order_no"),
            F.col("mncw_done_on").alias("done_on"),
            phase_max(PRE).alias("pre_max"),
        )
        .dropna()
        .distinct()
    )
    years = seconds_between(as_timestamp("2000-01-01 00:00:00"), F.col("done_on")) / (
        365.25 * SECONDS_PER_DAY
    )
    agg = points.groupBy(*CHECKPOINT_KEY).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("done_on").alias("_dates"),
        F.regr_slope(F.col("pre_max").cast("double"), years).alias("slope_per_year"),
    )
    return agg.where((F.col("points") >= min_points) & (F.col("_dates") >= 2)).select(
        *CHECKPOINT_KEY, "points", "slope_per_year"
    )


def work_orders_with_department_at_done(work_orders: DataFrame, sections: DataFrame) -> DataFrame:
    """Each reported work order with the department(s) its shop had on the done date."""
    wo = work_orders.where(is_reported("mncw_status")).withColumn("_shop", shop_code("mncw_mneq_code"))
    sec = sections.distinct().select(
        F.col("mndp_comp_code").alias("_s_comp"),
        F.col("mndp_code").alias("_s_code"),
        F.col("mndp_dept_code").alias("department"),
        F.col("mndp_start_date").alias("_s_start"),
        F.col("mndp_close_date").alias("_s_close"),
    )
    cond = (
        (F.col("mncw_comp_code") == F.col("_s_comp"))
        & (F.col("_shop") == F.col("_s_code"))
        & (F.col("_s_start") <= F.col("mncw_done_on"))
        & (F.col("_s_close").isNull() | (F.col("_s_close") >= F.col("mncw_done_on")))
    )
    return (
        wo.join(sec, cond, "left")
        .select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_work_order_no").alias("work_order_no"),
            F.col("mncw_done_on").alias("done_on"),
            F.col("_shop").alias("shop"),
            "department",
            F.col("mncw_status").alias("status"),
        )
        .distinct()
    )


def orphan_work_orders(
    work_orders: DataFrame, equipment: DataFrame, checkpoints: DataFrame, sections: DataFrame
) -> DataFrame:
    """Reported work orders whose equipment, checkpoint or shop section is unknown."""
    wo = work_orders.where(is_reported("mncw_status")).select(
        F.col("mncw_comp_code").alias("company_code"),
        F.col("mncw_work_order_no").alias("work_order_no"),
        F.col("mncw_mneq_code").alias("equipment_code"),
        F.col("mncw_mnec_chkpoint_code").alias("element_code"),
    )
    eq = equipment.select(
        F.col("mneq_comp_code").alias("_e_comp"), F.col("mneq_code").alias("_e_code")
    ).distinct().withColumn("_e_hit", F.lit(True))
    cp = checkpoints.select(
        F.col("mnec_comp_code").alias("_c_comp"),
        F.col("mnec_mneq_code").alias("_c_eq"),
        F.col("mnec_chkpoint_code").alias("_c_code"),
    ).distinct().withColumn("_c_hit", F.lit(True))
    sec = sections.select(
        F.col("mndp_comp_code").alias("_s_comp"), F.col("mndp_code").alias("_s_code")
    ).distinct().withColumn("_s_hit", F.lit(True))
    flagged = (
        wo.join(
            eq,
            (F.col("company_code") == F.col("_e_comp")) & (F.col("equipment_code") == F.col("_e_code")),
            "left",
        )
        .join(
            cp,
            (F.col("company_code") == F.col("_c_comp"))
            & (F.col("equipment_code") == F.col("_c_eq"))
            & (F.col("element_code") == F.col("_c_code")),
            "left",
        )
        .join(
            sec,
            (F.col("company_code") == F.col("_s_comp"))
            & (shop_code("equipment_code") == F.col("_s_code")),
            "left",
        )
        .select(
            "company_code",
            "work_order_no",
            "equipment_code",
            "element_code",
            F.col("_e_hit").isNull().alias("missing_equipment"),
            F.col("_c_hit").isNull().alias("missing_checkpoint"),
            F.col("_s_hit").isNull().alias("missing_section"),
        )
    )
    return flagged.where(
        F.col("missing_equipment") | F.col("missing_checkpoint") | F.col("missing_section")
    ).distinct()


def duplicate_dimension_keys(equipment: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Equipment and checkpoint keys held by several rows, with their distinct names."""

    def names(col):
        return (
            F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))
        ).cast("long")

    eq = equipment.groupBy(
        F.col("mneq_comp_code").alias("company_code"), F.col("mneq_code").alias("equipment_code")
    ).agg(F.count(F.lit(1)).alias("rows"), names("mneq_desc").alias("distinct_names"))
    cp = checkpoints.groupBy(
        F.col("mnec_comp_code").alias("company_code"),
        F.col("mnec_mneq_code").alias("equipment_code"),
        F.col("mnec_chkpoint_code").alias("element_code"),
    ).agg(F.count(F.lit(1)).alias("rows"), names("mnec_chkpoint_desc").alias("distinct_names"))
    cols = ["dimension", "company_code", "equipment_code", "element_code", "rows", "distinct_names"]
    eq = eq.select(
        F.lit("equipment").alias("dimension"),
        "company_code",
        "equipment_code",
        F.lit(None).cast("string").alias("element_code"),
        "rows",
        "distinct_names",
    )
    cp = cp.select(F.lit("checkpoint").alias("dimension"), *cols[1:])
    return eq.unionByName(cp).where(F.col("rows") > 1).select(*cols)


def conflicting_work_order_versions(work_orders: DataFrame) -> DataFrame:
    """Work order numbers holding rows that differ within one company."""
    keyed = work_orders.where(
        F.col("mncw_comp_code").isNotNull() & F.col("mncw_work_order_no").isNotNull()
    )
    versions = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(
        F.col("mncw_comp_code").alias("company_code"),
        F.col("mncw_work_order_no").alias("work_order_no"),
    ).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").cast("long").alias("rows"),
        F.array_sort(F.collect_set("mncw_status")).alias("statuses"),
    )
    return per_key.where(F.col("versions") > 1)


def section_validity_overlaps(sections: DataFrame) -> DataFrame:
    """Pairs of distinct section rows of one company and code with overlapping validity.

    Sections are a small, effective-dated dimension with a handful of rows
    per shop, so the self-join on (company, code) stays small.
    """
    rows = sections.where(
        F.col("mndp_comp_code").isNotNull()
        & F.col("mndp_code").isNotNull()
        & F.col("mndp_start_date").isNotNull()
    ).distinct()
    a = rows.select([F.col(c).alias(f"a_{c}") for c in rows.columns])
    b = rows.select([F.col(c).alias(f"b_{c}") for c in rows.columns])

    def lt(x: str, y: str) -> Column:
        return (F.col(x).isNull() & F.col(y).isNotNull()) | (F.col(x) < F.col(y))

    def eq(x: str, y: str) -> Column:
        return F.col(x).eqNullSafe(F.col(y))

    sa, da, ca = "a_mndp_start_date", "a_mndp_dept_code", "a_mndp_close_date"
    sb, db, cb = "b_mndp_start_date", "b_mndp_dept_code", "b_mndp_close_date"
    before = lt(sa, sb) | (eq(sa, sb) & lt(da, db)) | (eq(sa, sb) & eq(da, db) & lt(ca, cb))
    overlap = (F.col(cb).isNull() | (F.col(sa) <= F.col(cb))) & (
        F.col(ca).isNull() | (F.col(sb) <= F.col(ca))
    )
    pairs = a.join(
        b,
        (F.col("a_mndp_comp_code") == F.col("b_mndp_comp_code"))
        & (F.col("a_mndp_code") == F.col("b_mndp_code")),
        "inner",
    ).where(before & overlap)
    return pairs.select(
        F.col("a_mndp_comp_code").alias("company_code"),
        F.col("a_mndp_code").alias("section_code"),
        F.col(da).alias("dept_a"),
        F.col(sa).alias("start_a"),
        F.col(ca).alias("close_a"),
        F.col(db).alias("dept_b"),
        F.col(sb).alias("start_b"),
        F.col(cb).alias("close_b"),
    )


def distinct_changes(increment: DataFrame) -> DataFrame:
    """One row per capture sequence number (re-sent rows are identical copies)."""
    return increment.dropDuplicates(["chg_seq"])


def late_changes(increment: DataFrame, late_days: int = 7) -> DataFrame:
    """Per capture day: changes, changes about work done over ``late_days``
    days earlier, and changes captured before an earlier-sequenced change."""
    changes = max_before(distinct_changes(increment), "chg_seq", "chg_at", out="_prev_max_at")
    late = seconds_between(F.col("mncw_done_on"), F.col("chg_at")) > late_days * SECONDS_PER_DAY
    return changes.groupBy(F.col("chg_at").cast("date").alias("capture_day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_done"),
        F.sum(F.when(F.col("chg_at") < F.col("_prev_max_at"), 1).otherwise(0))
        .cast("long")
        .alias("out_of_order"),
    )


def recheck_turnaround_quantiles(work_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours from first check to recheck."""
    base = reported_rows(work_orders).where(
        F.col("mncw_start_time").isNotNull()
        & F.col("mncw_close_date").isNotNull()
        & (F.col("mncw_close_date") >= F.col("mncw_start_time"))
    )
    hours = seconds_between(F.col("mncw_start_time"), F.col("mncw_close_date")) / 3600.0
    return base.groupBy(
        F.col("mncw_comp_code").alias("company_code"), shop_code("mncw_mneq_code").alias("shop")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(hours, 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx(hours, 0.9, accuracy).alias("p90_hours"),
    )


def distinct_equipment_approx(work_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct machines per company, shop and done year (HyperLogLog++)."""
    base = work_orders.where(
        F.col("mncw_comp_code").isNotNull()
        & F.col("mncw_mneq_code").isNotNull()
        & F.col("mncw_done_on").isNotNull()
    )
    return base.groupBy(
        F.col("mncw_comp_code").alias("company_code"),
        shop_code("mncw_mneq_code").alias("shop"),
        F.year("mncw_done_on").alias("year"),
    ).agg(F.approx_count_distinct("mncw_mneq_code", rsd).alias("machines"))


def reading_quantiles_by_technique(work_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of the peak reading per technique and phase."""
    peaks = work_orders.select(
        technique_letter("mncw_mnef_mncm_code").alias("technique"),
        F.inline(
            F.array(
                F.struct(F.lit("PRE").alias("phase"), phase_max(PRE).alias("peak")),
                F.struct(F.lit("POST").alias("phase"), phase_max(POST).alias("peak")),
            )
        ),
    ).where(F.col("peak").isNotNull())
    value = F.col("peak").cast("double")
    return peaks.groupBy("technique", "phase").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(value, 0.5, accuracy).alias("p50"),
        F.percentile_approx(value, 0.95, accuracy).alias("p95"),
    )


def vibration_band_counts(readings: DataFrame) -> DataFrame:
    """Readings per technique, phase, position and severity band.

    ``readings`` is the unpivoted form with the method code kept.
    """
    return readings.groupBy(
        technique_letter("mncw_mnef_mncm_code").alias("technique"), "phase", "position", "band"
    ).agg(F.count(F.lit(1)).alias("readings"))


def department_recheck_kpis(report: DataFrame) -> DataFrame:
    """Monthly recheck figures per company and department from the daily report.

    ok_orders and not_ok_orders count distinct work order numbers by report
    type (an order reported under both types counts in both); ok_rate is
    ok_orders / (ok_orders + not_ok_orders); man_hours sums MAN_HOURS;
    machines counts distinct equipment codes. NULL department or month is its
    own group.
    """
    ok = F.col("REPORT_TYPE") == F.lit("RECHECK OK DETAIL REPORT")
    agg = report.groupBy(
        F.col("COMPANY_CODE").alias("company_code"),
        F.col("DEPARTMENT").alias("department"),
        month_start("DONE_DATE").alias("month"),
    ).agg(
        F.count_distinct(F.when(ok, F.col("WORK_ORDER_NO"))).alias("ok_orders"),
        F.count_distinct(F.when(~ok, F.col("WORK_ORDER_NO"))).alias("not_ok_orders"),
        F.sum("MAN_HOURS").cast("decimal(20,2)").alias("man_hours"),
        F.count_distinct("EQUIPMENT_CODE").alias("machines"),
    )
    total = F.col("ok_orders") + F.col("not_ok_orders")
    return agg.withColumn(
        "ok_rate", F.when(total > 0, F.col("ok_orders").cast("double") / total)
    ).select("company_code", "department", "month", "ok_orders", "not_ok_orders", "ok_rate", "man_hours", "machines")
