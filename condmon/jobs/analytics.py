"""Jobs for the outcome, reading, history and data-quality analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from condmon.jobs import params as P
from condmon.jobs.reports import read_inputs, recheck_daily_report
from condmon.plans import analytics as A
from condmon.plans import causes, comparison, details, models, planning, survival
from condmon.sources import read_table


def _wo(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mmat_mncw")


def recheck_outcome_by_shop_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly OK / not-OK counts and OK rate per company and shop."""
    return A.recheck_outcome_by_shop_month(_wo(spark, data_dir))


def recheck_outcome_by_group_technique(spark: SparkSession, data_dir: str) -> DataFrame:
    """OK / not-OK counts per company, group and technique."""
    return A.recheck_outcome_by_group_technique(_wo(spark, data_dir))


def repair_effect_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean peak reading before / after repair per checkpoint."""
    return A.repair_effect_by_checkpoint(_wo(spark, data_dir))


def health_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict transitions from first check to recheck per company."""
    return A.health_transition_matrix(_wo(spark, data_dir))


def verdict_band_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rechecks whose stored verdict disagrees with the reading band."""
    return A.verdict_band_mismatch(_wo(spark, data_dir))


def top_equipment_by_not_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten machines per company with the most not-OK work orders."""
    return A.top_equipment_by_not_ok(_wo(spark, data_dir))


def man_hours_by_department_month(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Labour per company, department and month of the daily report."""
    return A.man_hours_by_department_month(recheck_daily_report(spark, data_dir, as_of))


def open_recheck_backlog(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Work orders waiting for their recheck at ``as_of``, by age band."""
    return A.open_recheck_backlog(_wo(spark, data_dir), as_of)


def equipment_latest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest recheck and condition of every checkpoint."""
    return A.equipment_latest_health(_wo(spark, data_dir))


def monthly_alarm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoints in alarm / alert at each month end up to June 2024."""
    return A.monthly_alarm_snapshot(_wo(spark, data_dir))


def repeat_not_ok_rechecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-OK rechecks within 90 days of a previous not-OK recheck."""
    return A.repeat_not_ok_rechecks(_wo(spark, data_dir))


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of not-OK rechecks per checkpoint and how they ended."""
    return A.failure_episodes(_wo(spark, data_dir))


def time_between_rechecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days between successive rechecks per checkpoint."""
    return A.time_between_rechecks(_wo(spark, data_dir))


def reading_trend_by_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of the first-check peak reading per checkpoint."""
    return A.reading_trend_by_checkpoint(_wo(spark, data_dir))


def work_orders_with_department_at_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported work orders with the department of their shop on the done date."""
    return A.work_orders_with_department_at_done(
        _wo(spark, data_dir), read_table(spark, data_dir, "mmat_mndp")
    )


def orphan_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported work orders with unknown equipment, checkpoint or section."""
    return A.orphan_work_orders(
        _wo(spark, data_dir),
        read_table(spark, data_dir, "mmat_mneq"),
        read_table(spark, data_dir, "mmat_mnec"),
        read_table(spark, data_dir, "mmat_mndp"),
    )


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment and checkpoint keys with several rows."""
    return A.duplicate_dimension_keys(
        read_table(spark, data_dir, "mmat_mneq"), read_table(spark, data_dir, "mmat_mnec")
    )


def conflicting_work_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work order numbers with differing rows within a company."""
    return A.conflicting_work_order_versions(_wo(spark, data_dir))


def section_validity_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section rows of one shop whose validity periods overlap."""
    return A.section_validity_overlaps(read_table(spark, data_dir, "mmat_mndp"))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrivals of captured changes: total, about old work, out of sequence."""
    return A.late_changes(read_table(spark, data_dir, "mncw_increment"))


def recheck_turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median / p90 hours from first check to recheck per shop."""
    return A.recheck_turnaround_quantiles(_wo(spark, data_dir))


def distinct_equipment_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of machines with work orders per shop and year."""
    return A.distinct_equipment_approx(_wo(spark, data_dir))


def reading_quantiles_by_technique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median / p95 peak reading per technique and phase."""
    return A.reading_quantiles_by_technique(_wo(spark, data_dir))


def vibration_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per technique, phase, position and band."""
    return A.vibration_band_counts(details.readings_unpivot(_wo(spark, data_dir)))


def recheck_outcome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a not-OK recheck for 2024 rechecks, learned from earlier years."""
    return models.recheck_outcome_classifier(_wo(spark, data_dir)).drop("label")


def reading_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-check readings unusual for their checkpoint's own history."""
    return models.reading_anomalies(_wo(spark, data_dir))


def department_recheck_kpis(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Monthly OK / not-OK orders, OK rate, labour and machines per department."""
    return A.department_recheck_kpis(recheck_daily_report(spark, data_dir, as_of))


def checkpoint_recheck_calendar(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """When each planned checkpoint and technique is due for its next recheck."""
    return planning.recheck_calendar(read_table(spark, data_dir, "mmat_mnef"), _wo(spark, data_dir), as_of)


def recheck_workload_plan(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Rechecks and labour to expect per shop and week of the coming 52 weeks."""
    calendar = checkpoint_recheck_calendar(spark, data_dir, as_of)
    return planning.recheck_workload(calendar, _wo(spark, data_dir), as_of)


def recheck_crew_schedule(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """A day for every planned recheck on which its shop's crew has room."""
    return planning.crew_schedule(checkpoint_recheck_calendar(spark, data_dir, as_of), _wo(spark, data_dir), as_of)


def countermeasure_durability(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Share of repairs after which the checkpoint held for 90 days, per countermeasure."""
    return planning.countermeasure_durability(_wo(spark, data_dir), as_of)


def repair_survival_by_technique(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Share of repairs that hold for each number of days, per technique."""
    return survival.repair_survival(_wo(spark, data_dir), as_of)


def vibration_oil_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad vibration findings with the oil check of the machine nearest in time."""
    return survival.oil_confirmation(_wo(spark, data_dir))


def elements_failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of checkpoints that fail on a machine in the same month, with their lift."""
    return causes.elements_failing_together(_wo(spark, data_dir), read_table(spark, data_dir, "mmat_mnec"))


def reading_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time from which each checkpoint's vibration ran at a new level."""
    return causes.level_shifts(_wo(spark, data_dir))


def section_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments of each shop section over time, as runs of days."""
    return planning.section_history(read_table(spark, data_dir, "mmat_mndp"))


def recheck_report_reconciliation(spark: SparkSession, data_dir: str, as_of=P.AS_OF, run_at=P.RUN_DAY) -> DataFrame:
    """Work orders on which the daily report and the form report disagree."""
    daily = recheck_daily_report(spark, data_dir, as_of)
    return comparison.compare_reports(daily, *read_inputs(spark, data_dir), run_at)
