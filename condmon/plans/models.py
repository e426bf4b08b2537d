"""Learned and statistical models over the recheck history.

* :func:`recheck_outcome_classifier` trains a gradient-boosted tree model on
  rechecks done before a cut-off and scores the later ones with the
  probability that the recheck comes out not OK.
* :func:`reading_anomalies` flags first-check peak readings that lie far from
  their checkpoint's own history (robust z-score over median and MAD).

Both run as distributed Spark jobs: features are column expressions, the
model is Spark ML, and per-checkpoint statistics are partial aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condmon.functions.columns import (
    as_timestamp,
    is_not_ok,
    is_reported,
    phase_max,
    seconds_between,
    shop_code,
    technique_letter,
)

PRE = [f"mncw_chk1_freq{i}" for i in range(1, 7)]
POST = [f"mncw_chk2_freq{i}" for i in range(1, 7)]
CATEGORICAL = ["company", "group_code", "technique", "pre_health", "post_health", "shop"]
#: The overall not-OK rate counts as much as this many rows of a category's value.
RATE_WEIGHT = 20
#: Training rows that one task holds in memory.
PART_ROWS = 250_000


def _hours(start, end):
    return seconds_between(start, end) / 3600.0


def outcome_features(work_orders: DataFrame) -> DataFrame:
    """Labelled rechecks with model features (status and remarks are not used)."""
    rows = work_orders.where(is_reported("mncw_status"))
    numeric = {}
    for c in PRE + POST:
        numeric[f"{c}_v"] = F.coalesce(F.col(c).cast("double"), F.lit(-9.0))
    pre_max = phase_max(PRE).cast("double")
    post_max = phase_max(POST).cast("double")
    numeric["pre_max"] = F.coalesce(pre_max, F.lit(-9.0))
    numeric["post_max"] = F.coalesce(post_max, F.lit(-9.0))
    numeric["reduction"] = F.coalesce(pre_max - post_max, F.lit(-99.0))
    numeric["man_hours"] = F.coalesce(F.col("mncw_man_hours").cast("double"), F.lit(-1.0))
    numeric["hours_to_recheck"] = F.coalesce(_hours(F.col("mncw_start_time"), F.col("mncw_close_date")), F.lit(-1e6))
    numeric["hours_to_done"] = F.coalesce(_hours(F.col("mncw_start_time"), F.col("mncw_done_on")), F.lit(-1e6))
    categorical = {
        "company": F.coalesce(F.col("mncw_comp_code"), F.lit("?")),
        "group_code": F.coalesce(F.col("mncw_group"), F.lit("?")),
        "technique": F.coalesce(technique_letter("mncw_mnef_mncm_code"), F.lit("?")),
        "pre_health": F.coalesce(F.col("mncw_hth_chk1"), F.lit("?")),
        "post_health": F.coalesce(F.col("mncw_hth_chk2"), F.lit("?")),
        "shop": F.coalesce(shop_code("mncw_mneq_code"), F.lit("?")),
    }
    return rows.select(
        F.col("mncw_comp_code").alias("company_code"),
        F.col("mncw_work_order_no").alias("work_order_no"),
        F.col("mncw_done_on").alias("done_on"),
        is_not_ok("mncw_status").cast("double").alias("label"),
        *[v.alias(k) for k, v in numeric.items()],
        *[v.alias(k) for k, v in categorical.items()],
    )


def outcome_rates(train: DataFrame) -> tuple[DataFrame, float, int]:
    """``(name, value, rate)``: the not-OK rate of each value of each category
    among training rows, drawn towards the overall rate for rare values; the
    overall rate; and the number of training rows."""
    overall, rows = train.agg(F.coalesce(F.avg("label"), F.lit(0.5)), F.count(F.lit(1))).first()
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in CATEGORICAL])
    rate = (F.sum("label") + RATE_WEIGHT * overall) / (F.count("label") + RATE_WEIGHT)
    rated = train.select("label", F.explode(pairs).alias("p")).groupBy("p.name", "p.value").agg(rate.alias("rate"))
    return rated, overall, rows


def rate_categories(df: DataFrame, rates: DataFrame, overall: float) -> DataFrame:
    """Replace each category by the rate of its value; unseen values get the overall rate.

    Categories have few values, each with many rows. So the rates are sent to the
    rows; rows grouped by value would meet in a few tasks.
    """
    for c in CATEGORICAL:
        own = rates.where(F.col("name") == c).select(F.col("value").alias(c), F.col("rate").alias(f"{c}_rate"))
        df = df.join(F.broadcast(own), c, "left").withColumn(f"{c}_rate", F.coalesce(f"{c}_rate", F.lit(overall)))
    return df.drop(*CATEGORICAL)


def in_parts(train: DataFrame, inputs, rows: int) -> DataFrame:
    """Training rows in parts of about ``PART_ROWS``, the same in every run.

    Boosting keeps each part in the memory of one task.
    """
    parts = -(-rows // PART_ROWS)
    return train if parts <= 1 else train.repartition(parts, *inputs).sortWithinPartitions(*inputs, "label")


def outcome_pipeline(inputs, seed: int = 42) -> Pipeline:
    """Assemble features, boost trees."""
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=5, maxBins=64, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def recheck_outcome_classifier(work_orders: DataFrame, cutoff="2024-01-01 00:00:00", seed: int = 42) -> DataFrame:
    """Scores of rechecks done from ``cutoff`` on, from a model trained on earlier ones."""
    features = outcome_features(work_orders)
    numeric = [c for c in features.columns if c not in ("company_code", "work_order_no", "done_on", "label", *CATEGORICAL)]
    t = as_timestamp(cutoff)
    train = features.where(F.col("done_on") < t)
    score = features.where(F.col("done_on") >= t)
    rates, overall, rows = outcome_rates(train)
    train, score = (rate_categories(part, rates, overall) for part in (train, score))
    inputs = [*numeric, *[f"{c}_rate" for c in CATEGORICAL]]
    model = outcome_pipeline(inputs, seed).fit(in_parts(train.select(*inputs, "label"), inputs, rows))
    scored = model.transform(score)
    return scored.select(
        "company_code",
        "work_order_no",
        vector_to_array("probability")[1].alias("p_not_ok"),
        "label",
    )


#: Readings vary at least this much (mm/sec), also where a history is constant.
SMALLEST_SPREAD = 0.05


def reading_anomalies(work_orders: DataFrame, threshold: float = 3.5, min_points: int = 5, accuracy: int = 10000) -> DataFrame:
    """First-check peak readings far from their checkpoint's own history.

    Per checkpoint, the median and the median absolute deviation (MAD) of the
    first-check peak reading are computed over its distinct work orders; a
    reading is flagged when ``0.6745 * |x - median| / MAD`` exceeds
    ``threshold``. A checkpoint with fewer than ``min_points`` readings is judged
    by the MAD of all readings of its technique, if that is larger. All medians
    are partial aggregations.
    """
    key = ["company_code", "equipment_code", "element_code"]
    points = (
        work_orders.select(
            F.col("mncw_comp_code").alias("company_code"),
            F.col("mncw_mneq_code").alias("equipment_code"),
            F.col("mncw_mnec_chkpoint_code").alias("element_code"),
            F.col("mncw_work_order_no").alias("work_order_no"),
            F.col("mncw_done_on").alias("done_on"),
            phase_max(PRE).cast("double").alias("pre_max"),
            F.coalesce(technique_letter("mncw_mnef_mncm_code"), F.lit("?")).alias("_technique"),
        )
        .dropna(subset=[*key, "pre_max"])
        .distinct()
    )
    centre = points.groupBy(*key).agg(
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx("pre_max", 0.5, accuracy).alias("median_pre_max"),
    )
    dev = points.join(centre, key).withColumn("_abs_dev", F.abs(F.col("pre_max") - F.col("median_pre_max")))
    median_deviation = F.percentile_approx("_abs_dev", 0.5, accuracy)
    spread = dev.groupBy(*key).agg(median_deviation.alias("_own"))
    usual = dev.groupBy("_technique").agg(median_deviation.alias("_usual"))
    short = F.when(F.col("points") < min_points, F.col("_usual"))
    scored = (
        dev.join(spread, key)
        .join(F.broadcast(usual), "_technique")  # few techniques, each with many readings
        .withColumn("mad", F.greatest("_own", short, F.lit(SMALLEST_SPREAD)))
        .withColumn("robust_z", F.lit(0.6745) * (F.col("pre_max") - F.col("median_pre_max")) / F.col("mad"))
    )
    return scored.where(F.abs(F.col("robust_z")) > threshold).select(
        *key, "work_order_no", "done_on", "pre_max", "median_pre_max", "mad", "robust_z"
    )
