"""Scores meters for likely tampering or failure.

Expected monthly usage is predicted from a meter's history and the weather. Its deviation (the
``departure`` column) is the log ratio of actual to expected usage, minus the median log ratio for
its rate code and month, so changes common to the peer group do not count as anomalies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    lag,
    log,
    lower,
    percentile,
    upper,
)

from meterflow.execution import materialize
from meterflow.functions.text import strip
from meterflow.functions.times import month_start
from meterflow.operators.joins import lookup_join
from meterflow.plans.usage.energy import filter_billed_energy
from meterflow.plans.usage.response import (
    PERIOD_DAYS,
    predict_kwh,
    fit_responses,
    with_weather,
)

MIN_MONTHS = 6
MIN_PEERS = 5
# Readings fewer than this many days apart are re-reads and do not reflect the billing period.
MIN_DAYS = 15
# Minimum number of months required on each side of a level shift.
MIN_MONTHS_PER_SIDE = 3

# SQL expressions for the strength of each finding. A strength of 1 warrants an inspection: three
# months without usage, or a sustained drop to 60% or rise to 270%. A single outlier month is nearly
# always a misread, so its strength is capped below that of even one month without usage.
EVIDENCE_EXPRS = {
    "stopped": "IF(silent_months >= 3, idle_months, silent_months) / 3",
    "intermittent": "IF(silent_months >= 3, 0, idle_months / 3)",
    "sustained_drop": "IF(idle_months >= 3, 0, pow(least(level_shift, 0) * 2, 2))",
    "sustained_rise": "IF(idle_months >= 3, 0, pow(greatest(level_shift, 0), 2))",
    "outlier_month": "least(coalesce(worst_departure, 0) / 20, 0.2)",
}
# A month that deviates by at least this factor is flagged, but does not warrant an inspection.
OUTLIER_RATIO = 7
# Inspection results for a faulty meter and for a working one.
FAULTS, SOUND = ["failed", "tampered"], "ok"


def _aggregate_meter_months(
    account_usage: DataFrame, readings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate to one row per meter and month, which bounds the size of per-meter windows.

    Usage is normalized to a standard month by the days since the previous reading, so a skipped
    month does not cause a spike. Duplicate rows are counted once.
    """
    median_kwh = expr("median(IF(kwh > 0, kwh, NULL))").over(
        Window.partitionBy("meterno")
    )
    previous_visit = lag("visited_on").over(
        Window.partitionBy("meterno").orderBy("usage_month")
    )
    reading_intervals = (
        readings.groupBy("meterno", month_start("reading_date").alias("usage_month"))
        .agg(expr("to_date(max(reading_date)) AS visited_on"))
        .select(
            "meterno",
            "usage_month",
            datediff("visited_on", previous_visit).alias("days"),
        )
    )
    return materialize(
        filter_billed_energy(account_usage, "reading_date")
        .distinct()
        .join(readings.drop("reading_date"), "reading_id")
        .groupBy("meterno", month_start("reading_date").alias("usage_month"))
        .agg(
            expr("double(sum(usage_qty)) AS kwh"),
            expr("to_date(max(reading_date)) AS read_on"),
            expr("max(accountno) AS accountno"),
            expr("max(rate_code) AS rate_code"),
        )
        .join(reading_intervals, ["meterno", "usage_month"], "left")
        .withColumn(
            "kwh", expr(f"IF(days >= {MIN_DAYS}, kwh * {PERIOD_DAYS} / days, kwh)")
        )
        .withColumn("median_kwh", median_kwh)
        .join(accounts.select("accountno", "station"), "accountno", "left")
    )


def _compute_deviations(monthly_usage: DataFrame) -> DataFrame:
    # Smoothing keeps the log ratio finite at zero usage and dampens noise from tiny quantities.
    smoothing = expr("1 + 0.05 * coalesce(median_kwh, 0)")
    log_ratio = log(
        (expr("greatest(kwh, 0)") + smoothing) / (predict_kwh() + smoothing)
    )
    residuals = materialize(
        monthly_usage.join(
            fit_responses(monthly_usage, "meterno"), "meterno", "left"
        ).select("meterno", "usage_month", "rate_code", "kwh", log_ratio.alias("own"))
    )
    peer_medians = residuals.groupBy("rate_code", "usage_month").agg(
        expr(f"IF(count(*) >= {MIN_PEERS}, approx_percentile(own, 0.5), 0) AS common")
    )
    with_peer_medians = lookup_join(
        residuals, peer_medians, ["rate_code", "usage_month"]
    )
    deviation_expr = "IF(kwh > 0, own - common, NULL) AS departure"
    return with_peer_medians.selectExpr("meterno", "usage_month", "kwh", deviation_expr)


def score_meters(
    account_usage: DataFrame,
    meter_reading: DataFrame,
    accounts: DataFrame,
    period_weather: DataFrame,
) -> DataFrame:
    """Return an ``anomaly_score`` from 0 to 1 and supporting metrics for each meter with a reading.

    ``level_ratio`` is the most significant sustained level shift, starting in ``shift_month``.
    ``idle_months`` counts months without usage and ``silent_months`` those since the last usage.
    ``worst_month_ratio`` is the largest deviation factor among months with usage. For scores of
    0.5 or higher, ``finding`` names the main cause.

    ``period_weather`` comes from :func:`~meterflow.plans.usage.response.aggregate_period_weather`.
    """
    valid_readings = meter_reading.filter("meterno IS NOT NULL")
    readings = valid_readings.select("reading_id", "meterno", "reading_date")
    monthly_usage = with_weather(
        _aggregate_meter_months(account_usage, readings, accounts), period_weather
    )
    meter_window = Window.partitionBy("meterno").orderBy("usage_month")
    preceding_window = meter_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = meter_window.rowsBetween(0, Window.unboundedFollowing)
    has_enough_months = f"least(earlier, later) >= {MIN_MONTHS_PER_SIDE}"
    shift_score = (
        f"IF({has_enough_months}, abs(mean_step) * sqrt(earlier * later), NULL)"
    )
    median_deviation = percentile("departure", 0.5)
    evidence_structs = ", ".join(
        f"struct(double({strength_expr}) AS strength, '{finding}' AS name)"
        for finding, strength_expr in EVIDENCE_EXPRS.items()
    )
    meter_stats = (
        _compute_deviations(monthly_usage)
        .withColumns(
            {
                "earlier": count("departure").over(preceding_window),
                "later": count("departure").over(remaining_window),
                "step": median_deviation.over(remaining_window)
                - median_deviation.over(preceding_window),
                "mean_step": avg("departure").over(remaining_window)
                - avg("departure").over(preceding_window),
                "is_silent": F.max("kwh").over(remaining_window) <= 0,
            }
        )
        .groupBy("meterno")
        .agg(
            expr("count(*) AS months"),
            expr("count_if(kwh <= 0) AS idle_months"),
            expr("count_if(is_silent) AS silent_months"),
            expr(f"max_by(step, {shift_score}) AS level_shift"),
            expr(f"max_by(usage_month, {shift_score}) AS shift_month"),
            expr("max(abs(departure)) AS worst_departure"),
        )
        .selectExpr(
            "*",
            f"IF(months >= {MIN_MONTHS}, array_max(array({evidence_structs})), NULL) AS main",
        )
    )
    return (
        readings.select("meterno")
        .distinct()
        .join(meter_stats, "meterno", "left")
        .selectExpr(
            "meterno",
            "coalesce(main.strength / (1 + main.strength), 0) AS anomaly_score",
            f"""CASE WHEN main IS NULL THEN 'short_history'
                    WHEN main.strength >= 1 THEN main.name
                    WHEN exp(worst_departure) >= {OUTLIER_RATIO} THEN 'outlier_month'
                    ELSE 'normal' END AS finding""",
            "int(coalesce(months, 0)) AS months",
            "int(coalesce(idle_months, 0)) AS idle_months",
            "int(coalesce(silent_months, 0)) AS silent_months",
            "exp(level_shift) AS level_ratio",
            "shift_month",
            "exp(worst_departure) AS worst_month_ratio",
        )
    )


def compute_hit_rates(scores: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return the ``meters``, ``tested`` and ``faulty`` counts and the hit rate for each finding.

    Meter numbers and inspection results are matched ignoring case and surrounding whitespace. A
    meter is faulty if any inspection reports a fault. Inspections without a result are ignored.
    """
    inspection_result = lower(strip("finding"))
    tested_meters = (
        inspections.filter(inspection_result.isin(*FAULTS, SOUND))
        .groupBy(upper(strip("meterno")).alias("meter"))
        .agg(F.max(inspection_result.isin(FAULTS)).alias("is_faulty"))
    )
    return (
        scores.join(tested_meters, upper(strip("meterno")) == col("meter"), "left")
        .groupBy("finding")
        .agg(
            expr("count(*) AS meters"),
            expr("count(is_faulty) AS tested"),
            expr("count_if(is_faulty) AS faulty"),
            expr("avg(int(is_faulty)) AS hit_rate"),
        )
    )
