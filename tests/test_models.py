"""Tests that compare approximations with exact results and evaluate models on held-out data."""

import math
import random
import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from meterflow.plans.outages import risk
from meterflow.plans.outages.queries import outage_risk_model
from meterflow.plans.outages.sql import OUTAGE_SUMMARY
from meterflow.plans.usage import anomalies, estimates, forecast, queries, segments
from meterflow.plans.usage.response import aggregate_period_weather
from meterflow.plans.usage.sql import MONTHLY_ENERGY
from meterflow.sources.tables import read_table
from tests.comparison import assert_matches_sql, connect_duckdb, collect_sorted_rows

ENERGY = (
    "account_usage WHERE billed = 'Y' AND type_name = 'kWh' AND usage_qty IS NOT NULL"
)
MONTHS = [datetime(2015 + month // 12, month % 12 + 1, 20) for month in range(24)]


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def heating_degrees(day):
    return max(20 * math.cos(day.timetuple().tm_yday / 365 * math.tau), 0.0)


def heated_home(read_at):
    return 500 + 2 * sum(
        heating_degrees(read_at - timedelta(days=days_ago)) for days_ago in range(30)
    )


def energy_row(reading_id, account, read_at, kwh):
    return (
        reading_id,
        account,
        "R",
        "ENERGY",
        "kWh",
        read_at,
        "Y",
        Decimal(f"{kwh:.3f}"),
    )


@pytest.fixture(scope="module")
def periods(table):
    days = [date(2014, 12, 1) + timedelta(days=n) for n in range(762)]
    schema = "station string, obs_date date, mean_temp double, heating_dd double, cooling_dd double"
    return aggregate_period_weather(
        table(
            schema,
            *(("S", d, 65 - heating_degrees(d), heating_degrees(d), 0.0) for d in days),
        )
    )


def test_approx_percentiles_are_group_values_within_rank_tolerance(
    spark, large, folders
):
    for folder in (large, folders["rough"]):
        groups = connect_duckdb(folder).sql(f"""
            SELECT rate_code, date_trunc('month', reading_date)::DATE, list(usage_qty) FROM {ENERGY}
            AND rate_code IS NOT NULL AND reading_date IS NOT NULL GROUP BY ALL""")
        values_by_group = {
            (rate, month): values for rate, month, values in groups.fetchall()
        }
        for row in queries.approx_usage_percentiles(spark, folder).collect():
            values = values_by_group.pop((row.rate_code, row.usage_month))
            assert row.row_count == len(values)
            for quantile, estimate in {
                0.5: row.p50,
                0.9: row.p90,
                0.99: row.p99,
            }.items():
                assert estimate in values
                assert (
                    sum(v < estimate for v in values)
                    <= (quantile + 0.005) * len(values) + 1
                )
                assert (
                    sum(v <= estimate for v in values)
                    >= (quantile - 0.005) * len(values) - 1
                )
        assert not values_by_group


def test_sketches_from_overlapping_runs_estimate_distinct_accounts(
    spark, large, warehouse
):
    usage_df = read_table(spark, large, "account_usage")
    estimates.store_account_sketches(
        usage_df.filter("reading_date < '2016-03-01'"), warehouse
    )
    estimates.store_account_sketches(
        usage_df.filter("reading_date >= '2016-01-01'"), warehouse
    )
    estimates_df = estimates.estimate_billed_accounts(
        warehouse.table(estimates.ACCOUNT_SKETCHES).read()
    )
    exact_counts = connect_duckdb(large).sql(
        """
        SELECT label, count(*), count(DISTINCT accountno) FROM account_usage,
            unnest([strftime(reading_date, '%Y-%m'), strftime(reading_date, '%Y'), 'all']) t(label)
        WHERE billed = 'Y' AND accountno IS NOT NULL AND reading_date IS NOT NULL GROUP BY ALL"""
    )
    expected = [
        (*row[:2], pytest.approx(row[2], rel=0.02))
        for row in sorted(exact_counts.fetchall())
    ]
    assert collect_sorted_rows(estimates_df) == expected
    assert collect_sorted_rows(queries.approx_billed_accounts(spark, large)) == expected


def test_stratified_sample_is_unbiased_deterministic_and_ten_percent_per_rate(
    spark, large
):
    sample_df = queries.load_research_sample(spark, large)
    accounts = connect_duckdb(large).sql(f"""
        SELECT accountno, min(rate_code), sum(usage_qty) FROM {ENERGY}
        AND accountno IS NOT NULL AND rate_code IS NOT NULL GROUP BY ALL""")
    population = accounts.fetchall()
    sample_rows = collect_sorted_rows(sample_df)
    assert {row[:3] for row in sample_rows} <= set(population)
    for rate in {row[1] for row in population}:
        stratum, stratum_sample = (
            [row for row in rows if row[1] == rate]
            for rows in (population, sample_rows)
        )
        assert (
            len(set(stratum_sample))
            == len(stratum_sample)
            == math.ceil(len(stratum) / 10)
        )
        assert {row[3:] for row in stratum_sample} == {
            (len(stratum), len(stratum) / len(stratum_sample))
        }
        for column in (0, 2) if len(stratum_sample) >= 100 else ():
            median = statistics.median(row[column] for row in stratum)
            assert (
                0.35
                < statistics.mean(row[column] <= median for row in stratum_sample)
                < 0.65
            )
    repartitioned_df = read_table(spark, large, "account_usage").repartition(7)
    assert (
        collect_sorted_rows(estimates.draw_stratified_sample(repartitioned_df))
        == sample_rows
    )


def test_forecast_outperforms_mean_baseline_on_held_out_months(spark, large):
    actual, history = {}, {}
    for account, month, kwh in connect_duckdb(large).sql(MONTHLY_ENERGY).fetchall():
        actual[account, month] = float(kwh)
        if month < date(2016, 7, 1):
            history.setdefault(account, []).append(float(kwh))
    predictions = queries.usage_forecast(spark, large).collect()
    assert sorted(row[:3] for row in predictions) == sorted(
        (account, date(2016, month, 1), len(monthly_kwh))
        for account, monthly_kwh in history.items()
        for month in range(7, 13)
        if len(monthly_kwh) >= 12
    )
    assert all(0 <= row.predicted_kwh < math.inf for row in predictions)
    eval_pairs = [
        (row, actual[row[:2]]) for row in predictions if actual.get(row[:2], 0) > 0
    ]
    model_error = np.median(
        [abs(row.predicted_kwh / kwh - 1) for row, kwh in eval_pairs]
    )
    baseline_error = np.median(
        [abs(np.mean(history[row.accountno]) / kwh - 1) for row, kwh in eval_pairs]
    )
    assert model_error < 0.4 * baseline_error


def test_forecast_ignores_usage_after_cutoff_and_handles_missing_weather(
    table, periods, warehouse
):
    def simulate_kwh(read_at):
        return heated_home(read_at) if read_at < datetime(2016, 7, 1) else 99_999

    rows = [
        energy_row(0, account, ts, simulate_kwh(ts))
        for account in (1, 2)
        for ts in MONTHS
    ]
    usage_df = table(
        "account_usage", *rows, *(energy_row(0, 3, ts, -5) for ts in MONTHS)
    )
    accounts_df = table("account_master", {"accountno": 1, "station": "S"})
    forecast.train(usage_df, accounts_df, periods, warehouse, before=date(2016, 7, 1))
    december_df = forecast.predict(periods, warehouse, date(2016, 12, 1), 1)
    expected = pytest.approx(heated_home(MONTHS[-1]), rel=0.01)
    assert collect_sorted_rows(december_df, "accountno", "predicted_kwh") == [
        (1, expected),
        (2, expected),
        (3, 0),
    ]
    no_weather_df = forecast.predict(periods, warehouse, date(2030, 1, 1), 1).filter(
        "accountno = 1"
    )
    median_kwh = statistics.median(map(heated_home, MONTHS[:18]))
    assert collect_sorted_rows(no_weather_df, "predicted_kwh") == [
        (pytest.approx(median_kwh),)
    ]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_seasonal_variance(
    spark, data_root, warehouse, size
):
    usage_df = read_table(spark, str(data_root / size), "account_usage")
    segmented_df = segments.segment_accounts(usage_df, warehouse)
    quarter_sums = [
        f"sum(usage_qty) FILTER (quarter(reading_date) = {q})" for q in (1, 2, 3, 4)
    ]
    shares = [
        f"{total} / sum(usage_qty) AS share_q{q}"
        for q, total in enumerate(quarter_sums, 1)
    ]
    expected_sql = f"""
        SELECT accountno, {", ".join(shares)} FROM {ENERGY}
        AND accountno IS NOT NULL AND reading_date IS NOT NULL
        GROUP BY accountno HAVING {" AND ".join(f"{total} > 0" for total in quarter_sums)}"""
    assert_matches_sql(segmented_df.drop("segment_no"), data_root / size, expected_sql)
    rows = np.array(
        collect_sorted_rows(segmented_df, "segment_no", *segments.SHARE_COLUMNS)
    )
    centroids = np.array(collect_sorted_rows(warehouse.table(segments.SEGMENTS).read()))
    labels = rows[:, 0].astype(int)
    points = rows[:, 1:]
    assert list(np.bincount(labels)) == list(centroids[:, 1]) and len(centroids) == 5
    within_cluster_sse = ((points - centroids[labels, 2:]) ** 2).sum()
    assert within_cluster_sse < 0.35 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("accounts", [0, 1, 3])
def test_identical_profiles_share_a_segment(table, warehouse, accounts):
    rows = [
        energy_row(0, account, ts, account + 1)
        for account in range(accounts)
        for ts in MONTHS
    ]
    segmented_df = segments.segment_accounts(table("account_usage", *rows), warehouse)
    assert collect_sorted_rows(segmented_df, "segment_no") == [(0,)] * accounts


def test_risk_model_ranks_major_outage_days_higher(spark, large):
    scores_df = outage_risk_model(spark, large)
    expected_sql = f"""
        SELECT county_id, polled_at::DATE AS risk_date,
               bool_or(meters_out * 50 >= meters_served) AS is_major
        FROM ({OUTAGE_SUMMARY})
        WHERE county_id <> 'TOTAL' AND meters_served > 0 AND polled_at >= '2016-12-01'
        GROUP BY ALL"""
    assert_matches_sql(scores_df.drop("risk"), large, expected_sql)
    major_scores, other_scores = (
        np.array(collect_sorted_rows(scores_df.filter(c), "risk"))
        for c in ("is_major", "NOT is_major")
    )
    assert (np.sign(major_scores - other_scores.T).mean() + 1) / 2 > 0.75


@pytest.mark.parametrize("calm_days", [0, 20])
def test_risk_model_handles_training_data_without_major_outages(
    table, tmp_path, calm_days
):
    schema = "county_id string, risk_date date, is_major boolean, inputs array<double>"
    rows = [
        ("1", date(2016, 11, n), False, [float(n)] * len(risk.FEATURES))
        for n in range(1, 21)
    ]
    risk.train(table(schema, *rows[:calm_days]), str(tmp_path / "model"))
    scores = collect_sorted_rows(
        risk.score(table(schema, *rows), str(tmp_path / "model")), "risk"
    )
    assert len(scores) == 20 and all(0 <= score <= 0.5 for (score,) in scores)


def test_detects_injected_faults_without_false_positives(table, periods):
    # Each synthetic fault maps a month index to a usage multiplier.
    faults = {
        "stopped": lambda month: month < 19,
        "intermittent": lambda month: month not in (5, 6, 7, 15),
        "sustained_drop": lambda month: 0.4 if month >= 14 else 1,
        "sustained_rise": lambda month: 3.5 if month >= 14 else 1,
        "outlier_month": lambda month: 12 if month == 9 else 1,
    }
    meters = {**faults, **{f"healthy {n}": lambda month: 1 for n in range(30)}}
    rng = random.Random(1)
    readings = [(0, None, "new")]
    usage_rows = []
    for meter, multiplier in meters.items():
        for month, ts in enumerate(MONTHS):
            kwh = heated_home(ts) * multiplier(month) * rng.uniform(0.9, 1.1)
            usage_rows.append(energy_row(len(readings), 1, ts, kwh))
            readings.append((len(readings), None, meter))
    scores_df = anomalies.score_meters(
        table("account_usage", *usage_rows),
        table("meter_reading", *readings, (-1, None, None)),
        table("account_master", {"accountno": 1, "station": "S"}),
        periods,
    )
    scores_by_meter = {row.meterno: row for row in scores_df.collect()}
    expected = {meter: meter if meter in faults else "normal" for meter in meters}
    assert {m: row.finding for m, row in scores_by_meter.items()} == {
        **expected,
        "new": "short_history",
    }
    persistent_faults = faults.keys() - {"outlier_month"}
    assert all(
        (row.anomaly_score >= 0.5) == (meter in persistent_faults)
        for meter, row in scores_by_meter.items()
    )
    assert scores_by_meter["sustained_drop"].shift_month == date(2016, 3, 1)


def test_reading_after_skipped_months_is_not_an_outlier(table, periods):
    read_times = [ts for month, ts in enumerate(MONTHS) if not 8 <= month < 17]
    period_days = [
        30,
        *((later - earlier).days for earlier, later in zip(read_times, read_times[1:])),
    ]
    usage_rows = [
        energy_row(n, 1, ts, 10 * period_days[n]) for n, ts in enumerate(read_times)
    ]
    scores_df = anomalies.score_meters(
        table("account_usage", *usage_rows),
        table(
            "meter_reading", *((n, None, "M", ts) for n, ts in enumerate(read_times))
        ),
        table("account_master"),
        periods,
    )
    assert scores_df.first().worst_month_ratio == pytest.approx(1, abs=0.01)


def test_inspections_confirm_flagged_meters(spark, data_root):
    hit_rates = queries.meter_finding_hit_rates(
        spark, str(data_root / "sf0.1")
    ).collect()
    flagged = [
        row
        for row in hit_rates
        if row.finding in ("stopped", "intermittent", "sustained_drop")
    ]
    assert (
        sum(row.faulty for row in flagged)
        > 0.7 * sum(row.tested for row in flagged)
        > 30
    )
    assert next(row.hit_rate for row in hit_rates if row.finding == "normal") < 0.06


def test_every_meter_gets_a_score(spark, folders):
    scores_df = queries.meter_anomaly_scores(spark, folders["rough"])
    scored_meters_df = scores_df.filter(col("anomaly_score").between(0, 1)).select(
        "meterno"
    )
    expected_sql = (
        "SELECT DISTINCT meterno FROM meter_reading WHERE meterno IS NOT NULL"
    )
    assert_matches_sql(scored_meters_df, folders["rough"], expected_sql)
