"""Tests for the models: holdout performance, inputs with no usable training data, and look-ahead leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from coverledger.expected_sql import load_expected_sql
from coverledger.plans.intake.queries import clean_sales
from coverledger.plans.models import queries
from tests.builders import read_rows, write_tables
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "rough_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def observing_session(spark) -> SparkSession:
    """Return a session that has used an Observation, as loading sales does, and is no longer serializable."""
    session = spark.newSession()
    session.range(3).observe(
        observation := Observation(), F.count("*").alias("rows")
    ).collect()
    assert observation.get == {"rows": 3}
    return session


def compute_roc_auc(predictions: list[tuple[float, bool]]) -> float:
    pdf = pd.DataFrame(predictions, columns=["score", "outcome"])
    positives = pdf.outcome.sum()
    negatives = (~pdf.outcome).sum()
    return (pdf.score.rank()[pdf.outcome].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def write_tables_before_date(cutoff: date, data_dir: str, output_dir) -> str:
    ledger = [
        row
        for row in read_rows(data_dir, "policy_ledger")
        if row["paid_date"] and row["paid_date"] < cutoff
    ]
    roster = [{**row, "status": None} for row in read_rows(data_dir, "roster")]
    return write_tables(output_dir, policy_ledger=ledger, roster=roster)


def test_renewal_propensity(spark, data_dir, sample_dir):
    rows = queries.renewal_propensity(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        run_sql(data_dir, load_expected_sql("scored_policies"))[1],
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    if data_dir == sample_dir:
        assert (
            compute_roc_auc(
                [(row.probability, row.renewed) for row in rows if row.is_test]
            )
            > 0.62
        )


def test_renewal_propensity_after_observation(observing_session, sample_dir):
    rows = queries.renewal_propensity(observing_session, sample_dir).collect()
    assert (
        compute_roc_auc([(row.probability, row.renewed) for row in rows if row.is_test])
        > 0.62
    )


def test_seller_dormancy(spark, data_dir, sample_dir, tmp_path):
    rows = queries.seller_dormancy(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        run_sql(data_dir, load_expected_sql("active_sellers"))[1],
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    if data_dir == sample_dir:
        assert compute_roc_auc([(row.probability, row.dormant) for row in rows]) > 0.72
        backtest_rows = queries.seller_dormancy(
            spark, write_tables_before_date(date(2025, 12, 1), data_dir, tmp_path)
        ).collect()
        probabilities = {row.phone: row.probability for row in rows}
        assert {row.phone: row.probability for row in backtest_rows} == pytest.approx(
            probabilities
        )


def test_seller_dormancy_after_observation(observing_session, sample_dir):
    rows = queries.seller_dormancy(observing_session, sample_dir).collect()
    assert compute_roc_auc([(row.probability, row.dormant) for row in rows]) > 0.72


def test_seller_dormancy_after_clean_sales(spark, rough_dir):
    session = spark.newSession()
    clean_sales(session, rough_dir)
    rows = queries.seller_dormancy(session, rough_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        run_sql(rough_dir, load_expected_sql("active_sellers"))[1],
    )
    assert rows and all(0 <= row.probability <= 1 for row in rows)


def test_sales_forecast(spark, data_dir, sample_dir, tmp_path):
    rows = sorted(queries.sales_forecast(spark, data_dir).collect())
    daily_sales = [(row.line, row.day, row.baseline, row.actual) for row in rows]
    assert_same_rows(
        daily_sales, run_sql(data_dir, load_expected_sql("forecast_days"))[1]
    )
    assert all(0 <= row.forecast < np.inf for row in rows)
    if data_dir == sample_dir:
        labeled_rows = [row for row in rows if row.actual is not None]
        forecast_error, baseline_error = (
            sum(abs(row[name] - row.actual) for row in labeled_rows)
            for name in ("forecast", "baseline")
        )
        assert forecast_error < 0.6 * baseline_error
        backtest_df = queries.sales_forecast(
            spark, write_tables_before_date(date(2026, 3, 1), data_dir, tmp_path)
        )
        assert [row.forecast for row in sorted(backtest_df.collect())] == [
            row.forecast for row in rows
        ]


def test_seller_segments(spark, data_dir, sample_dir):
    rows = queries.seller_segments(spark, data_dir).collect()
    sales_pdf = pd.DataFrame(
        run_sql(data_dir, load_expected_sql("sold_lines"))[1], columns=["phone", "line"]
    )
    assert {
        row.phone: row.sales for row in rows
    } == sales_pdf.phone.value_counts().to_dict()
    if not rows:
        return
    line_shares = pd.crosstab(sales_pdf.phone, sales_pdf.line, normalize="index").loc[
        [row.phone for row in rows]
    ]
    segments = np.array([row.segment for row in rows])
    distances = np.linalg.norm(
        line_shares - line_shares.groupby(segments).transform("mean"), axis=1
    )
    assert set(segments) <= set(range(6))
    assert len(line_shares.drop_duplicates()) == len(
        line_shares.assign(segment=segments).drop_duplicates()
    )
    assert [row.distance for row in rows] == pytest.approx(distances)
    if data_dir == sample_dir:
        assert (distances**2).sum() < 0.42 * (
            (line_shares - line_shares.mean()) ** 2
        ).to_numpy().sum()
