"""Test sketch-based approximations against exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from coverledger.expected_sql import load_expected_sql
from coverledger.plans.trends import queries
from coverledger.plans.trends.estimates import QUANTILES
from tests.builders import add_row_numbers, write_tables
from tests.comparison import assert_matches_sql, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a synthetic ledger with enough distinct customers in one group to make the sketches approximate."""
    rng = random.Random(1)
    sales = [
        {
            "paid_date": date(2026, rng.randint(1, 2), 1),
            "insured_name": f"n{rng.randrange(50_000)}",
            "seller_ref": str(int(rng.paretovariate(0.3))),
            "amount": int(rng.lognormvariate(14, 2)),
        }
        for _ in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        policy_ledger=add_row_numbers("entry_id", sales),
    )


@pytest.fixture(params=["sample_dir", "rough_dir", "crowded_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in run_sql(data_dir, load_expected_sql("exact_reach"))[1]
    }
    rows = queries.approx_reach(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        sales, customers, sellers = exact_counts[row.period, row.provider]
        assert row.sales == sales
        assert (row.customers, row.sellers) == pytest.approx(
            (customers, sellers), rel=0.05, abs=2
        )
        assert (row.customers == 0, row.sellers == 0) == (customers == 0, sellers == 0)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    amounts_by_group = {
        row[:3]: row[3]
        for row in run_sql(data_dir, load_expected_sql("sorted_premiums"))[1]
    }
    rows = queries.approx_premium_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row[:3]]
        assert (row.sales, row.lowest, row.highest) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        tolerance = 0.005 * len(amounts) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_frequent_values_match_exact_results(spark, data_dir):
    assert_matches_sql(
        queries.approx_frequent_values(spark, data_dir),
        data_dir,
        load_expected_sql("exact_frequent_values"),
    )
