"""Tests that fuzzy matching does not broadcast its tables, which grow with string length, through the driver."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from coverledger.operators import near_matches
from coverledger.plans.audits.sellers import suggest_seller_matches
from coverledger.plans.customers.resolution import find_similar_insured_names
from coverledger.sources.storage import materialize
from tests.builders import make_dataframe


def broadcasts(result: DataFrame) -> int:
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("BroadcastExchange")
    )


def round_trip_through_file(df: DataFrame, path) -> DataFrame:
    """Write to Parquet and read it back, so Spark estimates it is small enough to broadcast."""
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_phones_and_their_patterns_are_not_broadcast(spark, tmp_path):
    # The phone numbers are synthetic.
    sales_rows = [("0901", 1), ("0903", 2), ("9 03", None), ("90 2", 4), ("777", 8)]
    sales_df = round_trip_through_file(
        make_dataframe(spark, {"seller_ref": "string", "amount": "bigint"}, sales_rows),
        tmp_path / "sales",
    )
    roster_df = round_trip_through_file(
        make_dataframe(spark, {"phone": "string"}, zip(["901", "0901", "902", None])),
        tmp_path / "roster",
    )
    suggestions_df = suggest_seller_matches(sales_df, roster_df)
    assert sorted(suggestions_df.collect()) == [
        ("902", "902", 0, 2, 1, 4),
        ("903", "901", 1, 2, 2, 2),
    ]
    assert broadcasts(suggestions_df) == 0


def test_names_and_their_patterns_are_not_broadcast(spark, monkeypatch):
    intermediate_dfs = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        intermediate_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(near_matches, "materialize", materialize_spy)
    # The names and birth dates are synthetic.
    dob = date(1990, 1, 2)
    insured = [
        (dob, "Lê An"),
        (dob, "le an"),
        (dob, "Lê Anh"),
        (date(1991, 1, 2), "Lê Ang"),
        (None, "Lê A"),
    ]
    pairs_df = find_similar_insured_names(
        make_dataframe(
            spark, {"insured_dob": "date", "insured_name": "string"}, insured
        )
    )
    assert pairs_df.collect() == [(dob, "lean", "leanh", 2, 1)]
    assert sum(map(broadcasts, [*intermediate_dfs, pairs_df])) == 0
