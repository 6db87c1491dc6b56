"""Churn models for policy renewal and seller dormancy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.config import Settings, first_of_month
from coverledger.functions.dates import date_literal, in_period, months_after
from coverledger.functions.keys import match_key
from coverledger.plans.commissions.attribution import (
    SELLER_KEY,
    join_sellers,
    distinct_seller_keys,
    with_seller_key,
)
from coverledger.plans.models import UNBOUNDED_MAX_ITER
from coverledger.plans.renewals import matching
from coverledger.sources.storage import materialize, new_temp_dir

# Renewals are entered late, so labels are final only after SETTLING_MONTHS. Policies expiring in the
# TEST_MONTHS before that are held out as the test set.
SETTLING_MONTHS, TEST_MONTHS = 2, 6

# A seller is active if they had a sale in the last six months, and dormant if they have none in the next three.
RECENT_MONTHS, DORMANT_MONTHS = 6, 3


def renewal_propensity(sales: DataFrame, settings: Settings) -> DataFrame:
    """Predict the renewal probability of recent and upcoming expiries with a model trained on earlier ones.

    Features come only from the policy's own fields. ``is_test`` marks holdout rows with final labels, where
    ``probability`` can be compared with ``renewed`` to evaluate the model.
    """
    test_end = first_of_month(settings.run_date, -SETTLING_MONTHS)
    test_start = first_of_month(test_end, -TEST_MONTHS)
    horizon = first_of_month(settings.run_date, settings.renewals.horizon_months)
    features = {
        "line": F.col("line"),
        "insurer": match_key("provider"),
        "was_renewal": F.lower("sale_channel").contains(
            settings.renewals.channel_mark.lower()
        ),
        "age_band": F.expr(
            "line || coalesce(string((year(start_date) - year(insured_dob)) div 10), '')"
        ),
        "ends_in_year": F.expr("string(year(end_date) - year(start_date))"),
        "bought_for_self": F.expr("buyer_name = insured_name"),
        "is_anonymous": F.isnull(matching.CUSTOMER_KEY),
    }
    policies = matching.dated_policies(
        sales.filter(F.col("end_date") < date_literal(horizon)), settings
    )
    labeled_policies = matching.with_renewals(
        policies, matching.first_renewal_per_year(sales, settings)
    )
    samples = materialize(
        labeled_policies.withColumns(features).select(
            "entry_id", "end_date", "renewed", *features
        )
    )
    in_scoring_period = in_period("end_date", test_start, horizon)
    predictions = with_probability(
        samples.filter(in_scoring_period),
        samples.filter(~in_scoring_period),
        list(features),
        "renewed",
    )
    is_test = F.col("end_date") < date_literal(test_end)
    return predictions.select(
        "entry_id", is_test.alias("is_test"), "renewed", "probability"
    )


def seller_dormancy(
    sales: DataFrame,
    roster: DataFrame,
    settings: Settings,
    months_back: int = DORMANT_MONTHS,
) -> DataFrame:
    """Return each active seller's predicted probability of becoming dormant, alongside the actual outcome.

    The prediction is made as of ``months_back`` months before the report month, using only earlier sales. The
    model is trained on earlier snapshots taken at three-month intervals. With ``months_back=0`` it predicts
    forward from the report month, and ``dormant`` means no sale so far.
    """
    cutoff = settings.month_start(-months_back)
    observed_sales = with_seller_key(
        sales.filter(
            F.col("paid_date") < date_literal(first_of_month(cutoff, DORMANT_MONTHS))
        )
    )
    monthly_counts = observed_sales.groupBy(
        SELLER_KEY, months_after("paid_date", date_literal(cutoff)).alias("month")
    ).count()
    # A month's sales feed the snapshots whose label window covers it, and the features of the next year's snapshots.
    snapshot_range = (
        f"sequence(month + 1 - {DORMANT_MONTHS}, month + {2 * RECENT_MONTHS})"
    )
    snapshots = F.expr(
        f"filter({snapshot_range}, snapshot -> snapshot <= 0 AND snapshot % {DORMANT_MONTHS} = 0)"
    )
    is_recent = f"ago BETWEEN 1 AND {RECENT_MONTHS}"
    features = {
        "recent_volume": f"sum(count) FILTER (WHERE {is_recent})",
        "latest_volume": "sum(count) FILTER (WHERE ago BETWEEN 1 AND 2)",
        "earlier_volume": f"sum(count) FILTER (WHERE ago BETWEEN {RECENT_MONTHS + 1} AND {2 * RECENT_MONTHS})",
        "selling_months": f"count_if({is_recent})",
        "silent_months": "min(ago) FILTER (WHERE ago >= 1)",
    }
    samples = materialize(
        join_sellers(monthly_counts, distinct_seller_keys(roster))
        .withColumn("snapshot", F.explode(snapshots))
        .withColumn("ago", F.expr("snapshot - month"))
        .groupBy(SELLER_KEY, "snapshot")
        .agg(
            F.expr(f"sum(count) FILTER (WHERE {is_recent}) AS recent_sales"),
            F.expr(f"count_if(ago BETWEEN {1 - DORMANT_MONTHS} AND 0) = 0 AS dormant"),
            *(
                F.expr(f"log1p(coalesce({expr}, 0)) AS {name}")
                for name, expr in features.items()
            ),
        )
        .filter("recent_sales > 0")
    )
    predictions = with_probability(
        samples.filter("snapshot = 0"),
        samples.filter("snapshot < 0"),
        list(features),
        "dormant",
    )
    return predictions.selectExpr(
        f"{SELLER_KEY} AS phone", "recent_sales", "dormant", "probability"
    )


def with_probability(
    scoring_data: DataFrame,
    training_data: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Add the ``probability`` of the boolean ``label_col``, using a logistic regression fitted on ``training_data``.

    Numeric features are used as is, others are treated as categorical, and nulls are ignored. Identical samples are
    aggregated into one weighted row, so each solver iteration scans a small table. One all-null sample per class
    keeps the fit well defined when the training data is empty or has a single class.
    """
    weighted_samples = training_data.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).count()
    prior = training_data.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=2048
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=0.002,
        maxIter=UNBOUNDED_MAX_ITER,
        tol=1e-4,
        probabilityCol="chances",
    )
    model = estimator.fit(
        hasher.transform(weighted_samples.unionByName(prior, allowMissingColumns=True))
    )
    predictions = _strip_training_summary(model, training_data.sparkSession).transform(
        hasher.transform(scoring_data)
    )
    return predictions.select(
        *scoring_data.columns, vector_to_array(F.col("chances"))[1].alias("probability")
    )


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, so it can be serialized for tasks.

    The summary references the session, which Spark cannot serialize once an ``Observation`` has been used in it.
    """
    model_dir = new_temp_dir(spark, "model")
    model.write().session(spark).save(model_dir)
    return LogisticRegressionModel.read().session(spark).load(model_dir)
