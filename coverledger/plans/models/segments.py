"""Seller segmentation by product line mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.functions.sql_text import literal
from coverledger.plans.commissions.attribution import (
    SELLER_KEY,
    join_sellers,
    distinct_seller_keys,
    with_seller_key,
)
from coverledger.plans.models import UNBOUNDED_MAX_ITER
from coverledger.sources.layouts import SALES_LAYOUTS
from coverledger.sources.storage import materialize

SEGMENTS = 6

# Each known product line has its own feature dimension. Unknown lines are hashed into the remaining dimensions.
_DIMENSIONS = 32
_KNOWN_LINES = ", ".join(literal(layout.line) for layout in SALES_LAYOUTS)
_FEATURE_INDEX_EXPR = f"""coalesce(nullif(array_position(array({_KNOWN_LINES}), line), 0),
                          {_DIMENSIONS} - pmod(xxhash64(line), {_DIMENSIONS - len(SALES_LAYOUTS)}))"""
_SQUARED_DIFFS_EXPR = (
    "map_zip_with(mix, centre, (line, own, mean) -> pow(coalesce(own, 0) - mean, 2))"
)


def seller_segments(
    sales: DataFrame, roster: DataFrame, num_segments: int = SEGMENTS
) -> DataFrame:
    """Return each seller's k-means segment and the distance from their product mix to the segment centroid.

    Sellers with identical mixes are fitted as a single weighted point.
    """
    line_counts = (
        with_seller_key(sales.filter("line IS NOT NULL"))
        .groupBy(SELLER_KEY, "line")
        .count()
    )
    seller_sales = line_counts.groupBy(SELLER_KEY).agg(
        F.sum("count").alias("sales"),
        F.expr(
            f"collect_list(struct(line, count, {_FEATURE_INDEX_EXPR} AS place)) AS lines"
        ),
    )
    feature_count_expr = "aggregate(lines, 0L, (sum, entry) -> sum + if(entry.place = place, entry.count, 0))"
    points = materialize(
        join_sellers(seller_sales, distinct_seller_keys(roster)).selectExpr(
            SELLER_KEY,
            "sales",
            "map_from_arrays(lines.line, transform(lines.count, count -> count / sales)) AS mix",
            f"transform(sequence(1, {_DIMENSIONS}), place -> {feature_count_expr} / sales) AS shares",
        )
    )
    clustered = _with_segment(points, num_segments)

    segment_sizes = clustered.groupBy("segment").agg(F.count("*").alias("sellers"))
    centroids = (
        clustered.select("segment", F.explode("mix").alias("line", "share"))
        .groupBy("segment", "line")
        .agg(F.sum("share").alias("share"))
        .join(segment_sizes, "segment")
        .groupBy("segment")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(line, share / sellers))) AS centre"
            )
        )
    )
    # Small enough to broadcast: there is one centroid per segment.
    return clustered.join(F.broadcast(centroids), "segment").selectExpr(
        f"{SELLER_KEY} AS phone",
        "sales",
        "segment",
        f"sqrt(aggregate(map_values({_SQUARED_DIFFS_EXPR}), 0D, (sum, gap) -> sum + gap)) AS distance",
    )


def _with_segment(points: DataFrame, num_segments: int) -> DataFrame:
    if points.isEmpty():
        return points.withColumn("segment", F.lit(0))
    features = array_to_vector(F.col("shares"))
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=UNBOUNDED_MAX_ITER,
        tol=0.01,
        seed=1,
    )
    model = kmeans.fit(
        points.groupBy("shares").count().withColumn("features", features)
    )
    return model.transform(points.withColumn("features", features))
