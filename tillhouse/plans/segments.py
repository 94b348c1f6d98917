"""Behavioural customer segmentation by payment frequency, average amount and card share."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, total

NUM_SEGMENTS = 5

_FEATURES = ("ln(payments)", "ln(average_usd)", "card_share")
_CUSTOMERS_PER_TASK, _MIN_TASKS = 250_000, 8
_MAX_ITERATIONS = 40
# Floating-point sums vary slightly with summation order. Rounding keeps models reproducible.
_ROUNDING_DIGITS = 9


@dataclass(frozen=True)
class SegmentModel:
    """Feature standardisation parameters and the segment centroids in the standardised space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def scaled_features(self) -> list[Column]:
        """Return the standardised features. A feature with zero variance in training maps to 0."""
        return [
            (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(_FEATURES, self.means, self.deviations)
        ]


def build_customer_features(fact: DataFrame) -> DataFrame:
    """Compute the count, mean USD amount and card share of each customer's positive payments."""
    payment_count = F.count("*")
    return (
        fact.where("amount_usd > 0")
        .groupBy("customer_id")
        .agg(
            payment_count.alias("payments"),
            safe_divide(total("amount_usd"), payment_count).alias("average_usd"),
            (F.count_if(F.col("transaction_source") == "CARD") / payment_count).alias(
                "card_share"
            ),
        )
    )


def fit_segments(
    features_df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> SegmentModel:
    """Cluster all customers with k-means. ``features_df`` is read repeatedly, so stage it first.

    Customers with identical features are collapsed into one weighted point. Given enough distinct
    points, no segment is empty.
    """
    customer_count, means, stddevs = features_df.agg(
        F.count("*"),
        F.array(
            *(F.expr(f"nvl(round(avg({x}), {_ROUNDING_DIGITS}), 0)") for x in _FEATURES)
        ),
        F.array(
            *(
                F.expr(f"nvl(round(stddev_pop({x}), {_ROUNDING_DIGITS}), 0)")
                for x in _FEATURES
            )
        ),
    ).first()
    scaled = SegmentModel(means, stddevs, centres=[]).scaled_features()
    points = features_df.groupBy(F.array(*scaled).alias("point")).count()

    sample_points = [row.point for row in points.take(num_segments + 1)]
    if len(sample_points) <= num_segments:
        return SegmentModel(
            means, stddevs, sorted(sample_points) or [[0.0] * len(_FEATURES)]
        )

    # Initial centroids are sampled per partition, so partitioning and order must be deterministic.
    points = (
        points.repartition(
            max(math.ceil(customer_count / _CUSTOMERS_PER_TASK), _MIN_TASKS), "point"
        )
        .sortWithinPartitions("point")
        .select(array_to_vector(F.col("point")).alias("features"), "count")
    )
    kmeans_params = {
        "maxIter": _MAX_ITERATIONS,
        "tol": 10.0**-_ROUNDING_DIGITS,
        "weightCol": "count",
    }
    kmeans_model = KMeans(k=num_segments, seed=seed, **kmeans_params).fit(points)
    centroids = sorted(
        centroid.round(_ROUNDING_DIGITS).tolist()
        for centroid in kmeans_model.clusterCenters()
    )
    return _reseed_empty_segments(
        features_df, SegmentModel(means, stddevs, centroids), num_segments
    )


def assign_segments(features_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest centroid. Also works for unseen customers."""
    return features_df.withColumn("cluster_id", _nearest_centroid(model)["number"])


def _nearest_centroid(model: SegmentModel) -> Column:
    features = model.scaled_features()
    candidates = [
        F.struct(
            sum(
                (x - coord) * (x - coord) for x, coord in zip(features, centroid)
            ).alias("distance"),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(model.centres)
    ]
    return F.array_min(F.array(*candidates))


def _reseed_empty_segments(
    features_df: DataFrame, model: SegmentModel, num_segments: int
) -> SegmentModel:
    """Reseed empty segments one at a time, using the point farthest from its nearest centroid."""
    while True:
        assignments = features_df.select(
            _nearest_centroid(model).alias("own"), F.array(*model.scaled_features())
        )
        farthest = F.max(F.struct("own.distance", "point"))
        farthest_by_cluster = dict(
            assignments.toDF("own", "point")
            .groupBy("own.number")
            .agg(farthest)
            .collect()
        )
        if len(farthest_by_cluster) == num_segments:
            return model
        centroids = [
            *(model.centres[i] for i in farthest_by_cluster),
            max(farthest_by_cluster.values()).point,
        ]
        model = replace(model, centres=sorted(centroids))
