"""Train models on payments and apply the saved models. Each model is stored as a small table."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame

from tillhouse.plans.anomalies import (
    DEVIATION,
    MEDIAN,
    PEER_GROUP_COLUMNS,
    compute_mad_baselines,
    fit_amount_model,
    score_amounts,
)
from tillhouse.plans.segments import SegmentModel, assign_segments, fit_segments
from tillhouse.session import create_small_dataframe
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Field, Lake, TableSpec

BASELINES = TableSpec(
    "models",
    "payment_baselines",
    (
        *map(Field, PEER_GROUP_COLUMNS),
        Field("median_usd", MEDIAN),
        Field("mad_usd", DEVIATION),
    ),
)

SIZE_MODEL = TableSpec(
    "models",
    "payment_sizes",
    (
        *map(Field, PEER_GROUP_COLUMNS),
        *(Field(name, "double") for name in ("median_usd", "centre", "spread")),
    ),
)

SEGMENT_MODEL = TableSpec(
    "models",
    "customer_segments",
    (
        Field("means", "array<double>"),
        Field("deviations", "array<double>"),
        Field("centres", "array<array<double>>"),
    ),
    single_file=True,
)


def write_baselines(lake: Lake, fact_df: DataFrame) -> None:
    """Store the median payment amount and median absolute deviation (MAD) per company and source."""
    with Staging(lake.spark) as staging:
        priced_df = staging.freeze(
            fact_df.select(*PEER_GROUP_COLUMNS, "amount_usd").dropna()
        )
        lake.table(BASELINES).recover().overwrite(
            compute_mad_baselines(priced_df, staging)
        )


def train_size_model(lake: Lake, training_df: DataFrame) -> None:
    """Fit a model of typical payment amounts on stored or staged payments and save it."""
    with Staging(lake.spark) as staging:
        lake.table(SIZE_MODEL).recover().overwrite(
            fit_amount_model(training_df, staging)
        )


def score_payments(lake: Lake, payments_df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` using the saved payment size model."""
    return score_amounts(payments_df, lake.table(SIZE_MODEL).read())


def train_segment_model(lake: Lake, features_df: DataFrame) -> None:
    """Cluster customers on staged behavioural features and save the scaling parameters and centroids."""
    model_df = create_small_dataframe(
        lake.spark, [astuple(fit_segments(features_df))], SEGMENT_MODEL.schema
    )
    lake.table(SEGMENT_MODEL).recover().overwrite(model_df)


def segment_customers(lake: Lake, features_df: DataFrame) -> DataFrame:
    """Add ``cluster_id`` using the saved segment model."""
    model_row = lake.table(SEGMENT_MODEL).read().first()
    if model_row is None:
        raise ValueError(f"{lake.root} has no segment model yet: train one first")
    return assign_segments(features_df, SegmentModel(*model_row))
