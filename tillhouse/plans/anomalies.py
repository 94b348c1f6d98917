"""Payment anomaly detection using a median absolute deviation (MAD) rule and a fitted model."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.operators.numbering import rank_rows
from tillhouse.operators.quantiles import exact_quantile
from tillhouse.sources.staging import Staging

# Each payment is compared with other payments to the same company from the same feed.
PEER_GROUP_COLUMNS = ["company_id", "transaction_source"]
MIN_PEER_GROUP_SIZE = 10
MAX_DEVIATIONS = 10
REVIEW_FRACTION = Fraction(2, 100)

# Each median may average two values, which requires one more decimal place.
MEDIAN = "decimal(19,5)"
DEVIATION = "decimal(21,6)"

# Lower bound on the model's log-scale spread, which keeps scores finite.
_MIN_SPREAD = 0.05
# Payments above this multiple of their peer median outrank all others, regardless of the feed's
# spread, so neither a spike in refunds nor small changes in a low-variance feed can displace them.
_OUTLIER_RATIO = 10
# All other payments score below log(_OUTLIER_RATIO), reaching half of that limit at this z-score.
_HALFWAY_SPREADS = 4


def compute_mad_baselines(payments: DataFrame, staging: Staging) -> DataFrame:
    """Compute the exact median USD amount and the MAD for each peer group.

    Groups that are too small or have a MAD of zero are excluded. ``payments`` is read four times,
    so it should be stored or staged.
    """
    medians = staging.freeze(
        _compute_medians(payments, PEER_GROUP_COLUMNS, "amount_usd", staging)
        .where(F.col("value_count") >= MIN_PEER_GROUP_SIZE)
        .select(*PEER_GROUP_COLUMNS, F.col("quantile").cast(MEDIAN).alias("median_usd"))
    )
    abs_deviation = F.abs(F.col("amount_usd") - F.col("median_usd"))
    deviations = payments.join(medians, PEER_GROUP_COLUMNS).withColumn(
        "distance", abs_deviation
    )
    return (
        _compute_medians(
            deviations, [*PEER_GROUP_COLUMNS, "median_usd"], "distance", staging
        )
        .select(
            *PEER_GROUP_COLUMNS,
            "median_usd",
            F.col("quantile").cast(DEVIATION).alias("mad_usd"),
        )
        .where("mad_usd > 0")
    )


def find_baseline_outliers(
    payments: DataFrame, baselines: DataFrame, max_deviations: int = MAX_DEVIATIONS
) -> DataFrame:
    """Return payments over ``max_deviations`` MADs from their median, with a signed ``score``.

    ``payments`` may be a streaming DataFrame.
    """
    deviation = F.col("amount_usd") - F.col("median_usd")
    return (
        payments.join(baselines, PEER_GROUP_COLUMNS)
        .where(F.abs(deviation) > F.col("mad_usd") * max_deviations)
        .withColumn("score", safe_divide(deviation, F.col("mad_usd")))
    )


def fit_amount_model(training_data: DataFrame, staging: Staging) -> DataFrame:
    """Fit an unsupervised model of typical payment amounts.

    Amounts are assumed to be log-normal. A peer group with enough history uses its own log median
    as ``centre``. ``spread`` is pooled across a feed's groups, since few have enough data to
    estimate it alone. A row with a null company is the feed-level fallback for new companies.

    Medians and mean absolute deviations are used for robustness, because the training data
    contains the outliers that the model is meant to detect.
    """
    feed_col = "transaction_source"

    def compute_centres(group_cols: list[str], min_rows: int) -> DataFrame:
        has_history = F.col("value_count") >= min_rows
        medians = _compute_medians(
            training_data, group_cols, "amount_usd", staging
        ).where(has_history)
        median = F.col("quantile").cast("double").alias("median_usd")
        return medians.select(
            *group_cols, median, _log_amount(F.col("quantile")).alias("centre")
        )

    all_centres = staging.freeze(
        compute_centres(PEER_GROUP_COLUMNS, MIN_PEER_GROUP_SIZE).unionByName(
            compute_centres([feed_col], 1), allowMissingColumns=True
        )
    )

    def add_spread(centres: DataFrame, join_keys: list[str]) -> DataFrame:
        # Average as decimals so that the result doesn't depend on row order.
        abs_deviation = F.abs(_log_amount(F.col("amount_usd")) - F.col("centre")).cast(
            "decimal(18,9)"
        )
        sigma = F.avg(abs_deviation).cast("double") * math.sqrt(math.pi / 2)
        spread = F.greatest(sigma, F.lit(_MIN_SPREAD)).alias("spread")
        return centres.join(
            training_data.join(centres, join_keys).groupBy(feed_col).agg(spread),
            feed_col,
        )

    return add_spread(
        all_centres.where("company_id IS NOT NULL"), PEER_GROUP_COLUMNS
    ).unionByName(add_spread(all_centres.where("company_id IS NULL"), [feed_col]))


def score_amounts(payments: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, which is comparable across companies and feeds.

    A payment over ``_OUTLIER_RATIO`` times its peer median scores the log of its ratio to that
    median. All others score lower, based on their absolute log-scale z-score under ``model``.
    """
    params = F.struct("centre", "spread")
    peer_params = model.where("company_id IS NOT NULL")
    peer_params = peer_params.select(
        *PEER_GROUP_COLUMNS, "median_usd", params.alias("of_peers")
    )
    feed_params = model.where("company_id IS NULL").select(
        "transaction_source", params.alias("of_feed")
    )
    default_params = F.struct(F.lit(0.0).alias("centre"), F.lit(1.0).alias("spread"))
    baseline = F.coalesce("of_peers", "of_feed", default_params)
    z_score = (
        F.abs(_log_amount(F.col("amount_usd")) - baseline["centre"])
        / baseline["spread"]
    )
    median_ratio = F.expr("if(median_usd > 0, amount_usd / median_usd, NULL)")
    score = F.when(median_ratio > _OUTLIER_RATIO, F.log(median_ratio)).otherwise(
        math.log(_OUTLIER_RATIO) * z_score / (z_score + _HALFWAY_SPREADS)
    )
    return (
        payments.join(peer_params, PEER_GROUP_COLUMNS, "left")
        .join(feed_params, "transaction_source", "left")
        .select(*payments.columns, score.alias("anomaly_score"))
    )


def flag_for_review(
    scored: DataFrame, staging: Staging, fraction: Fraction = REVIEW_FRACTION
) -> DataFrame:
    """Flag the top ``fraction`` of scores as ``is_anomaly``, rounding up. Lowest ID wins ties."""
    sort_order = [F.desc("anomaly_score"), F.asc("transaction_id")]
    ranked, row_count = rank_rows(scored, sort_order, "place", staging)
    return ranked.withColumn(
        "is_anomaly", F.col("place") <= math.ceil(row_count * fraction)
    ).drop("place")


def _compute_medians(
    df: DataFrame, group_cols: list[str], value_col: str, staging: Staging
) -> DataFrame:
    return exact_quantile(df, group_cols, value_col, Decimal("0.5"), staging)


def _log_amount(amount: Column) -> Column:
    """Return the signed log1p of the amount in cents, which is defined for zero and refunds."""
    cents = amount.cast("double") * 100
    return F.signum(cents) * F.log1p(F.abs(cents))
