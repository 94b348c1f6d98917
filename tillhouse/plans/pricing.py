"""Convert payments to US dollars at the latest exchange rate as of the payment date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import business_date
from tillhouse.functions.money import RATE_TYPE, convert_amount
from tillhouse.operators.asof import asof_join
from tillhouse.operators.quality import Rule

USD = "USD"
PRICE_COLUMNS = ("exchange_rate_used", "exchange_rate_date", "amount_usd")

# When both amount and rate are present, a null USD amount means that their product overflowed.
USD_OVERFLOW_RULE = Rule(
    "overflow", "amount IS NULL OR exchange_rate_used IS NULL OR amount_usd IS NOT NULL"
)


def get_direct_quotes(quotes: DataFrame, currency: str = USD) -> DataFrame:
    """Return the direct quotes into ``currency``. Inverse and cross rates are not derived."""
    direct_quotes = quotes.where(F.col("currency_to") == currency)
    return direct_quotes.selectExpr("currency_from AS currency", "quoted_at", "rate")


def price_in_usd(
    payments: DataFrame, quotes: DataFrame, payment_date: Column
) -> DataFrame:
    """Add ``amount_usd`` and, for auditing, the rate used and its date.

    The rate is the latest one quoted by the end of ``payment_date``, or the highest on a tie.
    USD has rate 1, dated on the payment date. ``amount_usd`` is null if there is no rate or the
    result would overflow. No rows are dropped or duplicated. ``payments`` may be a streaming
    DataFrame.
    """
    is_usd = F.col("currency") == USD
    rate = F.when(is_usd, F.lit(1).cast(RATE_TYPE)).otherwise(F.col("rate"))
    return asof_join(
        payments, get_direct_quotes(quotes), "currency", payment_date, "quoted_at"
    ).select(
        *payments.columns,
        rate.alias("exchange_rate_used"),
        F.when(is_usd, payment_date)
        .otherwise(business_date("quoted_at"))
        .alias("exchange_rate_date"),
        convert_amount(F.col("amount"), rate).alias("amount_usd"),
    )
