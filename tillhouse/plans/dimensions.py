"""Build the four dimensions of the star schema and join them to the fact table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.model import DIM_CURRENCY
from tillhouse.operators.hierarchy import build_ancestor_chains
from tillhouse.operators.merge import union_all
from tillhouse.operators.quality import (
    fits_field_widths,
    add_membership_flag,
    passes_all_rules,
)
from tillhouse.operators.versions import get_latest_per_key
from tillhouse.sources.staging import Staging

UNKNOWN = "UNKNOWN"
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2025, 12, 31)
SATURDAY, SUNDAY = 6, 7


def code_list(lookup_codes: DataFrame, code_set: str) -> DataFrame:
    """Return ``code``, ``code_name`` and ``parent_code`` for one manually maintained code set.

    Codes are unique within a set.
    """
    return lookup_codes.where(F.col("code_set") == code_set).drop("code_set")


def get_latest_customers(profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each customer. Nulls are not filled from older versions."""
    valid_profiles = profiles.where("customer_id IS NOT NULL").drop("arrived_at")
    return get_latest_per_key(valid_profiles, ["customer_id"], "update_date")


def get_latest_companies(profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each company."""
    return get_latest_per_key(
        profiles.where("company_id IS NOT NULL"), ["company_id"], "update_date"
    )


def build_date_dimension(
    lookup_codes: DataFrame,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
    weekend_days: Collection[int] = (SATURDAY, SUNDAY),
) -> DataFrame:
    """Build the date dimension for an inclusive range, with ISO weeks and Monday as day 1."""
    offsets = lookup_codes.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    )
    full_date = F.date_add(
        F.lit(start_date.isoformat()).cast("date"), F.col("id").cast("int")
    )
    return add_calendar_columns(
        offsets.select(full_date.alias("full_date")), lookup_codes, weekend_days
    )


def expand_years_to_dates(years: DataFrame) -> DataFrame:
    """Explode each distinct ``year`` into one ``full_date`` row per day."""
    dates_sql = (
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS full_date"
    )
    return years.select("year").distinct().selectExpr(dates_sql)


def add_calendar_columns(
    dates: DataFrame,
    lookup_codes: DataFrame,
    weekend_days: Collection[int] = (SATURDAY, SUNDAY),
) -> DataFrame:
    """Derive calendar columns from ``full_date``, placing them before any other input columns."""
    passthrough_cols = dates.drop("full_date").columns
    dates = dates.withColumn("code", F.col("full_date").cast("string"))
    holidays = code_list(lookup_codes, "HOLIDAY").select("code")
    day_of_week = F.weekday("full_date") + 1
    return add_membership_flag(dates, "code", holidays, "is_holiday").select(
        date_key("full_date").alias("date_sk"),
        "full_date",
        F.year("full_date").cast("smallint").alias("year"),
        F.quarter("full_date").cast("smallint").alias("quarter"),
        F.month("full_date").cast("smallint").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").cast("smallint").alias("week_of_year"),
        F.dayofmonth("full_date").cast("smallint").alias("day_of_month"),
        day_of_week.cast("smallint").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        day_of_week.isin(*weekend_days).alias("is_weekend"),
        "is_holiday",
        *passthrough_cols,
    )


def build_customer_dimension(profiles: DataFrame) -> DataFrame:
    """Return each customer's latest segment, region and birth year, without name or contacts."""
    return get_latest_customers(profiles).select(
        "customer_id",
        F.coalesce("segment", F.lit(UNKNOWN)).alias("segment"),
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"),
        F.year("birth_date").alias("birth_year"),
        "update_date",
    )


def build_category_chains(lookup_codes: DataFrame, staging: Staging) -> DataFrame:
    """Return each listed ``category`` with its ancestor chain, starting at the category itself."""
    categories = code_list(lookup_codes, "CATEGORY").withColumnRenamed(
        "code", "category"
    )
    return build_ancestor_chains(categories, "category", "parent_code", staging)


def build_company_dimension(
    profiles: DataFrame, lookup_codes: DataFrame, staging: Staging
) -> DataFrame:
    """Build the company dimension, with hierarchy attributes where the category reaches a root."""
    hierarchy = (
        build_category_chains(lookup_codes, staging)
        .where("reaches_top")
        .select(
            "category",
            F.element_at("chain", -1).alias("top_category"),
            F.array_join(F.reverse("chain"), " > ").alias("category_path"),
            F.size("chain").alias("category_depth"),
        )
    )
    companies = get_latest_companies(profiles).join(hierarchy, "category", "left")
    return companies.select("company_id", "company_name", "region", *hierarchy.columns)


def get_listed_currencies(lookup_codes: DataFrame) -> DataFrame:
    """Return the name and region of each currency in the manually maintained lookup table."""
    return code_list(lookup_codes, "CURRENCY").selectExpr(
        "code AS currency",
        "code_name AS currency_name",
        "parent_code AS currency_region",
    )


def build_currency_dimension(
    payments: DataFrame, quotes: DataFrame, lookup_codes: DataFrame
) -> DataFrame:
    """Build the currency dimension from the codes in payments, quotes and the lookup table.

    Codes are not normalised, and those too long for the fact table are excluded.
    """
    listed = get_listed_currencies(lookup_codes).withColumn("is_listed", F.lit(True))
    quoted = quotes.select(
        F.explode(F.array("currency_from", "currency_to")).alias("currency")
    )
    all_codes = union_all(
        [
            payments.selectExpr("currency", "true AS is_used"),
            quoted.selectExpr("currency", "false AS is_used"),
            listed.selectExpr("currency", "false AS is_used"),
        ]
    )
    return (
        all_codes.dropna()
        .where(passes_all_rules([fits_field_widths("fits", DIM_CURRENCY.fields)]))
        .groupBy("currency")
        .agg(F.bool_or("is_used").alias("is_used"))
        .join(listed, "currency", "left")
        .fillna({"is_listed": False})
        .select(DIM_CURRENCY.columns)
    )


def star_join(
    fact: DataFrame,
    dates: DataFrame,
    customers: DataFrame,
    companies: DataFrame,
    currencies: DataFrame,
) -> DataFrame:
    """Left join the fact table to its four dimensions, leaving unmatched attributes null.

    No join hints are used: Spark broadcasts the dimensions whose stored size is small. Customers,
    the only dimension that can be large, is joined first so that the shuffle moves narrower rows.
    """
    customers = customers.drop("update_date").withColumnRenamed(
        "region", "customer_region"
    )
    dates = dates.withColumnRenamed("date_sk", "transaction_date_sk")
    return (
        fact.join(customers, "customer_id", "left")
        .join(
            companies.withColumnRenamed("region", "company_region"),
            "company_id",
            "left",
        )
        .join(currencies, "currency", "left")
        .join(dates, "transaction_date_sk", "left")
    )
