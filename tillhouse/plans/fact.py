"""Build payments fact rows from versioned payment and detail records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    business_date,
    date_from_key,
    date_key,
    timestamp_ntz_literal,
)
from tillhouse.functions.records import to_lossless_json
from tillhouse.model import (
    ACCOUNT_FEED,
    INITIAL_WATERMARK,
    CARD_FEED,
    DETAIL_COLUMNS,
    FACT,
    FACT_VALUE_FIELDS,
    FACT_VALUE_COLUMNS,
    PAYMENT_COLUMNS,
    SOURCE_TAGS,
    TIMESTAMP_TYPE,
)
from tillhouse.operators.merge import union_all
from tillhouse.operators.quality import (
    fits_field_widths,
    first_failed_rule,
    passes_all_rules,
    required_fields,
)
from tillhouse.operators.versions import get_latest_per_key
from tillhouse.plans.pricing import USD_OVERFLOW_RULE, PRICE_COLUMNS, USD, price_in_usd
from tillhouse.sources.inputs import PaymentFeeds
from tillhouse.sources.staging import Staging

# Validation rules for fact rows. The first rule that fails is the rejection reason.
FACT_RULES = (
    required_fields("missing_value", FACT_VALUE_FIELDS),
    fits_field_widths("too_long", FACT_VALUE_FIELDS),
    USD_OVERFLOW_RULE,
)

# True for the actions that write a fact row.
IS_WRITTEN = "action NOT IN ('orphan', 'reject')"

_PAYMENT_VALUES = ("transaction_source", *PAYMENT_COLUMNS[1:])


def loadable(versions: DataFrame) -> DataFrame:
    """Return the versions after the initial watermark, which an initial load would read."""
    return versions.where(
        F.col("update_date") > timestamp_ntz_literal(INITIAL_WATERMARK)
    )


def union_payment_feeds(card: DataFrame, account: DataFrame) -> DataFrame:
    """Union both feeds and tag each row with its source. The feeds share one ID space."""
    return union_all(
        feed.selectExpr(
            f"'{SOURCE_TAGS[name]}' AS transaction_source", *PAYMENT_COLUMNS
        )
        for name, feed in {CARD_FEED: card, ACCOUNT_FEED: account}.items()
    )


def get_latest_payments(versions: DataFrame) -> DataFrame:
    """Return the latest version of each ID across both feeds, preferring ACCOUNT on ties."""
    rows_with_id = versions.where("transaction_id IS NOT NULL")
    return get_latest_per_key(rows_with_id, ["transaction_id"], "update_date")


def get_latest_details(details: DataFrame) -> DataFrame:
    """Return the latest method and fee per ID, with its timestamp as ``detail_update_date``."""
    rows_with_id = details.where("transaction_id IS NOT NULL").select(*DETAIL_COLUMNS)
    latest = get_latest_per_key(rows_with_id, ["transaction_id"], "update_date")
    return latest.withColumnRenamed("update_date", "detail_update_date")


def current_payments(feeds: PaymentFeeds) -> DataFrame:
    """Compute the values that a full load would store, directly from the feeds.

    Payments and details are each shuffled once, by ID, and the join reuses that partitioning.
    """
    payments = get_latest_payments(
        loadable(union_payment_feeds(feeds.card, feeds.account))
    )
    enriched = payments.join(
        get_latest_details(loadable(feeds.details)), "transaction_id", "left"
    )
    return (
        _price_payments(enriched, feeds.quotes)
        .where(passes_all_rules(FACT_RULES))
        .selectExpr(FACT_VALUE_COLUMNS)
    )


def current_payments_without_fees(feeds: PaymentFeeds) -> DataFrame:
    """Return ``current_payments`` without method and fee, which avoids shuffling most details.

    A detail then matters only if its method is too long, which excludes the payment from the fact.
    The IDs of those details are staged so that Spark has an accurate size estimate for them.
    """
    method_fits = passes_all_rules(
        [fits_field_widths("too_long", [FACT.field("transaction_method")])]
    )
    long_method_ids = feeds.details.where(~method_fits).select("transaction_id")
    long_method_ids = Staging(long_method_ids.sparkSession).freeze(long_method_ids)
    details = feeds.details.join(long_method_ids, "transaction_id", "left_semi")
    return current_payments(replace(feeds, details=details)).drop(
        "transaction_method", "in_fee"
    )


def find_detail_only_ids(changed: PaymentFeeds) -> DataFrame:
    """Return the distinct IDs that have a changed detail but no changed payment."""
    ids = changed.details.select("transaction_id").dropna().distinct()
    return ids.join(
        union_payment_feeds(changed.card, changed.account),
        "transaction_id",
        "left_anti",
    )


def plan_changes(
    changed: PaymentFeeds,
    details: DataFrame,
    stored: DataFrame,
    detail_only_ids: DataFrame | None = None,
    is_initial_load: bool = False,
) -> DataFrame:
    """Rebuild one row for each ID in ``changed`` and determine its load action.

    A row is rebuilt from all values of its latest changed payment, including nulls. An ID with
    only detail changes is rebuilt from its ``stored`` fact row. In both cases, the method and fee
    come from the latest version in ``details``.

    Besides the fact values, the result has the stored surrogate key, ``old_date_sk``,
    ``old_amount_usd``, the rejection ``reason``, and the ``action``: ``orphan``,
    ``reject``, ``insert``, ``update`` or ``details_only``.

    Pass the result of ``find_detail_only_ids`` as ``detail_only_ids`` if it is small enough to
    broadcast. All other stored rows then carry only their keys and old values through the join.

    ``is_initial_load`` means that nothing is stored and all ``details`` are changed rows. Their
    IDs then come from a full outer join, so the details are shuffled only once.
    """
    needs_stored_payment = "true"
    placeholders = changed.details.select("transaction_id")
    if detail_only_ids is not None:
        # A hash collision is harmless: it only carries an extra payment through the join.
        id_hash = F.xxhash64("transaction_id")
        detail_only_hashes = F.broadcast(
            detail_only_ids.select(id_hash.alias("_needed")).distinct()
        )
        stored = stored.join(detail_only_hashes, id_hash == F.col("_needed"), "left")
        needs_stored_payment = "_needed IS NOT NULL"
        placeholders = detail_only_ids
    versions = union_payment_feeds(changed.card, changed.account)
    # Add an ID-only placeholder version for changed details. Any real version takes precedence.
    if not is_initial_load:
        versions = versions.unionByName(placeholders, allowMissingColumns=True)
    payment_struct = f"struct({', '.join(_PAYMENT_VALUES)})"
    extracted = get_latest_payments(versions).selectExpr(
        "transaction_id",
        f"if(transaction_source IS NULL, NULL, {payment_struct}) AS extracted",
    )
    midnight = date_from_key("transaction_date_sk").cast(TIMESTAMP_TYPE)
    stored = stored.withColumn("transaction_date", midnight).selectExpr(
        "transaction_id",
        "fact_money_in_sk",
        f"if({needs_stored_payment}, {payment_struct}, NULL) AS stored",
        "transaction_date_sk AS old_date_sk",
        "amount_usd AS old_amount_usd",
    )
    rebuilt = (
        extracted.join(stored, "transaction_id", "left")
        .join(
            get_latest_details(details),
            "transaction_id",
            "full" if is_initial_load else "left",
        )
        .selectExpr("*", "coalesce(extracted, stored) AS payment")
        .selectExpr("*", "payment.*")
    )
    action = F.expr("""CASE WHEN payment IS NULL THEN 'orphan'
                WHEN reason IS NOT NULL THEN 'reject'
                WHEN old_date_sk IS NULL THEN 'insert'
                WHEN extracted IS NOT NULL THEN 'update'
                ELSE 'details_only' END""")
    reason = F.when(F.isnull("payment"), "orphan_detail").otherwise(
        first_failed_rule(FACT_RULES)
    )
    validated = _price_payments(rebuilt, changed.quotes).withColumn("reason", reason)
    return validated.withColumn("action", action).drop("extracted", "stored", "payment")


def clear_unused_timestamps(changes: DataFrame) -> DataFrame:
    """Null out the timestamps that only reject records need, except on rejects and orphans."""
    timestamp_columns = ("transaction_date", "detail_update_date")
    return changes.withColumns(
        {name: F.expr(f"if({IS_WRITTEN}, NULL, {name})") for name in timestamp_columns}
    )


def build_change_log(changes: DataFrame) -> DataFrame:
    """Return each ID's date key and USD amount before and after its planned change."""
    return changes.selectExpr(
        "transaction_id",
        "action",
        "old_date_sk",
        f"if({IS_WRITTEN}, transaction_date_sk, old_date_sk) AS new_date_sk",
        "old_amount_usd",
        f"if({IS_WRITTEN}, amount_usd, old_amount_usd) AS new_amount_usd",
    )


def build_change_rejects(changes: DataFrame) -> DataFrame:
    """Build reject records for the rejected payments and orphan details in planned changes."""
    is_orphan = F.col("action") == "orphan"
    detail_json = to_lossless_json(F.struct(*DETAIL_COLUMNS))
    payment_json = to_lossless_json(
        F.struct(*PAYMENT_COLUMNS, "transaction_method", "in_fee")
    )
    update_date = F.coalesce("update_date", "detail_update_date")
    return _to_reject_records(
        changes.where(f"NOT {IS_WRITTEN}").withColumn("update_date", update_date),
        F.when(is_orphan, "DETAIL").otherwise(F.col("transaction_source")),
        F.when(is_orphan, detail_json).otherwise(payment_json),
    )


def build_missing_id_rejects(
    card: DataFrame, account: DataFrame, details: DataFrame
) -> DataFrame:
    """Build a reject record for every payment and detail version with a null ID."""

    def reject_null_ids(
        versions: DataFrame, source: Column, columns: tuple[str, ...]
    ) -> DataFrame:
        null_id_rows = versions.where("transaction_id IS NULL").withColumn(
            "reason", F.lit("null_id")
        )
        return _to_reject_records(
            null_id_rows, source, to_lossless_json(F.struct(*columns))
        )

    payments = union_payment_feeds(card, account)
    return reject_null_ids(
        payments, F.col("transaction_source"), PAYMENT_COLUMNS
    ).unionByName(reject_null_ids(details, F.lit("DETAIL"), DETAIL_COLUMNS))


def reprice_fact_rows(fact: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reprice and return the stored rows whose rate or rate date differs under ``quotes``.

    Both prices are included as ``old_`` and ``new_`` columns for logging. A row whose new amount
    would overflow is excluded, so it keeps its existing price.
    """
    log_names = dict(zip(PRICE_COLUMNS, ("rate", "rate_date", "amount_usd")))
    non_usd_rows = fact.where(F.col("currency") != USD).withColumnsRenamed(
        {column: f"old_{name}" for column, name in log_names.items()}
    )
    return (
        price_in_usd(non_usd_rows, quotes, date_from_key("transaction_date_sk"))
        .withColumns(
            {f"new_{name}": F.col(column) for column, name in log_names.items()}
        )
        .where("NOT (new_rate <=> old_rate AND new_rate_date <=> old_rate_date)")
        .where(passes_all_rules([USD_OVERFLOW_RULE]))
    )


def _price_payments(payments: DataFrame, quotes: DataFrame) -> DataFrame:
    dated = payments.withColumn("paid_on", business_date("transaction_date"))
    priced = price_in_usd(dated, quotes, F.col("paid_on"))
    return priced.withColumn("transaction_date_sk", date_key("paid_on")).drop("paid_on")


def _to_reject_records(df: DataFrame, source: Column, record: Column) -> DataFrame:
    return df.select(
        source.alias("record_source"),
        "transaction_id",
        "update_date",
        "reason",
        record.alias("original_record"),
    )
