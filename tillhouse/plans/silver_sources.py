"""Configuration for the built-in Silver sources. Other sources are defined in a config file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.model import (
    ACCOUNT_FEED,
    CARD_FEED,
    DETAIL_FEED,
    RECORD_COLUMNS,
    SOURCE_TAGS,
    TIMESTAMP_TYPE,
)
from tillhouse.operators.quality import (
    Rule,
    all_of,
    fits_field_widths,
    full_match_sql,
    matches,
    one_of,
    required_fields,
)
from tillhouse.plans.bronze import TIMESTAMP_PATTERN
from tillhouse.plans.silver import TOKEN, Checks, PiiColumn, SilverConfig, SilverTable
from tillhouse.sources.tables import Field

NOT_CORRUPT_RULE = Rule("corrupt", "corrupt_record IS NULL")

# Upload fields that must never be stored in Silver as cleartext.
PII_FIELDS = ("payer_account", "memo")

_IS_DETAIL = f"source_system = '{DETAIL_FEED}'"
_UNKNOWN = "'UNKNOWN'"
_MONEY_PATTERN = r"-?\d{1,14}(?:\.\d{1,4})?"
_MONEY_COLUMNS = ("amount", "in_fee")
_TIME_COLUMNS = ("transaction_date", "update_date")

CARD_PAYMENTS = SilverTable(
    CARD_FEED,
    fields=(
        Field("source_system"),
        Field("transaction_id", required=True, width=50),
        Field("customer_id", required=True, width=50),
        Field("transaction_date", "date", required=True),
        Field("currency", required=True),
        Field("amount", MONEY_TYPE, required=True),
        Field("company_id", required=True, width=50),
        Field("company_category", width=100, default=_UNKNOWN),
        Field("update_date", TIMESTAMP_TYPE, required=True),
        Field("payer_account"),
    ),
    key="transaction_id",
    by_day="transaction_date",
    personal={"payer_account": PiiColumn("payer_masked", "number")},
)
ACCOUNT_PAYMENTS = replace(CARD_PAYMENTS, source_system=ACCOUNT_FEED)
PAYMENT_TABLES = (CARD_PAYMENTS, ACCOUNT_PAYMENTS)

# Composite key that identifies a row in the union of both payment tables.
SILVER_PAYMENT_KEY = ("source_system", "transaction_id")

DETAILS = SilverTable(
    DETAIL_FEED,
    fields=(
        Field("transaction_id", required=True, width=50),
        Field("transaction_method", width=50, default=_UNKNOWN),
        Field("in_fee", MONEY_TYPE),
        Field("update_date", TIMESTAMP_TYPE, required=True),
    ),
    key="transaction_id",
    by_day="update_date",
)

_PAYMENT_REQUIRED_RULE = required_fields("missing", CARD_PAYMENTS.fields)
_DETAIL_REQUIRED_RULE = required_fields("missing", DETAILS.fields)

# These rules validate non-null values only; nulls always pass.
_VALUE_RULES = (
    matches("bad_number", _MONEY_PATTERN, *_MONEY_COLUMNS),
    all_of(
        "bad_time",
        (
            f"{column} IS NULL OR {full_match_sql(column, TIMESTAMP_PATTERN)}"
            f" AND try_cast({column} AS {TIMESTAMP_TYPE}) IS NOT NULL"
            for column in _TIME_COLUMNS
        ),
    ),
    all_of(
        "negative",
        (
            f"if(startswith({column}, '-') AND {full_match_sql(column, _MONEY_PATTERN)},"
            f" try_cast({column} AS {MONEY_TYPE}) = 0, true)"
            for column in _MONEY_COLUMNS
        ),
    ),
    fits_field_widths("too_long", (*CARD_PAYMENTS.fields, *DETAILS.fields)),
    Rule("unknown_currency", "currency IS NULL OR currency_is_listed"),
)

_UPLOAD_CHECKS = Checks(
    text=RECORD_COLUMNS,
    cleaning={"currency": "upper(currency)"},
    code_lists={"currency": "CURRENCY"},
    precondition=NOT_CORRUPT_RULE,
    rules=(
        Rule(
            "missing",
            f"if({_IS_DETAIL}, {_DETAIL_REQUIRED_RULE.condition}, {_PAYMENT_REQUIRED_RULE.condition})",
        ),
        *_VALUE_RULES,
    ),
)

# Stream events are always payments and carry their own source_system.
EVENT_CHECKS = replace(
    _UPLOAD_CHECKS,
    text=("source_system", *RECORD_COLUMNS),
    rules=(
        _PAYMENT_REQUIRED_RULE,
        *_VALUE_RULES,
        one_of("unknown_source", "source_system", SOURCE_TAGS),
    ),
)

UPLOADS_CONFIG = SilverConfig(
    "uploads", _UPLOAD_CHECKS, (*PAYMENT_TABLES, DETAILS), events=EVENT_CHECKS
)


def extend_uploads_config(
    cleaning: Mapping[str, str], rules: Sequence[Rule] = ()
) -> SilverConfig:
    """Extend the built-in config with cleaning and rules for uploaded and streamed payments."""
    if conflicts := {rule.name for rule in rules} & {
        rule.name for rule in EVENT_CHECKS.all_rules
    }:
        raise ValueError(f"These are the names of built-in rules: {sorted(conflicts)}")
    cleaning = {
        name: f"if({_IS_DETAIL}, {_UPLOAD_CHECKS.cleaning.get(name, name)}, {sql})"
        for name, sql in cleaning.items()
    }
    rules = [Rule(rule.name, f"{_IS_DETAIL} OR ({rule.condition})") for rule in rules]
    upload_checks, event_checks = (
        base.corrected(cleaning, rules) for base in (_UPLOAD_CHECKS, EVENT_CHECKS)
    )
    return replace(UPLOADS_CONFIG, checks=upload_checks, events=event_checks)


# For sources that format payment amounts with a decimal comma, e.g. 12,50.
DECIMAL_COMMA_UPLOADS_CONFIG = extend_uploads_config(
    {"amount": "replace(amount, ',', '.')"}
)

CUSTOMER_PROFILES = SilverTable(
    "customer_profiles",
    fields=(
        Field("customer_id", required=True),
        Field("full_name"),
        Field("email"),
        Field("phone"),
        Field("birth_date", "date"),
        Field("segment", default=_UNKNOWN),
        Field("region", default=_UNKNOWN),
        Field("update_date", TIMESTAMP_TYPE, required=True),
    ),
    key="customer_id",
    personal={
        "full_name": PiiColumn("name_token", TOKEN),
        "email": PiiColumn("email_token", TOKEN),
        "phone": PiiColumn("phone_token", TOKEN),
        "birth_date": PiiColumn("birth_token", TOKEN),
    },
    ties_on_clear_values=True,
)

CUSTOMERS_CONFIG = SilverConfig(
    "customers",
    Checks(
        text=("customer_id", "full_name", "email", "phone", "segment", "region"),
        cleaning={"email": "lower(email)"},
        rules=(required_fields("missing", CUSTOMER_PROFILES.fields),),
    ),
    tables=(CUSTOMER_PROFILES,),
)

SILVER_TABLES = (*UPLOADS_CONFIG.tables, *CUSTOMERS_CONFIG.tables)
