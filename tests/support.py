"""Helpers for building test data and comparing results against DuckDB."""

from __future__ import annotations

import io
import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from tillhouse.model import ACCOUNT_FEED, CARD_FEED, DETAIL_FEED
from tillhouse.session import create_small_dataframe
from tillhouse.sources.inputs import INPUT_SCHEMAS, MasterData, PaymentFeeds, input_path


def january(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day, hour)


def payment(
    id, amount=100, currency="USD", paid=2, version=2, category="FOOD", customer="C1"
):
    """Build a payment feed row. ``paid`` and ``version`` are days in January 2025."""
    updated_at = january(version)
    amount = Decimal(amount)
    return (
        id,
        customer,
        january(paid, 9),
        currency,
        amount,
        "K1",
        category,
        updated_at,
        updated_at,
    )


def detail(id, method="TAP", fee=1, version=2):
    return id, method, Decimal(fee), january(version), january(version)


def make_quote(currency, rate, day, hour=16, into="USD"):
    return currency, into, Decimal(rate), january(day, hour), january(day, hour)


def payment_text(id, amount="100", paid=2, version=2, **fields) -> str:
    """Build a JSON payment for an upload line or event payload. The payer is synthetic."""
    record = {
        "source_system": CARD_FEED,
        "transaction_id": id,
        "customer_id": "C1",
        "transaction_date": f"2025-01-{paid:02}",
        "currency": "USD",
        "amount": amount,
        "company_id": "K1",
        "update_date": f"2025-01-{version:02}",
        "payer_account": "0000-1111-2222",
    }
    return json.dumps(record | fields)


def upload(landing, file_name, *lines, day=1, source=CARD_FEED) -> None:
    """Write a file to the landing partition for ``source`` and the given day in January 2025."""
    partition_dir = Path(
        landing.path, f"source={source}/year=2025/month=01/day={day:02}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / file_name).write_text("".join(f"{line}\n" for line in lines))


def table(spark, name: str, *records: tuple) -> DataFrame:
    """Create a DataFrame with the schema of the input table ``name``."""
    return create_small_dataframe(spark, records, INPUT_SCHEMAS[name])


def make_feeds(spark, card=(), account=(), details=(), quotes=()) -> PaymentFeeds:
    rows_by_table = {
        CARD_FEED: card,
        ACCOUNT_FEED: account,
        DETAIL_FEED: details,
        "currencies": quotes,
    }
    return PaymentFeeds(
        *(table(spark, name, *rows) for name, rows in rows_by_table.items())
    )


def make_master_data(spark) -> MasterData:
    codes = [("CURRENCY", code, None, None) for code in ("USD", "EUR")]
    quotes = table(spark, "currencies", make_quote("EUR", "2", day=1))
    return MasterData(table(spark, "lookup_codes", *codes), quotes)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls last), optionally selecting only ``columns``."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def list_data_files(table_dir: str) -> set[str]:
    """Return the paths of the data files Spark reads, relative to ``table_dir``."""
    files = (
        path.relative_to(table_dir)
        for path in Path(table_dir).rglob("*")
        if path.is_file()
    )
    return {
        str(file) for file in files if not any(part[0] in "_." for part in file.parts)
    }


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def written_plans(column: str) -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame with ``column`` written inside the context."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            if column in writer._df.columns:
                plans.append(physical_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    with ExitStack() as stack:
        for method_name in ("save", "parquet", "saveAsTable", "insertInto"):
            wrapper = with_plan_capture(getattr(DataFrameWriter, method_name))
            stack.enter_context(patch.object(DataFrameWriter, method_name, wrapper))
        yield plans


def detect_shuffles(plans: list[str]) -> list[bool]:
    """Return whether each plan contains a shuffle exchange."""
    return [bool(re.search(r"\bExchange ", plan)) for plan in plans]


def query_duckdb(input_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``input_dir`` and any named ``extra_tables``."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{input_path(input_dir, name)}'")
        for name, arrow_table in extra_tables.items():
            conn.register(name, arrow_table)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert unordered row equality on ``expected``'s columns, floats to 9 significant digits."""

    def count_rows(arrow_table: pa.Table) -> Counter:
        return Counter(
            tuple(f"{x + 0.0:.9g}" if isinstance(x, float) else x for x in row.values())
            for row in arrow_table.select(expected.column_names).to_pylist()
        )

    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
