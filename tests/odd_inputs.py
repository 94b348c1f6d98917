"""Edge-case data for all twelve input tables: nulls, ties, duplicates, overflows, malformed text.

All names, addresses, account numbers and corrupt lines are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.model import ACCOUNT_FEED, CARD_FEED, DETAIL_FEED
from tillhouse.sources.inputs import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(18,6)": pa.decimal128(18, 6),
}

_IDS = [f"T{number}" for number in range(150)]
_EDGE_CASE_IDS = [None, "", " T1", "t1", "T😀", "T～", "😀" * 50, "T" * 51]
_CUSTOMERS = [f"C{number}" for number in range(12)]
_ODD_CUSTOMERS = [None, "", "C1 ", "C" * 51]
_COMPANIES = ["K1", "K2", "K3"]
_ODD_COMPANIES = [None, "", "k1", "K4", "K5", "K9", "K" * 51]
_CATEGORIES = ["FOOD", "TEA", "LOOP_A"]
_ODD_CATEGORIES = [None, "", "food", "STRAY", "c" * 101]
_CURRENCIES = ["USD", "EUR", "JPY"]
_ODD_CURRENCIES = [None, "", "usd", "CHF", "EURO", "EU "]
_METHODS = ["TAP", "WIRE"]
_ODD_METHODS = [None, "", "tap", "m" * 51]
_EDGE_CASE_AMOUNTS = [
    None,
    "0",
    "-0.00",
    "-12.5",
    "0.0001",
    "99999999999999.9999",
    "50000.00",
]
_EDGE_CASE_NUMBER_STRINGS = [
    "12,50",
    "1,2,3",
    "-3,5",
    "1e3",
    "ten",
    "1.23456",
    " 7 ",
    "+5",
    "1.",
    "٣",
]
_EDGE_CASE_TIMESTAMP_STRINGS = [
    None,
    "",
    "2025-02-30",
    "01/02/2025",
    "2025-01-05 24:00:00",
    "2025-1-5",
    "now",
]
_MALFORMED_LINES = [
    "",
    "   ",
    "not a record",
    '{"amount":',
    "[]",
    "null",
    '{"a":1} x',
    "{}",
    'a,"b',
]

# Timestamps at, just before and just after the scheduled run cutoffs.
_BOUNDARY_TIMESTAMPS = [
    cutoff + timedelta(microseconds=offset)
    for cutoff in (datetime(2024, 12, 20, 2), datetime(2025, 1, 10, 2))
    for offset in (-1, 0, 1)
]


def write_table(input_dir: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet as the input table ``name``."""
    columns = [
        column.split()
        for column in INPUT_SCHEMAS[name].replace(",\n", ", ").split(", ")
    ]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, input_dir / f"{name}.parquet")


def write_edge_case_inputs(input_dir: Path, seed: int = 7) -> None:
    generator = _EdgeCaseTableGenerator(seed)
    for name in INPUT_SCHEMAS:
        write_table(input_dir, name, getattr(generator, name)())


class _EdgeCaseTableGenerator(random.Random):
    """Seeded row generator with one method per input table, named after that table."""

    def card_money_in(self):
        return self._with_repeats([self._payment() for _ in range(400)])

    account_money_in = card_money_in

    def money_in_extended_details(self):
        def make_detail():
            fee = self._money()
            method = self._pick(_METHODS, _ODD_METHODS)
            transaction_id = self._pick(_IDS, [*_EDGE_CASE_IDS, "X1", "X2"])
            return transaction_id, method, fee, *self._version_and_arrival()

        return self._with_repeats([make_detail() for _ in range(250)])

    def currencies(self):
        def make_quote():
            rate = self._pick(
                ["1.1", "1.25", "0.00675"], [None, "0", "999999999999.999999"]
            )
            currency = self._pick(["EUR", "JPY"], [None, "USD", "eur"])
            target_currency = self._pick(["USD"], [None, "EUR"])
            quoted_at = self._pick([self._moment()], [None])
            return (
                currency,
                target_currency,
                rate and Decimal(rate),
                quoted_at,
                self._moment(),
            )

        return self._with_repeats([make_quote() for _ in range(70)])

    def landing_lines(self):
        prefixes = "plain|with space|50%25+1|a=b#c|_hidden|.dot|é😀|[x]{y}*?|a:b".split(
            "|"
        )
        rows = []
        for file_index in range(45):
            source = self._pick(
                [CARD_FEED, ACCOUNT_FEED, DETAIL_FEED], ["Other Source", "007"]
            )
            file_name = f"{self.choice(prefixes)}{file_index}{self._pick(['.json', '.csv'], ['.CSV', ''])}"
            arrived_at = datetime(
                2025, 1, self.choice([5, 8, 9, 16, 21, 22]), self.randrange(4)
            )
            lines = self._upload(file_name.endswith(".csv"), self._pick([14], [0]))
            rows += [
                (file_name, i + 1, source, arrived_at, line)
                for i, line in enumerate(lines)
            ]
        return self.sample(rows, len(rows))

    def stream_records(self):
        def make_record(index):
            source = self._pick(
                [CARD_FEED, ACCOUNT_FEED], [None, f" {CARD_FEED}", DETAIL_FEED]
            )
            event = {
                "source_system": source,
                **self._texts(),
                "app": {"build": [1, 2.5]},
            }
            payload = json.dumps(
                event, indent=self._pick([None], [1]), ensure_ascii=index % 2
            )
            arrived_at = datetime(
                2025, 1, self.randrange(27, 30), 12, self.choice([0, 4, 5, 30])
            )
            arrived_at += timedelta(microseconds=self._pick([0], [-1, 1]))
            lag = timedelta(
                microseconds=self._pick([1500], [-1500, 300_000_999, 300_001_000])
            )
            read_at = self._pick([arrived_at + lag], [None])
            envelope = index, self._pick(["s1"], ["s2", ""]), "K1", arrived_at, read_at
            return *envelope, self._pick([payload], _MALFORMED_LINES)

        return self._with_repeats([make_record(index) for index in range(500)])

    def customer_profiles(self):
        def make_profile():
            return (
                self._pick(_CUSTOMERS[1:], _ODD_CUSTOMERS),
                self.choice(["Ann Example", " Bo Sample ", "X", "😀😀", "", None]),
                self.choice(
                    [
                        "a@x.example",
                        " A@X.example",
                        "a@b@x.example",
                        "no-at",
                        "@",
                        "",
                        None,
                    ]
                ),
                self.choice(["+999 555 0100", "1234", "12345", " ", None]),
                self.choice([date(1990, 5, 1), date(1900, 1, 1), None]),
                self.choice(["RETAIL", "retail", "", None]),
                self.choice(["AMER", " EMEA", None]),
                self.choice([datetime(2024, 12, 1), datetime(2025, 1, 1), None]),
                self._pick([self._moment()], _BOUNDARY_TIMESTAMPS),
            )

        return self._with_repeats([make_profile() for _ in range(50)])

    def company_profiles(self):
        def make_profile():
            company_id = self.choice([*_COMPANIES, None, "k1", "K4", "K5"])
            category = self.choice([*_CATEGORIES, "TEA", "STRAY", "unlisted", None])
            region = self.choice(["AMER", "EMEA", "APAC", "amer", None])
            updated_at = self.choice(
                [datetime(2024, 12, 1), datetime(2025, 1, 1), None]
            )
            return (
                company_id,
                self.choice(["One", "Two", None]),
                category,
                region,
                updated_at,
            )

        return self._with_repeats([make_profile() for _ in range(25)])

    def lookup_codes(self):
        parents = {
            "ALL": None,
            "FOOD": "ALL",
            "DRINK": "FOOD",
            "HOT": "DRINK",
            "TEA": "HOT",
        }
        parents |= {
            "LOOP_A": "LOOP_B",
            "LOOP_B": "LOOP_C",
            "LOOP_C": "LOOP_B",
            "SELF": "SELF",
        }
        parents |= {"STRAY": "UNLISTED", "": "ALL"}
        regions = {
            "USD": "AMER",
            "EUR": "EMEA",
            "JPY": None,
            "NOK": "EMEA",
            "GOLD": None,
        }
        return [
            *(("CATEGORY", code, None, parent) for code, parent in parents.items()),
            *(
                ("CURRENCY", code, region and code.title(), region)
                for code, region in regions.items()
            ),
            *(
                ("HOLIDAY", day, None, None)
                for day in ("2024-12-25", "2025-1-1", "never")
            ),
            ("holiday", "2025-01-02", None, None),
        ]

    def access_grants(self):
        def make_grant():
            principal = self.choice(
                ["user_000", "USER_000", "user_001", "user_002", None]
            )
            company_id = self.choice([None, None, "K1", "K9", "nobody"])
            return (
                principal,
                company_id,
                self.choice([None, None, "AMER", "amer", "MOON"]),
            )

        return self._with_repeats([make_grant() for _ in range(15)])

    def job_runs(self):
        def make_attempt(index):
            started_at = datetime(2025, 1, self.randrange(1, 4), self.choice([0, 23]))
            return (
                index,
                self.randrange(25),
                self.choice(["bronze", "silver", "Silver"]),
                self.randrange(1, 4),
                started_at,
                self._pick([started_at + timedelta(hours=2)], [None]),
                self.choice(
                    ["SUCCEEDED", "SUCCEEDED", "FAILED", "TIMEOUT", "failed", None]
                ),
                self.choice([100, 100, 0, None]),
                self.choice([100, 90, 0, None]),
                self.choice(["line one\nline two", None]),
            )

        return self._with_repeats([make_attempt(index) for index in range(70)])

    def query_log(self):
        def make_log_entry(index):
            started_at = datetime(
                2025, 1, self.choice([1, 2, 7, 8, 20]), self.choice([0, 23])
            )
            duration = self._pick(
                [self.randrange(35_000)], [None, 0, 30_000, 3_600_000]
            )
            return (
                index,
                "user_000",
                self.choice(["report", "Report", None]),
                started_at,
                duration,
            )

        return self._with_repeats([make_log_entry(index) for index in range(300)])

    def _pick(self, typical_values, edge_cases, edge_case_rate=0.1):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def _with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def _moment(self):
        """Return a random timestamp from a small set, so that ties are common."""
        day = self.randrange(0, 60, 2)
        hour = self.choice([0, 23])
        return datetime(2024, 12, 1) + timedelta(days=day, hours=hour)

    def _version_and_arrival(self):
        updated_at = self._moment()
        arrived_at = self._pick(
            [updated_at + timedelta(days=self._pick([0], [2, 20], 0.3))],
            _BOUNDARY_TIMESTAMPS,
        )
        return (
            self._pick([min(updated_at, arrived_at)], [None, datetime(1900, 1, 1)]),
            arrived_at,
        )

    def _money_text(self):
        typical_amount = f"{self.randrange(10, 20)}.{self.randrange(10_000):04}"
        return self._pick([typical_amount], _EDGE_CASE_AMOUNTS, 0.15)

    def _money(self):
        text = self._money_text()
        return text and Decimal(text)

    def _payment(self):
        extreme_dates = [
            datetime(1970, 1, 1),
            datetime(2052, 2, 29),
            datetime(999, 1, 1),
            datetime.max,
        ]
        return (
            self._pick(_IDS, _EDGE_CASE_IDS),
            self._pick(_CUSTOMERS, _ODD_CUSTOMERS),
            self._pick([self._moment()], [None, *extreme_dates]),
            self._pick(_CURRENCIES, _ODD_CURRENCIES),
            self._money(),
            self._pick(_COMPANIES, _ODD_COMPANIES),
            self._pick(_CATEGORIES, _ODD_CATEGORIES),
            *self._version_and_arrival(),
        )

    def _texts(self):
        """Return the raw string fields of an uploaded record or stream event."""

        def make_timestamp_string(dates):
            time_suffix = self.choice(
                ["", " 10:00:00", "T10:00:00Z", "T10:00:00.000001Z", "T23:59:59.5"]
            )
            return self._pick(
                [f"{self.choice(dates)}{time_suffix}"],
                _EDGE_CASE_TIMESTAMP_STRINGS,
                0.05,
            )

        def make_number_string():
            return self._pick(
                [self._money_text()], _EDGE_CASE_NUMBER_STRINGS + ["12,50"] * 5
            )

        return {
            "transaction_id": self._pick(_IDS[:50], _EDGE_CASE_IDS),
            "customer_id": self._pick(_CUSTOMERS, _ODD_CUSTOMERS, 0.05),
            "transaction_date": make_timestamp_string(
                ["2025-01-05", "2025-01-06", "2025-01-20", "1970-01-01", "0999-01-01"]
            ),
            "currency": self._pick(_CURRENCIES, _ODD_CURRENCIES),
            "amount": make_number_string(),
            "company_id": self._pick(_COMPANIES, _ODD_COMPANIES),
            "company_category": self._pick(_CATEGORIES, _ODD_CATEGORIES),
            "update_date": make_timestamp_string(
                ["2025-01-06", "2025-01-07", "1900-01-01"]
            ),
            "payer_account": self.choice(
                ["0000-1111-2222", "1234", "😀2345", " ", None]
            ),
            "memo": self.choice(
                [None, "", 'say "hi", twice', ":12.50,", "back\\slash", "{braces}"]
            ),
            "transaction_method": self._pick(_METHODS, _ODD_METHODS),
            "in_fee": self._pick(["0.50", "1.00", None], [make_number_string()]),
            "Extra Field": self.choice([None, "1"]),
        }

    def _upload(self, is_csv, num_records):
        records = [self._texts() for _ in range(num_records)]
        columns = list(self._texts())
        columns = self.sample(columns, len(columns) - self._pick([0], [1, 2], 0.2))

        def format_line(values):
            if not is_csv:
                return json.dumps(dict(zip(columns, values))).replace('"1.00"', "1.00")
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="").writerow(values)
            return buffer.getvalue()

        body = [
            format_line([record[column] for column in columns]) for record in records
        ]
        body = [
            self._pick([line], [*_MALFORMED_LINES, format_line(columns), f"{line},"])
            for line in body
        ]
        return [format_line(columns), *body] if is_csv else body or [""]
