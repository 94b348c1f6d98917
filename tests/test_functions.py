"""Tests for column expressions, checked against the Python standard library where possible."""

import base64
import csv
import hmac
import io
import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillhouse.functions import dates, privacy
from tillhouse.functions.money import convert_amount, total
from tillhouse.functions.records import (
    parse_csv_fields,
    split_csv_line,
    parse_json_fields,
)
from tillhouse.session import create_small_dataframe

spark_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

edge_case_text = st.text('ab1. ,:"\\{}[]é😀', max_size=8)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | edge_case_text,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(edge_case_text, children, max_size=2),
    max_leaves=4,
)


def evaluate(spark, expression, values, schema="value string"):
    data = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        result
        for (result,) in create_small_dataframe(spark, data, schema)
        .select(expression)
        .collect()
    ]


@spark_test_settings
@given(
    st.lists(
        st.dictionaries(edge_case_text, json_values, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_json_fields_preserve_source_text(spark, records):
    def as_text(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    expected = [
        {name: as_text(value) for name, value in record.items()} for record in records
    ]
    assert (
        evaluate(spark, parse_json_fields(F.col("value")), map(json.dumps, records))
        == expected
    )


def test_json_parsing_preserves_number_format_and_keeps_last_duplicate_key(spark):
    cases = {
        '{"a":14.60,"b" : 1E3 ,"c":-0}': {"a": "14.60", "b": "1E3", "c": "-0"},
        '{"a":99999999999999.9999}': {"a": "99999999999999.9999"},
        '{"a":1,"b":2,"a":null}': {"a": None, "b": "2"},
        '{"a":{"b": 1.50},"c":2.50}': {"a": '{"b": 1.50}', "c": "2.50"},
        '{"a":":1.50,","b":"x\\":2.0}"}': {"a": ":1.50,", "b": 'x":2.0}'},
        ' {"\\u0061":"\\u00e9"} ': {"a": "é"},
    }
    assert evaluate(spark, parse_json_fields(F.col("value")), cases) == list(
        cases.values()
    )


def test_deeply_nested_json_preserves_source_text(spark):
    nested_json = '[{"a": ' * 50 + '1.50, "b": "]},:"' + "}]" * 50
    line = f'{{"app": {nested_json} , "amount":12345678.90,"fee":14.60}}'
    expected = {"app": nested_json, "amount": "12345678.90", "fee": "14.60"}
    assert evaluate(spark, parse_json_fields(F.col("value")), [line]) == [expected]


def test_json_parsing_returns_null_unless_line_is_single_valid_object(spark):
    # Synthetic corrupt records.
    lines = [
        "",
        "null",
        "[]",
        '[{"a":1}]',
        '"a"',
        '{"a":1',
        '{"a":1}x',
        "{}{}",
        "{},{}",
        "{}]",
    ]
    lines += ["{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1.}', '{"a":1,}', '{"a":\f1.5}']
    assert evaluate(spark, parse_json_fields(F.col("value")), lines) == [None] * len(
        lines
    )


def test_long_values_are_not_truncated(spark):
    text = 'a "quoted", word ' * 60_000
    line = json.dumps({"memo": text, "nested": [1]})
    assert evaluate(spark, parse_json_fields(F.col("value"))["memo"], [line]) == [text]
    assert evaluate(spark, split_csv_line(F.col("value")), [csv_line(["1", text])]) == [
        ["1", text]
    ]


def csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


@spark_test_settings
@given(
    st.lists(st.lists(edge_case_text, min_size=1, max_size=4), min_size=20, max_size=40)
)
def test_csv_values_round_trip(spark, records):
    assert (
        evaluate(spark, split_csv_line(F.col("value")), map(csv_line, records))
        == records
    )


def test_csv_parsing_returns_null_for_wrong_field_count_or_invalid_quoting(spark):
    fields = parse_csv_fields(F.col("value"), F.lit(["a", "b", "a"]))
    lines = ['1,"",3', "1,2", "1,2,3,", '1,"2,3', '1,"2"x,3', '1,2"2,3']
    assert evaluate(spark, fields, lines) == [{"a": "3", "b": None}, *[None] * 5]


def test_conversion_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = [("3", "0.00675"), ("-3", "0.00675"), ("99999999999999.9999", "0.999999")]
    cases += [("99999999999999.9999", "1"), ("99999999999999.9999", "1.000001")]
    pairs = [tuple(map(Decimal, case)) for case in cases]
    with localcontext(prec=40):
        expected = [
            (a * rate).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for a, rate in pairs[:-1]
        ]
    converted = convert_amount(F.col("a"), F.col("r"))
    assert evaluate(spark, converted, pairs, "a decimal(18,4), r decimal(18,6)") == [
        *expected,
        None,
    ]


def test_total_is_exact_when_sum_exceeds_input_precision(spark):
    max_amount = Decimal("99999999999999.9999")
    assert evaluate(spark, total("a"), [max_amount] * 3, "a decimal(18,4)") == [
        max_amount * 3
    ]


def test_date_keys_round_trip_and_partition_values_are_zero_padded(spark):
    days = [date(2024, 2, 29), date(999, 1, 5), date(9999, 12, 31)]
    dates_df = create_small_dataframe(spark, [(day,) for day in days], "d date")
    keyed_df = dates_df.withColumn("k", dates.date_key("d"))
    partitioned_df = dates.with_day_partitions(keyed_df, F.col("k"))
    assert partitioned_df.select(
        dates.date_from_key("k"), "year", "month", "day"
    ).collect() == [
        (days[0], "2024", "02", "29"),
        (days[1], "0999", "01", "05"),
        (days[2], "9999", "12", "31"),
    ]


def test_timestamp_arithmetic_ignores_dst_in_session_time_zone(spark):
    dst_interval = (
        datetime(2024, 10, 6, 1, 59, 59, 999_999),
        datetime(2024, 10, 6, 2, 14, 59),
    )
    start, end = F.col("start"), F.col("end")
    expression = F.struct(dates.period_start(end, 5), dates.seconds_between(start, end))
    assert evaluate(
        spark, expression, [dst_interval], "start timestamp_ntz, end timestamp_ntz"
    ) == [(datetime(2024, 10, 6, 2, 10), Decimal("899.000001"))]


@pytest.mark.parametrize("text", ["2025-01-29T22:00", "2025-01-30T00:00+02:00"])
def test_timestamp_literal_assumes_utc_unless_offset_is_given(spark, text):
    literal = dates.timestamp_ntz_literal(datetime.fromisoformat(text))
    assert evaluate(spark, literal, [""]) == [datetime(2025, 1, 29, 22)]


@pytest.mark.parametrize(
    ("kind", "masked"),
    [
        ("name", {"Ann": "A**", "X": "*", "😀😀": "😀*", "": "", None: None}),
        (
            "email",
            {"a@b@x.example": "***@x.example", "none": "****", "@": "@", None: None},
        ),
        ("number", {"12345": "*2345", "1234": "****", "": "", None: None}),
    ],
)
def test_masks_pii_values(spark, kind, masked):
    assert evaluate(spark, privacy.MASKS[kind](F.col("value")), masked) == list(
        masked.values()
    )


# Dummy secrets, used only in this test.
@pytest.mark.parametrize("secret", ["made-up secret", "long made-up secret " * 9])
def test_tokens_match_hmac_sha256_and_secret_is_not_in_query_plan(
    spark, capsys, secret
):
    tokenize = privacy.make_tokenizer(spark, secret)
    digests = [
        hmac.digest(secret.encode(), text.encode(), "sha256") for text in ("é", "")
    ]
    expected = [base64.b64encode(digest).decode() for digest in digests]
    assert evaluate(spark, tokenize(F.col("value")), ["é", "", None]) == [
        *expected,
        None,
    ]

    spark.range(1).select(tokenize(F.col("id"))).explain("extended")
    plan = capsys.readouterr().out
    assert secret not in plan and "3636" * 4 not in plan


def test_tokenizer_requires_externally_configured_secret(spark, monkeypatch):
    monkeypatch.delenv(privacy.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret"):
        privacy.make_tokenizer(spark)
    monkeypatch.setenv(privacy.SECRET_ENV_VAR, "made up for the test")
    assert privacy.get_token_secret(spark) == "made up for the test"
