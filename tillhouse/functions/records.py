"""Lossless, schemaless parsing of JSON and CSV lines into maps of field name to string value.

Bronze must preserve raw values. Spark's typed readers would need the schema in advance, and would
convert ``14.60`` or an 18-digit amount to a double.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON writer truncates timestamps to milliseconds by default.
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_MEMBER_PATTERN = (
    r":(\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,}])"
)
# Matches up to and including the next bracket, comma or colon outside a string literal.
_JSON_SEGMENT_PATTERN = rf'(?:{_JSON_STRING_PATTERN}|[^"{{}}\[\],:]++)*+[{{}}\[\],:]'
_SCAN_STATE_FIELDS = ("depth", "read", "start", "texts")
_END_SENTINEL = secrets.token_hex(8)

# Matches one RFC 4180 field: either quoted, with inner quotes doubled, or unquoted.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def parse_json_fields(line: Column, needed: Collection[str] | None = None) -> Column:
    """Parse a line's top-level fields into a map, or null unless it is exactly one JSON object.

    Strings are unescaped, nulls stay null and all other values keep their raw text. Nested values
    may be reformatted, but only in fields that are not in ``needed``.

    The fast path only quotes numbers before parsing. That can invalidate a valid line but never
    make an invalid one valid, so lines that fail to parse, or that have nested values or duplicate
    keys, fall back to the slower verbatim parser.
    """

    def is_nested(name: Column, value: Column) -> Column:
        nested = value.startswith("{") | value.startswith("[")
        return nested if needed is None else nested & name.isin(*needed)

    def apply_fallback(fields: Column) -> Column:
        has_unique_keys = F.size(F.array_distinct(F.map_keys(fields))) == F.size(fields)
        is_flat = F.size(F.map_filter(fields, is_nested)) == 0
        use_fast_path = fields.isNotNull() & has_unique_keys & is_flat
        return F.when(use_fast_path, fields).otherwise(_parse_verbatim_fields(line))

    with_quoted_numbers = F.regexp_replace(line, _JSON_NUMBER_MEMBER_PATTERN, ':$1"$2"')
    return _evaluate_once(_parse_single_object(with_quoted_numbers), apply_fallback)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting violates RFC 4180."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)*+\z"),
        F.transform(fields, unquote),
    )


def parse_csv_fields(line: Column, header: Column) -> Column:
    """Parse a CSV line into a map keyed by ``header``, or null if the field counts differ.

    Empty fields become null.
    """

    def to_field_map(values: Column) -> Column:
        normalized = F.transform(values, lambda value: F.when(value != "", value))
        return F.when(
            F.array_size(values) == F.array_size(header),
            map_from_arrays_last_wins(header, normalized),
        )

    return _evaluate_once(split_csv_line(line), to_field_map)


def map_from_arrays_last_wins(keys: Column, values: Column) -> Column:
    """Build a map from parallel arrays, keeping the last value for each duplicate key."""
    distinct_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        return F.element_at(values, -F.array_position(F.reverse(keys), key).cast("int"))

    return F.when(
        F.size(distinct_keys) == F.size(keys), F.map_from_arrays(keys, values)
    ).otherwise(
        F.map_from_arrays(distinct_keys, F.transform(distinct_keys, get_last_value))
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` for a ``select`` so the optimizer won't inline it into downstream filters."""
    return F.explode(F.array(value))


def to_lossless_json(record: Column) -> Column:
    """Serialize a struct to JSON without losing precision, for manual review of rejected rows."""
    return F.to_json(record, JSON_TIMESTAMP_OPTIONS)


def blank_to_null(text: Column) -> Column:
    """Trim surrounding spaces, and return null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def _parse_single_object(text: Column) -> Column:
    """Parse ``text`` into a map, or null unless it is exactly one object. Duplicate keys are kept."""
    # from_json ignores trailing content after the first value. Wrapping the text in an array that
    # ends with a random sentinel, which no source can predict, forces it to parse the whole input.
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    return _evaluate_once(
        F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        lambda objects: F.when(
            F.get(objects, 1)[_END_SENTINEL].isNotNull(), F.get(objects, 0)
        ),
    )


def _parse_verbatim_fields(line: Column) -> Column:
    """Parse a line, taking keys and strings from the JSON parser and other values from the raw text."""

    def choose_value(parsed: Column, raw: Column) -> Column:
        return F.when(parsed.isNotNull() & ~raw.startswith('"'), raw).otherwise(parsed)

    def to_field_map(record: Column) -> Column:
        values = F.zip_with(
            F.map_values(record), _extract_raw_values(line), choose_value
        )
        return F.when(
            record.isNotNull(), map_from_arrays_last_wins(F.map_keys(record), values)
        )

    return _evaluate_once(_parse_single_object(line), to_field_map)


def _extract_raw_values(line: Column) -> Column:
    """Extract the raw text of each top-level value of a valid JSON object by tracking nesting depth."""

    def make_state(
        depth: Column, offset: Column, value_start: Column, raw_values: Column
    ) -> Column:
        return F.struct(
            *map(
                Column.alias,
                (depth, offset, value_start, raw_values),
                _SCAN_STATE_FIELDS,
            )
        )

    def scan_segment(state: Column, segment: Column) -> Column:
        depth, offset, value_start, raw_values = (
            state[name] for name in _SCAN_STATE_FIELDS
        )
        delimiter = F.substring(segment, -1, 1)
        offset = offset + F.length(segment)
        raw_value = F.btrim(
            F.substring(line, value_start, offset - value_start), F.lit(" \t\r\n")
        )
        is_value_end = (depth == 1) & (value_start > 0) & delimiter.isin(",", "}")
        return make_state(
            depth
            + delimiter.isin("{", "[").cast("int")
            - delimiter.isin("}", "]").cast("int"),
            offset,
            F.when((depth == 1) & (delimiter == ":"), offset + 1).otherwise(
                value_start
            ),
            F.when(is_value_end, F.concat(raw_values, F.array(raw_value))).otherwise(
                raw_values
            ),
        )

    segments = F.regexp_extract_all(line, F.lit(_JSON_SEGMENT_PATTERN), 0)
    initial_state = make_state(*[F.lit(0)] * 3, F.array().cast("array<string>"))
    return F.aggregate(segments, initial_state, scan_segment)["texts"]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
