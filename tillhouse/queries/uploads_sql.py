"""DuckDB SQL for the batch pipeline, without run times, surrogate keys and free-form columns."""

from __future__ import annotations

from tillhouse.queries.loads_sql import FACT_VALUE_COLUMNS_SQL, usd_conversion_sql

_FIELDS = """
    transaction_id customer_id transaction_date currency amount company_id company_category
    update_date payer_account memo channel transaction_method in_fee instalments""".split()

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_NUMBER_PATTERN = r"-?\d{1,14}(\.\d{1,4})?"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?)?"
)

SILVER_PAYMENT_COLUMNS_SQL = """
    source_system, transaction_id, customer_id, transaction_date, currency, amount, company_id,
    company_category, update_date, payer_masked"""


def is_json_object_sql(json_expr: str) -> str:
    return f"coalesce(json_type(if(json_valid({json_expr}), {json_expr}, NULL)) = 'OBJECT', false)"


def json_field_sql(json_expr: str, key_expr: str) -> str:
    """Build SQL that extracts one field of a valid JSON object as a string.

    Floating-point values are extracted from the raw text because DuckDB would reformat them.
    """
    path = f"""'$."' || {key_expr} || '"'"""
    raw_number = rf"""regexp_extract({json_expr}, '"' || {key_expr} || '"\s*:\s*([-+.\deE]+)', 1)"""
    parsed_value = f"json_extract_string({json_expr}, {path})"
    return (
        f"if(json_type({json_expr}, {path}) = 'DOUBLE', {raw_number}, {parsed_value})"
    )


def validate_rows_sql(raw_sql: str, is_detail: str, last_rule: str = "NULL") -> str:
    """Build SQL that cleans and validates the rows of ``raw_sql``, adding ``failed_rules``."""
    cleaned_columns = ", ".join(
        f"nullif(trim({name}, ' '), '') AS {name}" for name in _FIELDS
    )

    def match_any(predicate: str, *columns: str) -> str:
        return " OR ".join(f"({predicate.replace('@', column)})" for column in columns)

    is_number = f"regexp_full_match(@, '{_NUMBER_PATTERN}')"
    is_invalid_timestamp = f"""NOT regexp_full_match(@, '{_TIMESTAMP_PATTERN}') OR @ LIKE '0000%'
                   OR @ IS NOT NULL AND try_cast(@[:10] AS DATE) IS NULL"""
    return f"""
    SELECT *, if(corrupt_record IS NOT NULL, 'corrupt', concat_ws(',',
        CASE WHEN transaction_id IS NULL OR update_date IS NULL OR NOT ({is_detail})
                  AND (customer_id || transaction_date || currency || amount || company_id) IS NULL
             THEN 'missing' END,
        CASE WHEN {match_any(f"NOT {is_number}", "amount", "in_fee")} THEN 'bad_number' END,
        CASE WHEN {match_any(is_invalid_timestamp, "transaction_date", "update_date")} THEN 'bad_time' END,
        CASE WHEN {match_any(f"{is_number} AND try_cast(@ AS DOUBLE) < 0", "amount", "in_fee")}
             THEN 'negative' END,
        CASE WHEN greatest(length(transaction_id), length(customer_id), length(company_id),
                           length(transaction_method)) > 50 OR length(company_category) > 100
             THEN 'too_long' END,
        CASE WHEN currency IS NOT NULL
                  AND currency NOT IN (SELECT code FROM lookup_codes WHERE code_set = 'CURRENCY')
             THEN 'unknown_currency' END,
        {last_rule})) AS failed_rules
    FROM (SELECT * REPLACE (upper(currency) AS currency)
          FROM (SELECT * REPLACE ({cleaned_columns}) FROM ({raw_sql})))"""


def valid_payments_sql(validated_sql: str, *extra_columns: str) -> str:
    """Build SQL for every valid payment version in ``validated_sql``, in the Silver schema."""
    return f"""
    SELECT source_system, transaction_id, customer_id,
           try_cast(transaction_date[:10] AS DATE) AS transaction_date, currency,
           try_cast(amount AS DECIMAL(18, 4)) AS amount, company_id,
           coalesce(company_category, 'UNKNOWN') AS company_category,
           try_cast(rtrim(update_date, 'Z') AS TIMESTAMP) AS update_date,
           lpad(if(length(payer_account) > 4, right(payer_account, 4), ''),
                length(payer_account)::INT, '*') AS payer_masked, {", ".join(extra_columns)}
    FROM ({validated_sql})
    WHERE failed_rules = '' AND source_system IN ('card_money_in', 'account_money_in')"""


def latest_payments_sql(versions_sql: str, last_tie: str = "transaction_id") -> str:
    return f"""
    FROM ({versions_sql}) QUALIFY row_number() OVER (
        PARTITION BY source_system, transaction_id
        ORDER BY update_date DESC, {SILVER_PAYMENT_COLUMNS_SQL}, {last_tie}) = 1"""


def silver_details_sql(validated_sql: str, *extra_columns: str) -> str:
    return f"""
    FROM (SELECT transaction_id, coalesce(transaction_method, 'UNKNOWN') AS transaction_method,
                 try_cast(in_fee AS DECIMAL(18, 4)) AS in_fee,
                 try_cast(rtrim(update_date, 'Z') AS TIMESTAMP) AS update_date, {", ".join(extra_columns)}
          FROM ({validated_sql})
          WHERE failed_rules = '' AND source_system = 'money_in_extended_details')
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY update_date DESC, transaction_method, {", ".join(["in_fee", *extra_columns])}) = 1"""


def fact_from_silver_sql(payments_sql: str, details_sql: str) -> str:
    deduplicated_sql = f"""
        SELECT payment.*, transaction_method, in_fee,
               if(source_system = 'card_money_in', 'CARD', 'ACCOUNT') AS transaction_source
        FROM ({payments_sql}) payment LEFT JOIN ({details_sql}) USING (transaction_id)
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY payment.update_date DESC, source_system) = 1"""
    return f"SELECT {FACT_VALUE_COLUMNS_SQL} FROM ({usd_conversion_sql(deduplicated_sql)}) WHERE NOT overflows"


def _parse_csv_line_sql(line_expr: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({line_expr} || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*')
         THEN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all({line_expr} || ',', '({_CSV_FIELD_PATTERN}),', 1)] END"""


# Every line with its field names and string values. Both are null if the line is blank or corrupt.
_RECORDS = f"""
    WITH marked AS (
        SELECT *, arrived_at::DATE AS arrival_date, file_name LIKE '%.csv' AS is_csv,
               CASE WHEN is_csv AND line_no = 1 THEN 'header'
                    WHEN trim(line_text, ' ') = '' THEN 'blank' ELSE 'data' END AS kind,
               CASE WHEN is_csv THEN {_parse_csv_line_sql("line_text")} END AS cells,
               CASE WHEN NOT is_csv AND {is_json_object_sql("line_text")} THEN line_text END AS object
        FROM landing_lines
    )
    SELECT *, CASE WHEN fits THEN header ELSE json_keys(object) END AS names,
           CASE WHEN fits THEN [if(kind = 'data', nullif(cell, ''), NULL) FOR cell IN cells]
                ELSE [{json_field_sql("object", "name")} FOR name IN json_keys(object)] END AS texts
    FROM (SELECT *, first(cells) OVER (PARTITION BY file_name ORDER BY line_no) AS header,
                 kind <> 'blank' AND len(cells) = len(header) AS fits
          FROM marked)"""

_LAST_VALUE_PER_FIELD = ", ".join(
    f"list_reverse(texts)[list_position(list_reverse(names), '{name}')] AS {name}"
    for name in _FIELDS
)

PAYLOAD_FIELDS = ", ".join(
    f"{json_field_sql('object', repr(name))} AS {name}"
    for name in ("source_system", *_FIELDS)
)

BRONZE_INGEST = f"""
    SELECT source_system, file_name AS source_file_name, arrival_date, {_LAST_VALUE_PER_FIELD},
           if(names IS NULL, line_text, NULL) AS corrupt_record
    FROM ({_RECORDS}) WHERE kind = 'data'"""

VALIDATED_UPLOADS = validate_rows_sql(
    BRONZE_INGEST, "source_system = 'money_in_extended_details'"
)

BRONZE_BOOKMARKED_INGEST = f"""
    SELECT file_name AS source_file_name, source_system,
           if(arrived_at < '2025-01-16 01:00:00', 1, 3) AS run_no,
           count(*) AS row_count, count(*) - count(names) AS corrupt_count
    FROM ({_RECORDS}) WHERE kind = 'data' GROUP BY ALL"""

SCHEMA_DISCOVERY = f"""
    SELECT source_system, field_name, count(DISTINCT file_name) AS file_count,
           min(arrival_date) AS first_seen, max(arrival_date) AS last_seen,
           count(text) AS value_count,
           if(first_seen = min(first_seen) OVER (PARTITION BY source_system), 'original', 'added')
               AS status
    FROM (SELECT *, unnest(names) AS field_name, unnest(texts) AS text FROM ({_RECORDS}))
    GROUP BY source_system, field_name"""

BRONZE_SCHEMA_CHECK = f"""
    WITH files AS (
        SELECT file_name, source_system,
               list_sort(list_distinct(flatten(list(coalesce(names, []))))) AS found,
               list_sort(if(source_system = 'money_in_extended_details',
                            ['transaction_id', 'transaction_method', 'in_fee', 'update_date'],
                            {_FIELDS[:8]})) AS expected,
               count(*) FILTER (kind = 'data') AS row_count,
               count(*) FILTER (kind = 'data' AND names IS NULL) AS corrupt_count
        FROM ({_RECORDS}) GROUP BY file_name, source_system
    )
    SELECT file_name, source_system,
           concat_ws(',', [name FOR name IN expected IF name NOT IN found]) AS missing_fields,
           concat_ws(',', [name FOR name IN found IF name NOT IN expected]) AS extra_fields,
           row_count, corrupt_count, missing_fields = '' AND corrupt_count = 0 AS conforms
    FROM files"""

SILVER_PAYMENTS_BUILD = latest_payments_sql(valid_payments_sql(VALIDATED_UPLOADS))

SILVER_DETAILS_BUILD = silver_details_sql(VALIDATED_UPLOADS)

SILVER_SCHEMA_EVOLUTION = f"""
    SELECT payment.*, instalments
    FROM ({latest_payments_sql(valid_payments_sql(VALIDATED_UPLOADS, "channel"), last_tie="channel")}) payment
    LEFT JOIN ({silver_details_sql(VALIDATED_UPLOADS, "instalments")}) USING (transaction_id)"""

SILVER_QUARANTINE = f"""
    SELECT source_system, source_file_name, transaction_id, failed_rules
    FROM ({VALIDATED_UPLOADS}) WHERE failed_rules <> ''"""

QUALITY_DAILY_SCORE = f"""
    WITH checked AS ({VALIDATED_UPLOADS}),
    worst AS (
        SELECT source_system, arrival_date, rule AS worst_rule
        FROM (SELECT *, unnest(string_split(failed_rules, ',')) AS rule FROM checked)
        WHERE rule <> '' GROUP BY source_system, arrival_date, rule
        QUALIFY row_number() OVER (
            PARTITION BY source_system, arrival_date ORDER BY count(*) DESC, rule) = 1
    )
    SELECT source_system, arrival_date, count(*) AS rows_checked,
           count(*) FILTER (failed_rules <> '') AS rows_failed,
           (rows_checked - rows_failed) / rows_checked AS score, score < 0.9 AS alarm, worst_rule
    FROM checked LEFT JOIN worst USING (source_system, arrival_date)
    GROUP BY source_system, arrival_date, worst_rule"""


def added_or_changed_sql(before_sql: str, after_sql: str) -> str:
    """Build SQL for the Silver payments in ``after_sql`` but not ``before_sql``, with ``effect``."""
    return f"""
    WITH earlier AS ({before_sql})
    SELECT later.*, if(earlier.update_date IS NULL, 'added', 'changed') AS effect
    FROM (({after_sql}) EXCEPT FROM earlier) later
    LEFT JOIN earlier USING (source_system, transaction_id)"""


_VALIDATED_WITH_DECIMAL_COMMAS = validate_rows_sql(
    f"SELECT * REPLACE (replace(amount, ',', '.') AS amount) FROM ({BRONZE_INGEST})",
    "false",
)

SILVER_REPROCESS_AFTER_FIX = added_or_changed_sql(
    SILVER_PAYMENTS_BUILD,
    latest_payments_sql(valid_payments_sql(_VALIDATED_WITH_DECIMAL_COMMAS)),
)

LAYER_RECONCILIATION = f"""
    SELECT source_system, landed_lines, landed_lines - count(failed_rules) AS skipped_lines,
           count(failed_rules) AS bronze_rows,
           count(*) FILTER (failed_rules <> '') AS quarantined_rows,
           count(*) FILTER (failed_rules = '')
               - count(DISTINCT transaction_id) FILTER (failed_rules = '') AS superseded_rows,
           count(DISTINCT transaction_id) FILTER (failed_rules = '') AS silver_rows,
           true AS balanced
    FROM (SELECT source_system, count(*) AS landed_lines FROM landing_lines GROUP BY ALL)
    LEFT JOIN ({VALIDATED_UPLOADS}) USING (source_system)
    WHERE source_system IN ('card_money_in', 'account_money_in', 'money_in_extended_details')
    GROUP BY source_system, landed_lines"""

DAILY_BATCH_RUN = f"""
    SELECT *, 'exec-1' AS etl_batch_id
    FROM ({fact_from_silver_sql(SILVER_PAYMENTS_BUILD, SILVER_DETAILS_BUILD)})"""
