"""DuckDB SQL for the final results of the streaming pipeline, treating the stream as a table."""

from __future__ import annotations

from tillhouse.queries.loads_sql import (
    LATEST_COMPANIES,
    REVENUE_MEASURES,
    usd_conversion_sql,
)
from tillhouse.queries.reports_sql import DEVIATION_BASELINES
from tillhouse.queries.uploads_sql import (
    DAILY_BATCH_RUN,
    VALIDATED_UPLOADS,
    PAYLOAD_FIELDS,
    SILVER_DETAILS_BUILD,
    SILVER_PAYMENTS_BUILD,
    added_or_changed_sql,
    fact_from_silver_sql,
    is_json_object_sql,
    validate_rows_sql,
    latest_payments_sql,
    valid_payments_sql,
)

_PARSED_EVENTS = f"""
    SELECT *, {PAYLOAD_FIELDS}, if(object IS NULL, payload, NULL) AS corrupt_record
    FROM (SELECT *, if({is_json_object_sql("payload")}, payload, NULL) AS object FROM stream_records)"""


def _validate_events_sql(amount_expr: str) -> str:
    is_known_source = "source_system IN ('card_money_in', 'account_money_in')"
    return validate_rows_sql(
        f"""SELECT * REPLACE (trim(source_system, ' ') AS source_system, {amount_expr} AS amount)
            FROM ({_PARSED_EVENTS})""",
        is_detail="false",
        last_rule=f"if({is_known_source}, NULL, 'unknown_source')",
    )


VALIDATED_EVENTS = _validate_events_sql("amount")

STREAM_BRONZE_INGEST = f"""
    SELECT sequence_number, shard, arrived_at,
           strftime(arrived_at, 'year=%Y/month=%m/day=%d/hour=%H') AS partition_path,
           source_system, transaction_id, customer_id, transaction_date, currency, amount,
           company_id, company_category, update_date
    FROM ({_PARSED_EVENTS})
    SEMI JOIN (FROM ({VALIDATED_EVENTS}) WHERE failed_rules = '') USING (sequence_number)"""

STREAM_DEAD_LETTERS = f"""
    SELECT sequence_number, shard, arrived_at, payload, failed_rules
    FROM ({VALIDATED_EVENTS}) WHERE failed_rules <> ''"""

STREAM_SILVER_MERGE = latest_payments_sql(valid_payments_sql(VALIDATED_EVENTS))

DEAD_LETTER_REDRIVE = added_or_changed_sql(
    STREAM_SILVER_MERGE,
    latest_payments_sql(
        valid_payments_sql(_validate_events_sql("replace(amount, ',', '.')"))
    ),
)

BATCH_STREAM_UNIFIED_SILVER = latest_payments_sql(
    f"""SELECT *, 'batch' AS origin FROM ({SILVER_PAYMENTS_BUILD})
        UNION ALL SELECT *, 'stream' FROM ({STREAM_SILVER_MERGE})""",
    last_tie="origin",
)

STREAM_GOLD_REFRESH = f"""
    WITH unified AS MATERIALIZED ({BATCH_STREAM_UNIFIED_SILVER})
    FROM (({DAILY_BATCH_RUN})
          UNION ALL
          SELECT *, 'exec-2' FROM ({fact_from_silver_sql("FROM unified", SILVER_DETAILS_BUILD)})
          WHERE transaction_id IN (SELECT transaction_id FROM unified WHERE origin = 'stream'))
    QUALIFY etl_batch_id = max(etl_batch_id) OVER (PARTITION BY transaction_id)"""

_STRICT_VERSIONS = " UNION ALL ".join(
    valid_payments_sql(f"""FROM ({validated_sql}) WHERE company_category IS NOT NULL
            AND transaction_date[:10] BETWEEN '2024-01-01' AND update_date[:10]""")
    for validated_sql in (VALIDATED_UPLOADS, VALIDATED_EVENTS)
)

LAKE_REBUILD_FROM_BRONZE = f"""
    SELECT later.*, CASE WHEN earlier.transaction_id IS NULL THEN 'added'
                         WHEN earlier IS DISTINCT FROM later THEN 'changed'
                         ELSE 'unchanged' END AS effect
    FROM ({fact_from_silver_sql(latest_payments_sql(_STRICT_VERSIONS), SILVER_DETAILS_BUILD)}) later
    LEFT JOIN (SELECT * EXCLUDE (etl_batch_id) FROM ({STREAM_GOLD_REFRESH})) earlier
    ON earlier.transaction_id = later.transaction_id"""

STREAM_REVENUE_REFRESH = f"""
    SELECT transaction_date, company_category, {REVENUE_MEASURES}
    FROM ({usd_conversion_sql(STREAM_SILVER_MERGE)}) GROUP BY ALL"""

STREAM_ENRICHMENT = f"""
    SELECT sequence_number, source_system, transaction_id, transaction_date, company_id, currency,
           amount, company_name, region AS company_region, amount_usd
    FROM ({usd_conversion_sql(f'''
        SELECT * REPLACE (try_cast(transaction_date[:10] AS DATE) AS transaction_date,
                          try_cast(amount AS DECIMAL(18, 4)) AS amount)
        FROM ({VALIDATED_EVENTS}) WHERE length(failed_rules) = 0''')})
    LEFT JOIN ({LATEST_COMPANIES}) USING (company_id)"""

STREAM_ANOMALY_SCORING = f"""
    SELECT DISTINCT sequence_number, transaction_id, company_id, transaction_source, amount_usd,
           (amount_usd - middle)::DOUBLE / spread AS score
    FROM (SELECT *, if(source_system = 'card_money_in', 'CARD', 'ACCOUNT') AS transaction_source
          FROM ({STREAM_ENRICHMENT}))
    JOIN ({DEVIATION_BASELINES}) USING (company_id, transaction_source)
    WHERE abs(amount_usd - middle) > 10 * spread"""

STREAM_LAG_ALARM = """
    SELECT shard, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start,
           count(*) AS records, count(*) - count(read_at) AS unread,
           max(floor((epoch_us(read_at) - epoch_us(arrived_at)) / 1000))::BIGINT AS max_lag_ms,
           coalesce(max_lag_ms > 300000, false) AS alarm
    FROM (SELECT DISTINCT * FROM stream_records) GROUP BY shard, window_start"""

STREAM_QUALITY_ALARM = f"""
    SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS rows_checked,
           count(*) FILTER (failed_rules <> '') AS rows_failed,
           count(*) FILTER (failed_rules = 'corrupt') AS rows_corrupt,
           (rows_checked - rows_failed) / rows_checked AS score, score < 0.9 AS alarm
    FROM ({VALIDATED_EVENTS}) GROUP BY arrival_hour"""
