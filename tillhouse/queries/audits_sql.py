"""DuckDB reference SQL for the audits, excluding approximate ones."""

from __future__ import annotations

from tillhouse.queries.loads_sql import (
    INITIAL_WATERMARK,
    CURRENT_PAYMENTS,
    PAYMENT_TIEBREAKERS,
    PAYMENT_VERSIONS,
)

_ALL_FEEDS = """
    SELECT 'card_money_in' AS table_name, * FROM card_money_in
    UNION ALL BY NAME SELECT 'account_money_in' AS table_name, * FROM account_money_in
    UNION ALL BY NAME
    SELECT 'money_in_extended_details' AS table_name, * FROM money_in_extended_details"""

_FAILURE_CONDITIONS = {
    "not_null_transaction_id": "transaction_id IS NULL",
    "not_null_customer_id": "customer_id IS NULL",
    "not_null_transaction_date": "transaction_date IS NULL",
    "not_null_currency": "currency IS NULL",
    "not_null_amount": "amount IS NULL",
    "not_null_company_id": "company_id IS NULL",
    "not_null_update_date": "update_date IS NULL",
    "amount_range": "amount NOT BETWEEN 0 AND 1000000000",
    "currency_format": "NOT regexp_full_match(currency, '[A-Z]{3}')",
    "id_width": "greatest(length(transaction_id), length(customer_id), length(company_id)) > 50",
    "category_width": "length(company_category) > 100",
    "paid_before_update": "(transaction_date <= update_date) IS NOT TRUE",
}

QUALITY_RULE_RESULTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS rows_checked,
               count(*) FILTER ({condition}) AS rows_failed,
               (rows_checked - rows_failed) / nullif(rows_checked, 0) AS pass_share
        FROM {table}"""
    for table in ("card_money_in", "account_money_in")
    for rule, condition in _FAILURE_CONDITIONS.items()
)

QUALITY_REFERENCE_CHECK = f"""
    WITH fact AS ({CURRENT_PAYMENTS}),
    broken(dimension, missing_value, transaction_id) AS (
        SELECT 'customer', customer_id, transaction_id
        FROM fact ANTI JOIN customer_profiles USING (customer_id)
        UNION ALL SELECT 'company', company_id, transaction_id
        FROM fact ANTI JOIN company_profiles USING (company_id)
        UNION ALL SELECT 'currency', currency, transaction_id
        FROM fact ANTI JOIN lookup_codes ON code = currency AND code_set = 'CURRENCY'
        UNION ALL SELECT 'date', transaction_date_sk::VARCHAR, transaction_id
        FROM fact WHERE transaction_date_sk NOT BETWEEN 20240101 AND 20251231
    )
    SELECT dimension, missing_value, count(*) AS payments,
           min(transaction_id) AS first_transaction_id
    FROM broken GROUP BY ALL"""

QUALITY_KEY_UNIQUENESS = f"""
    SELECT table_name, transaction_id, update_date, count(*) AS row_count,
           count(DISTINCT content) AS variants, variants > 1 AS is_conflict
    FROM (SELECT * EXCLUDE (arrived_at) FROM ({_ALL_FEEDS})) content
    WHERE transaction_id IS NOT NULL AND update_date IS NOT NULL
    GROUP BY table_name, transaction_id, update_date HAVING row_count > 1"""

WATERMARK_MISSED_ROWS = f"""
    SELECT table_name, transaction_id, update_date, arrived_at, run_at,
           greatest({INITIAL_WATERMARK}, max(update_date) OVER (
               PARTITION BY table_name ORDER BY run_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)) AS mark
    FROM (SELECT *, date_trunc('day', arrived_at - INTERVAL 2 HOUR) + INTERVAL 26 HOUR AS run_at
          FROM ({_ALL_FEEDS}))
    QUALIFY update_date IS NULL OR update_date <= mark"""

LOOKBACK_SIZING = f"""
    SELECT table_name, lookback_hours,
           count(*) FILTER (update_date > greatest(mark - to_hours(lookback_hours), {INITIAL_WATERMARK}))
               AS rows_caught,
           count(*) AS rows_missed,
           count(*) FILTER (update_date IS NULL OR update_date <= {INITIAL_WATERMARK}) AS undated,
           rows_caught / rows_missed AS caught_share
    FROM (SELECT *, unnest([1, 6, 24, 72, 168, 720]) AS lookback_hours
          FROM ({WATERMARK_MISSED_ROWS}))
    GROUP BY table_name, lookback_hours"""

CROSS_FEED_CONFLICTS = f"""
    WITH latest AS (
        SELECT *, to_json([customer_id, company_id, currency, amount::VARCHAR,
                           transaction_date::DATE::VARCHAR]) AS content
        FROM ({PAYMENT_VERSIONS}) WHERE update_date > {INITIAL_WATERMARK}
        QUALIFY row_number() OVER (
            PARTITION BY transaction_source, transaction_id
            ORDER BY update_date DESC, {PAYMENT_TIEBREAKERS}) = 1
    )
    SELECT transaction_id, card.update_date AS card_update_date,
           account.update_date AS account_update_date,
           card.amount AS card_amount, account.amount AS account_amount,
           if(card.update_date > account.update_date, 'CARD', 'ACCOUNT') AS winning_source,
           card.content = account.content AS same_payment
    FROM latest card JOIN latest account USING (transaction_id)
    WHERE card.transaction_source = 'CARD' AND account.transaction_source = 'ACCOUNT'"""

ORPHAN_DETAILS_AGING = f"""
    SELECT transaction_id, if(payment_arrived_at IS NULL, 'open', 'resolved') AS status,
           detail_rows, detail_arrived_at, payment_arrived_at,
           (epoch_us(coalesce(payment_arrived_at, (SELECT max(arrived_at) FROM ({_ALL_FEEDS}))))
            - epoch_us(detail_arrived_at)) // 1000000 AS wait_seconds
    FROM (SELECT transaction_id, count(*) AS detail_rows, min(arrived_at) AS detail_arrived_at
          FROM money_in_extended_details WHERE transaction_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT transaction_id, min(arrived_at) AS payment_arrived_at
               FROM ({PAYMENT_VERSIONS}) GROUP BY ALL) USING (transaction_id)
    WHERE payment_arrived_at IS NULL OR payment_arrived_at > detail_arrived_at"""

PAYMENT_VERSION_HISTORY = f"""
    SELECT transaction_id, (row_number() OVER history)::INT AS version_no,
           update_date AS valid_from, lead(update_date) OVER history AS valid_to,
           valid_to IS NULL AS is_current,
           transaction_source, transaction_date, currency, amount, company_category
    FROM (FROM ({PAYMENT_VERSIONS}) WHERE transaction_id IS NOT NULL AND update_date IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY transaction_id, update_date ORDER BY {PAYMENT_TIEBREAKERS}) = 1)
    WINDOW history AS (PARTITION BY transaction_id ORDER BY update_date)"""

RATE_COVERAGE_AUDIT = f"""
    SELECT *, (strptime(transaction_date_sk::VARCHAR, '%Y%m%d')::DATE - exchange_rate_date)::INT
                  AS rate_age_days,
           CASE WHEN exchange_rate_used IS NULL THEN 'unpriced'
                WHEN rate_age_days = 0 THEN 'same_day'
                WHEN rate_age_days <= 7 THEN 'carried' ELSE 'stale' END AS coverage
    FROM (SELECT currency, transaction_date_sk, count(*) AS payments, sum(amount) AS amount_total,
                 exchange_rate_used, exchange_rate_date
          FROM ({CURRENT_PAYMENTS}) WHERE currency <> 'USD' GROUP BY ALL)"""
