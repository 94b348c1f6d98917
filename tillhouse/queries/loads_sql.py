"""DuckDB SQL for the fact loads. Omits surrogate keys and load times, which it can't reproduce."""

from __future__ import annotations

INITIAL_WATERMARK = "TIMESTAMP '1900-01-01'"

FACT_VALUE_COLUMNS_SQL = """
    transaction_id, transaction_source, transaction_date_sk, customer_id, company_id,
    company_category, transaction_method, currency, amount, in_fee, amount_usd,
    exchange_rate_used, exchange_rate_date, update_date"""

PAYMENT_VERSIONS = """
    SELECT 'CARD' AS transaction_source, * FROM card_money_in
    UNION ALL SELECT 'ACCOUNT', * FROM account_money_in"""

PAYMENT_TIEBREAKERS = """
    transaction_source, customer_id, transaction_date, currency, amount, company_id,
    company_category"""

_LATEST_PAYMENT = f"""
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY update_date DESC, {PAYMENT_TIEBREAKERS}) = 1"""

_LATEST_DETAIL = """
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY update_date DESC, transaction_method, in_fee) = 1"""

_REJECT_REASON = """
    CASE WHEN customer_id IS NULL OR company_id IS NULL OR transaction_date IS NULL
              OR currency IS NULL OR amount IS NULL THEN 'missing_value'
         WHEN greatest(length(transaction_id), length(customer_id), length(company_id),
                       length(transaction_method)) > 50
              OR length(company_category) > 100 OR length(currency) > 3 THEN 'too_long'
         WHEN overflows THEN 'overflow' END"""

_RUN_CUTOFFS = ("2024-12-20 02:00:00", "2025-01-10 02:00:00", "infinity")


def usd_conversion_sql(payments_sql: str, rates_sql: str = "FROM currencies") -> str:
    """Build SQL that adds each payment's date key, rate, rate date, USD value and overflow flag."""
    return f"""
    WITH paid AS ({payments_sql}),
    rate_of_day AS (
        SELECT currency AS rated, paid_on, rate, quoted_at::DATE AS quoted_on
        FROM (SELECT DISTINCT currency, transaction_date::DATE AS paid_on FROM paid)
        JOIN ({rates_sql}) ON currency_from = currency AND quoted_at::DATE <= paid_on
        WHERE currency_to = 'USD'
        QUALIFY row_number() OVER (
            PARTITION BY currency, paid_on ORDER BY quoted_at DESC, rate DESC NULLS LAST) = 1
    ), rated AS (
        SELECT paid.*, strftime(transaction_date, '%Y%m%d')::INT AS transaction_date_sk,
               if(currency = 'USD', 1, rate)::DECIMAL(18, 6) AS exchange_rate_used,
               if(currency = 'USD', transaction_date::DATE, quoted_on) AS exchange_rate_date
        FROM paid LEFT JOIN rate_of_day ON rated = currency AND paid_on = transaction_date::DATE
    )
    SELECT * EXCLUDE (product), coalesce(abs(product) >= 100000000000000, false) AS overflows,
           try_cast(product AS DECIMAL(18, 4)) AS amount_usd
    FROM (SELECT *, round(amount::DECIMAL(30, 4) * exchange_rate_used, 4) AS product FROM rated)"""


_VALIDATED_PAYMENTS = f"""
    SELECT *, {_REJECT_REASON} AS reason
    FROM ({usd_conversion_sql(f'''
        SELECT payment.*, transaction_method, in_fee
        FROM (FROM ({PAYMENT_VERSIONS})
              WHERE update_date > {INITIAL_WATERMARK} AND transaction_id IS NOT NULL
              {_LATEST_PAYMENT}) payment
        LEFT JOIN (FROM money_in_extended_details WHERE update_date > {INITIAL_WATERMARK} {_LATEST_DETAIL})
        USING (transaction_id)''')})"""

CURRENT_PAYMENTS = (
    f"SELECT {FACT_VALUE_COLUMNS_SQL} FROM ({_VALIDATED_PAYMENTS}) WHERE reason IS NULL"
)

FACT_FULL_LOAD = f"SELECT *, 'run-1' AS etl_batch_id FROM ({CURRENT_PAYMENTS})"

FACT_LOAD_REJECTS = f"""
    WITH taken AS (
        SELECT transaction_source AS record_source, transaction_id, update_date
        FROM ({PAYMENT_VERSIONS}) WHERE update_date > {INITIAL_WATERMARK}
        UNION ALL
        SELECT 'DETAIL', transaction_id, update_date
        FROM money_in_extended_details WHERE update_date > {INITIAL_WATERMARK}
    )
    SELECT *, 'null_id' AS reason FROM taken WHERE transaction_id IS NULL
    UNION ALL
    SELECT transaction_source, transaction_id, update_date, reason
    FROM ({_VALIDATED_PAYMENTS}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'DETAIL', transaction_id, max(update_date), 'orphan_detail'
    FROM taken WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id HAVING bool_and(record_source = 'DETAIL')"""


def _load_run_ctes(
    run: int, cutoffs: tuple[str, ...], lookback_hours: int, changed_details_only: bool
) -> str:
    """Build the ``changes_<run>`` and ``fact_<run>`` CTEs from the previous run's fact CTE."""
    previous_cutoff = ("-infinity", *cutoffs)[run - 1]
    cutoff = cutoffs[run - 1]

    def snapshot_sql(table: str) -> str:
        return f"FROM {table} WHERE arrived_at < '{cutoff}' AND update_date > {INITIAL_WATERMARK}"

    def incremental_sql(table: str) -> str:
        watermark_sql = (
            f"SELECT greatest(max(update_date), {INITIAL_WATERMARK}) FROM {table}"
        )
        lower_bound_sql = f"({watermark_sql} WHERE arrived_at < '{previous_cutoff}') - INTERVAL {lookback_hours} HOUR"
        return f"{snapshot_sql(table)} AND update_date > {lower_bound_sql}"

    details_sql = (incremental_sql if changed_details_only else snapshot_sql)(
        "money_in_extended_details"
    )
    changed_payments_sql = f"""
        SELECT payment.*, transaction_method, in_fee
        FROM (
            SELECT transaction_id, {PAYMENT_TIEBREAKERS}, update_date, true AS was_sent FROM sent_{run}
            UNION ALL
            SELECT transaction_id, {PAYMENT_TIEBREAKERS}, update_date, false
            FROM fact_{run - 1} SEMI JOIN detailed_{run} USING (transaction_id)
            ANTI JOIN sent_{run} USING (transaction_id)
        ) payment
        LEFT JOIN ({details_sql} {_LATEST_DETAIL}) USING (transaction_id)"""
    return f"""
    sent_{run} AS MATERIALIZED (
        FROM (SELECT 'CARD' AS transaction_source, * {incremental_sql("card_money_in")}
              UNION ALL SELECT 'ACCOUNT', * {incremental_sql("account_money_in")})
        WHERE transaction_id IS NOT NULL {_LATEST_PAYMENT}
    ), detailed_{run} AS MATERIALIZED (
        SELECT DISTINCT transaction_id {incremental_sql("money_in_extended_details")}
        AND transaction_id IS NOT NULL
    ), rebuilt_{run} AS MATERIALIZED (
        SELECT *, {_REJECT_REASON} AS reason
        FROM ({usd_conversion_sql(changed_payments_sql, f"FROM currencies WHERE arrived_at < '{cutoff}'")})
    ), fact_{run} AS MATERIALIZED (
        SELECT {FACT_VALUE_COLUMNS_SQL}, transaction_date, 'run-{run}' AS etl_batch_id
        FROM rebuilt_{run} WHERE reason IS NULL
        UNION ALL BY NAME
        FROM fact_{run - 1}
        ANTI JOIN (FROM rebuilt_{run} WHERE reason IS NULL) USING (transaction_id)
    ), changes_{run} AS (
        SELECT 'run-{run}' AS etl_batch_id, transaction_id,
               CASE WHEN was_sent IS NULL THEN 'orphan'
                    WHEN reason IS NOT NULL THEN 'reject'
                    WHEN earlier.etl_batch_id IS NULL THEN 'insert'
                    WHEN was_sent THEN 'update' ELSE 'details_only' END AS action,
               earlier.transaction_date_sk AS old_date_sk, later.transaction_date_sk AS new_date_sk,
               earlier.amount_usd AS old_amount_usd, later.amount_usd AS new_amount_usd
        FROM (SELECT transaction_id FROM sent_{run} UNION FROM detailed_{run})
        LEFT JOIN rebuilt_{run} USING (transaction_id)
        LEFT JOIN fact_{run - 1} earlier USING (transaction_id)
        LEFT JOIN fact_{run} later USING (transaction_id)
    )"""


def _incremental_load_ctes(
    cutoffs: tuple[str, ...] = _RUN_CUTOFFS,
    lookback_hours: int = 0,
    changed_details_only: bool = False,
) -> str:
    """Build a WITH clause defining the final ``fact`` table and the ``changes`` from all runs."""
    runs = range(1, len(cutoffs) + 1)
    return f"""
    WITH fact_0 AS (
        SELECT {FACT_VALUE_COLUMNS_SQL}, transaction_date, '' AS etl_batch_id
        FROM ({_VALIDATED_PAYMENTS}) WHERE false
    ), {", ".join(_load_run_ctes(run, cutoffs, lookback_hours, changed_details_only) for run in runs)},
    fact AS (SELECT {FACT_VALUE_COLUMNS_SQL}, etl_batch_id FROM fact_{runs[-1]}),
    changes AS ({" UNION ALL ".join(f"FROM changes_{run}" for run in runs)})"""


FACT_INCREMENTAL_LOAD = f"{_incremental_load_ctes()} FROM fact"

FACT_DAILY_DELTA_LOAD = (
    f"{_incremental_load_ctes(('2025-01-31 02:00:00', 'infinity'))} FROM fact"
)

FACT_INCREMENTAL_CHANGED_DETAILS = (
    f"{_incremental_load_ctes(changed_details_only=True)} FROM fact"
)

FACT_LOOKBACK_LOAD = f"{_incremental_load_ctes(lookback_hours=72)} FROM fact"

FACT_MERGE_ACTIONS = f"{_incremental_load_ctes()} FROM changes"

FACT_LOAD_WATERMARKS = f"""
    WITH runs(etl_batch_id, last_run_ts, seen_before, seen_now) AS (VALUES
        ('run-1', '2024-12-20 02:00:00', '-infinity', '2024-12-20 02:00:00'),
        ('run-2', '2025-01-10 02:00:00', '2024-12-20 02:00:00', '2025-01-10 02:00:00'),
        ('run-3', '2025-02-01 02:00:00', '2025-01-10 02:00:00', 'infinity'),
        ('run-4', '2025-02-02 02:00:00', 'infinity', 'infinity')
    ), versions AS (
        SELECT 'Card_MoneyIn' AS feed, update_date, arrived_at FROM card_money_in
        UNION ALL SELECT 'Account_MoneyIn', update_date, arrived_at FROM account_money_in
        UNION ALL
        SELECT 'MoneyIn_Extended_Details', update_date, arrived_at FROM money_in_extended_details
    ), marks AS (
        SELECT *, (SELECT greatest(max(update_date), {INITIAL_WATERMARK}) FROM versions
                   WHERE feed = table_name AND arrived_at < seen_before::TIMESTAMP) AS mark_before
        FROM (SELECT *, unnest(['Card_MoneyIn', 'Account_MoneyIn', 'MoneyIn_Extended_Details'])
                        AS table_name FROM runs)
    )
    SELECT etl_batch_id, table_name, mark_before, count(update_date) AS rows_extracted,
           coalesce(max(update_date), mark_before) AS last_update_date,
           last_run_ts::TIMESTAMP AS last_run_ts
    FROM marks LEFT JOIN versions
        ON feed = table_name AND arrived_at < seen_now::TIMESTAMP AND update_date > mark_before
    GROUP BY etl_batch_id, table_name, mark_before, last_run_ts"""

FACT_REPRICE_BACKFILL = f"""{_incremental_load_ctes()}
    SELECT transaction_id, currency, transaction_date_sk, old_rate, old_rate_date, old_amount_usd,
           exchange_rate_used AS new_rate, exchange_rate_date AS new_rate_date,
           amount_usd AS new_amount_usd
    FROM ({usd_conversion_sql('''
        SELECT transaction_id, currency, amount, transaction_date, exchange_rate_used AS old_rate,
               exchange_rate_date AS old_rate_date, amount_usd AS old_amount_usd
        FROM fact_3''')})
    WHERE NOT overflows AND (old_rate IS DISTINCT FROM exchange_rate_used
                             OR old_rate_date IS DISTINCT FROM exchange_rate_date)"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN kept.{column} IS DISTINCT FROM rebuilt.{column} THEN '{column}' END"
    for column in sorted(FACT_VALUE_COLUMNS_SQL.replace(",", " ").split())
)

FACT_SOURCE_RECONCILIATION = f"""{_incremental_load_ctes()}
    SELECT transaction_id,
           CASE WHEN kept.currency IS NULL THEN 'missing'
                WHEN rebuilt.currency IS NULL THEN 'extra' ELSE 'different' END AS status,
           if(status = 'different', concat_ws(',', {_DIFFERING_COLUMNS}), NULL)
               AS differing_columns,
           kept.amount_usd AS stored_amount_usd, rebuilt.amount_usd AS rebuilt_amount_usd
    FROM fact kept FULL JOIN ({CURRENT_PAYMENTS}) rebuilt USING (transaction_id)
    WHERE concat_ws(',', {_DIFFERING_COLUMNS}) <> ''"""

REVENUE_MEASURES = """
    count(*) AS payments, count(*) - count(amount_usd) AS unpriced,
    sum(amount_usd) AS revenue_usd"""

REVENUE_SUMMARY_REFRESH = f"""{_incremental_load_ctes()},
    touched AS (
        SELECT transaction_date_sk, max(etl_batch_id) AS refreshed_by
        FROM (SELECT etl_batch_id, unnest([old_date_sk, new_date_sk]) AS transaction_date_sk
              FROM changes WHERE action NOT IN ('orphan', 'reject'))
        GROUP BY ALL
    )
    SELECT transaction_date_sk, company_category, {REVENUE_MEASURES}, refreshed_by
    FROM fact JOIN touched USING (transaction_date_sk) GROUP BY ALL"""

PAYMENT_YEARS = f"""{_incremental_load_ctes()}
    SELECT new_date_sk // 10000 AS paid_in, min(etl_batch_id) AS added_by
    FROM changes WHERE new_date_sk IS NOT NULL GROUP BY ALL"""

LATEST_COMPANIES = """
    FROM company_profiles WHERE company_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_id
        ORDER BY update_date DESC NULLS LAST, company_name, category, region) = 1"""


def _assign_tenant_sql(fact_sql: str) -> str:
    return f"""
    SELECT if(region IN ('AMER', 'EMEA', 'APAC', 'LATAM'), region, 'SHARED') AS tenant, paid.*
    FROM (SELECT {FACT_VALUE_COLUMNS_SQL} FROM ({fact_sql})) paid
    LEFT JOIN ({LATEST_COMPANIES}) USING (company_id)"""


TENANT_CONFIGURED_LOADS = _assign_tenant_sql(CURRENT_PAYMENTS)

TENANT_INCREMENTAL_DELIVERY = _assign_tenant_sql(FACT_DAILY_DELTA_LOAD)
