"""DuckDB SQL for the star schema. Omits surrogate keys, which it can't reproduce."""

from __future__ import annotations

from tillhouse.queries.loads_sql import (
    CURRENT_PAYMENTS,
    FACT_INCREMENTAL_LOAD,
    LATEST_COMPANIES,
    PAYMENT_VERSIONS,
    REVENUE_MEASURES,
    REVENUE_SUMMARY_REFRESH,
    PAYMENT_YEARS,
)

_PROFILE_TIEBREAKERS = "full_name, email, phone, birth_date, segment, region"

_CUSTOMER_ATTRIBUTES = """
    customer_id, coalesce(segment, 'UNKNOWN') AS segment, coalesce(region, 'UNKNOWN') AS region,
    year(birth_date)::INT AS birth_year, update_date"""

LATEST_CUSTOMERS = f"""
    FROM customer_profiles WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY update_date DESC NULLS LAST, {_PROFILE_TIEBREAKERS}) = 1"""

# Closure table of lookup categories: each (category, ancestor) pair, including the category
# itself, with the path from ancestor to category.
CATEGORY_ANCESTORS = """
    WITH RECURSIVE categories AS (FROM lookup_codes WHERE code_set = 'CATEGORY'),
    climb AS (
        SELECT code AS category, code AS ancestor, parent_code AS above, [code] AS path
        FROM categories
        UNION ALL
        SELECT category, code, parent_code, list_prepend(code, path)
        FROM climb JOIN categories ON code = above WHERE NOT list_contains(path, code)
    )
    FROM climb"""

DIM_DATE_BUILD = """
    SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d::DATE AS full_date,
           year(d)::SMALLINT AS year, quarter(d)::SMALLINT AS quarter, month(d)::SMALLINT AS month,
           monthname(d) AS month_name, weekofyear(d)::SMALLINT AS week_of_year,
           day(d)::SMALLINT AS day_of_month, isodow(d)::SMALLINT AS day_of_week,
           dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend,
           strftime(d, '%Y-%m-%d') IN (SELECT code FROM lookup_codes WHERE code_set = 'HOLIDAY')
               AS is_holiday
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) days(d)"""

DIM_CUSTOMER_BUILD = f"SELECT {_CUSTOMER_ATTRIBUTES} FROM ({LATEST_CUSTOMERS})"

DIM_CUSTOMER_UPSERT = f"""
    SELECT {_CUSTOMER_ATTRIBUTES}, inserted_by, delivery AS written_by
    FROM (SELECT *, min(delivery) OVER (PARTITION BY customer_id) AS inserted_by
          FROM (SELECT *, CASE WHEN arrived_at < '2024-12-20 02:00:00' THEN 'run-1'
                               WHEN arrived_at < '2025-01-10 02:00:00' THEN 'run-2'
                               ELSE 'run-3' END AS delivery
                FROM customer_profiles WHERE customer_id IS NOT NULL)
          QUALIFY row_number() OVER (
              PARTITION BY customer_id
              ORDER BY update_date DESC NULLS LAST, delivery, {_PROFILE_TIEBREAKERS}) = 1)"""

DIM_COMPANY_BUILD = f"""
    SELECT company_id, company_name, region, category, ancestor AS top_category,
           array_to_string(path, ' > ') AS category_path, len(path)::INT AS category_depth
    FROM ({LATEST_COMPANIES})
    LEFT JOIN (FROM ({CATEGORY_ANCESTORS}) WHERE above IS NULL) USING (category)"""

DIM_CURRENCY_BUILD = f"""
    WITH listed AS (FROM lookup_codes WHERE code_set = 'CURRENCY'),
    used AS (SELECT DISTINCT currency FROM ({PAYMENT_VERSIONS}) WHERE currency IS NOT NULL)
    SELECT currency, code_name AS currency_name, parent_code AS currency_region,
           code IS NOT NULL AS is_listed, currency IN (FROM used) AS is_used
    FROM (FROM used UNION SELECT code FROM listed
          UNION SELECT currency_from FROM currencies UNION SELECT currency_to FROM currencies)
    LEFT JOIN listed ON code = currency
    WHERE length(currency) <= 3"""

GOLD_STAR_BUILD = f"""
    SELECT transaction_id, transaction_source, transaction_date_sk, amount_usd,
           week_of_year, is_weekend, is_holiday, segment, customer.region AS customer_region,
           company_name, top_category, company.region AS company_region,
           currency_name, currency_region
    FROM ({CURRENT_PAYMENTS})
    LEFT JOIN ({DIM_DATE_BUILD}) ON date_sk = transaction_date_sk
    LEFT JOIN ({DIM_CUSTOMER_BUILD}) customer USING (customer_id)
    LEFT JOIN ({DIM_COMPANY_BUILD}) company USING (company_id)
    LEFT JOIN ({DIM_CURRENCY_BUILD}) USING (currency)"""

SERVING_TABLE_LOAD = f"""
    SELECT customer_id, segment, {REVENUE_MEASURES},
           min(transaction_date_sk) AS first_date_sk, max(transaction_date_sk) AS last_date_sk
    FROM ({CURRENT_PAYMENTS}) LEFT JOIN ({DIM_CUSTOMER_BUILD}) USING (customer_id) GROUP BY ALL"""

WAREHOUSE_NIGHTLY_RUN = f"""
    WITH calendar AS (
        SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d::DATE AS full_date,
               weekofyear(d)::SMALLINT AS week_of_year,
               strftime(d, '%Y-%m-%d') IN (SELECT code FROM lookup_codes WHERE code_set = 'HOLIDAY')
                   AS is_holiday, added_by
        FROM (SELECT added_by, unnest(generate_series(
                  make_date(paid_in, 1, 1), make_date(paid_in, 12, 31), INTERVAL 1 DAY)) AS d
              FROM ({PAYMENT_YEARS}))
    ), paid AS (
        SELECT transaction_date_sk AS date_sk, count(*) AS payments, count(segment) AS known
        FROM ({FACT_INCREMENTAL_LOAD}) LEFT JOIN ({DIM_CUSTOMER_BUILD}) USING (customer_id)
        GROUP BY ALL
    ), summary AS (
        SELECT transaction_date_sk AS date_sk, sum(unpriced)::BIGINT AS unpriced,
               sum(revenue_usd) AS revenue_usd, refreshed_by
        FROM ({REVENUE_SUMMARY_REFRESH}) GROUP BY ALL
    )
    SELECT calendar.*, coalesce(payments, 0) AS payments,
           coalesce(payments - known, 0) AS without_customer, coalesce(unpriced, 0) AS unpriced,
           revenue_usd, refreshed_by
    FROM calendar LEFT JOIN paid USING (date_sk) LEFT JOIN summary USING (date_sk)"""

SERVING_INCREMENTAL_REFRESH = (
    f"SELECT * EXCLUDE (etl_batch_id) FROM ({FACT_INCREMENTAL_LOAD})"
)

HOT_COLD_HISTORY_SQL = f"""
    SELECT company_id, count(*) FILTER (paid_in = 202412) AS december_payments,
           count(*) FILTER (paid_in = 202501) AS january_payments,
           coalesce(sum(amount_usd) FILTER (paid_in = 202412), 0) AS december_usd,
           coalesce(sum(amount_usd) FILTER (paid_in = 202501), 0) AS january_usd,
           if(december_usd > 0, (january_usd - december_usd)::DOUBLE / december_usd, NULL) AS growth
    FROM (SELECT *, transaction_date_sk // 100 AS paid_in FROM ({CURRENT_PAYMENTS}))
    WHERE paid_in IN (202412, 202501) GROUP BY company_id"""

FACT_DATE_SOURCE_SLICE = f"""
    FROM ({CURRENT_PAYMENTS})
    WHERE transaction_date_sk BETWEEN 20241228 AND 20250103 AND transaction_source = 'CARD'"""
