"""DuckDB SQL for the reports that have exact results."""

from __future__ import annotations

from tillhouse.queries.loads_sql import (
    CURRENT_PAYMENTS,
    PAYMENT_VERSIONS,
    REVENUE_MEASURES,
    usd_conversion_sql,
)
from tillhouse.queries.star_sql import (
    CATEGORY_ANCESTORS,
    DIM_CURRENCY_BUILD,
    DIM_CUSTOMER_BUILD,
    DIM_DATE_BUILD,
)

USD_CONVERSION_ASOF = f"""
    SELECT transaction_source, transaction_id, update_date,
           transaction_date::DATE AS transaction_day, currency, amount,
           exchange_rate_used, exchange_rate_date, amount_usd
    FROM ({usd_conversion_sql(PAYMENT_VERSIONS)})"""

DAILY_REVENUE_BY_CATEGORY = f"""
    SELECT transaction_date_sk, company_category, {REVENUE_MEASURES}
    FROM ({CURRENT_PAYMENTS}) GROUP BY ALL"""

_FEEDS_AT_CLOSE = ", ".join(
    f"{feed} AS (FROM main.{feed} WHERE arrived_at < '2025-01-01 02:00:00')"
    for feed in (
        "card_money_in",
        "account_money_in",
        "money_in_extended_details",
        "currencies",
    )
)

REVENUE_RESTATEMENTS = f"""
    SELECT transaction_date_sk, company_category,
           count(*) FILTER (at_close) AS reported_payments,
           count(*) FILTER (NOT at_close) AS current_payments,
           coalesce(sum(amount_usd) FILTER (at_close), 0) AS reported_usd,
           coalesce(sum(amount_usd) FILTER (NOT at_close), 0) AS current_usd,
           current_usd - reported_usd AS change_usd
    FROM ((WITH {_FEEDS_AT_CLOSE} SELECT *, true AS at_close FROM ({CURRENT_PAYMENTS}))
          UNION ALL SELECT *, false FROM ({CURRENT_PAYMENTS}))
    WHERE transaction_date_sk < 20250101
    GROUP BY transaction_date_sk, company_category
    HAVING reported_payments <> current_payments OR change_usd <> 0"""

STAR_REVENUE_ROLLUP = f"""
    WITH labelled AS (
        SELECT coalesce(year || '-Q' || quarter, 'UNKNOWN') AS quarter_label,
               coalesce(strftime(full_date, '%Y-%m'), 'UNKNOWN') AS month_label,
               coalesce(segment, 'UNKNOWN') AS segment,
               coalesce(currency_region, 'UNKNOWN') AS currency_region, amount_usd
        FROM ({CURRENT_PAYMENTS})
        LEFT JOIN ({DIM_DATE_BUILD}) ON date_sk = transaction_date_sk
        LEFT JOIN ({DIM_CUSTOMER_BUILD}) USING (customer_id)
        LEFT JOIN ({DIM_CURRENCY_BUILD}) USING (currency)
    )
    SELECT (4 - bit_count(grouping(quarter_label, month_label, segment, currency_region)))::INT
               AS depth,
           quarter_label, month_label, segment, currency_region, {REVENUE_MEASURES}
    FROM labelled GROUP BY ROLLUP (quarter_label, month_label, segment, currency_region)
    HAVING count(*) > 0"""

CATEGORY_REVENUE_ROLLUP = f"""
    SELECT ancestor AS category, above AS parent_category,
           count(transaction_id) FILTER (len(path) = 1) AS own_payments,
           coalesce(sum(amount_usd) FILTER (len(path) = 1), 0) AS own_usd,
           count(transaction_id) AS total_payments, coalesce(sum(amount_usd), 0) AS total_usd
    FROM ({CATEGORY_ANCESTORS}) LEFT JOIN ({CURRENT_PAYMENTS}) ON company_category = category
    GROUP BY ancestor, above"""

CALENDAR_REVENUE_TREND = f"""
    WITH days AS (
        SELECT transaction_source, full_date, week_of_year, is_weekend, is_holiday,
               count(transaction_id) AS payments, coalesce(sum(amount_usd), 0) AS revenue_usd
        FROM (SELECT *, date_sk AS transaction_date_sk,
                     unnest(['CARD', 'ACCOUNT']) AS transaction_source FROM ({DIM_DATE_BUILD}))
        LEFT JOIN ({CURRENT_PAYMENTS}) USING (transaction_source, transaction_date_sk)
        GROUP BY ALL
    )
    SELECT *,
           sum(revenue_usd) OVER (PARTITION BY transaction_source ORDER BY full_date
                                  ROWS 6 PRECEDING) AS revenue_7d_usd,
           sum(revenue_usd) OVER (PARTITION BY transaction_source, date_trunc('month', full_date)
                                  ORDER BY full_date) AS month_to_date_usd
    FROM days QUALIFY full_date BETWEEN '2024-12-01' AND '2025-01-31'"""

FEES_BY_METHOD = f"""
    SELECT transaction_source, transaction_method, currency, count(*) AS payments,
           count(in_fee) AS payments_with_fee, sum(in_fee) AS fee_total,
           sum(amount) FILTER (in_fee IS NOT NULL) AS amount_total,
           fee_total::DOUBLE / nullif(amount_total, 0) AS fee_rate
    FROM ({CURRENT_PAYMENTS}) GROUP BY transaction_source, transaction_method, currency"""

LEADING_CUSTOMERS_BY_COMPANY = f"""
    WITH spending AS (
        SELECT company_id, customer_id, count(*) AS payments, sum(amount_usd) AS revenue_usd,
               sum(revenue_usd) OVER (PARTITION BY company_id) AS company_usd,
               row_number() OVER (PARTITION BY company_id ORDER BY revenue_usd DESC, customer_id)
                   AS place
        FROM ({CURRENT_PAYMENTS}) WHERE amount_usd IS NOT NULL GROUP BY company_id, customer_id
    )
    SELECT company_id, place::INT AS place, customer_id, segment, payments, revenue_usd,
           if(company_usd > 0, revenue_usd::DOUBLE / company_usd, NULL) AS revenue_share
    FROM spending LEFT JOIN ({DIM_CUSTOMER_BUILD}) USING (customer_id) WHERE place <= 10"""

DEVIATION_BASELINES = f"""
    SELECT company_id, transaction_source, middle, median(abs(usd - middle)) AS spread
    FROM (SELECT *, amount_usd::DECIMAL(30, 6) AS usd,
                 median(usd) OVER (PARTITION BY company_id, transaction_source) AS middle
          FROM ({CURRENT_PAYMENTS}) WHERE amount_usd IS NOT NULL)
    GROUP BY ALL HAVING count(*) >= 10 AND spread > 0"""

TRANSACTION_ANOMALIES = f"""
    SELECT transaction_id, company_id, transaction_source, amount_usd,
           middle::DOUBLE AS median_usd, spread::DOUBLE AS mad_usd,
           (amount_usd - middle)::DOUBLE / spread AS score
    FROM ({CURRENT_PAYMENTS}) JOIN ({DEVIATION_BASELINES}) USING (company_id, transaction_source)
    WHERE abs(amount_usd - middle) > 10 * spread"""
