"""DuckDB reference SQL for the access control queries.

Tokens depend on a secret, so each token column holds the underlying cleartext value instead.
"""

from __future__ import annotations

from tillhouse.queries.loads_sql import (
    CURRENT_PAYMENTS,
    LATEST_COMPANIES,
    REVENUE_MEASURES,
)
from tillhouse.queries.star_sql import LATEST_CUSTOMERS
from tillhouse.queries.uploads_sql import (
    BRONZE_INGEST,
    DAILY_BATCH_RUN,
    SILVER_PAYMENTS_BUILD,
)

SILVER_CUSTOMERS_CLEARTEXT = """
    WITH cleaned AS (
        SELECT nullif(trim(customer_id, ' '), '') AS customer_id,
               nullif(trim(full_name, ' '), '') AS name_token,
               lower(nullif(trim(email, ' '), '')) AS email_token,
               nullif(trim(phone, ' '), '') AS phone_token, birth_date AS birth_token,
               nullif(trim(segment, ' '), '') AS segment, nullif(trim(region, ' '), '') AS region,
               update_date
        FROM customer_profiles
    )
    SELECT * REPLACE (coalesce(segment, 'UNKNOWN') AS segment,
                      coalesce(region, 'UNKNOWN') AS region)
    FROM (FROM cleaned WHERE customer_id IS NOT NULL AND update_date IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY customer_id ORDER BY update_date DESC,
              name_token, email_token, phone_token, birth_token, segment, region) = 1)"""

SCIENTIST_VIEW_CLEARTEXT = f"""
    SELECT source_system, transaction_id, customer_id AS customer_token,
           lower(nullif(trim(email, ' '), '')) AS email_token,
           transaction_date, currency, amount, segment, region
    FROM ({SILVER_PAYMENTS_BUILD}) LEFT JOIN ({LATEST_CUSTOMERS}) USING (customer_id)"""

ANALYST_MASKED_VIEW = f"""
    SELECT customer_id,
           rpad(if(length(full_name) > 1, full_name[1], ''), length(full_name)::INT, '*')
               AS full_name,
           lpad(regexp_extract(email, '@[^@]*$'), length(email)::INT, '*') AS email,
           lpad(if(length(phone) > 4, right(phone, 4), ''), length(phone)::INT, '*') AS phone,
           year(birth_date)::INT AS birth_year, segment, region
    FROM ({LATEST_CUSTOMERS})"""

PERSONA_ACCESS_VIEWS = f"""
    WITH layers(layer, total_rows, personal_values) AS (
        SELECT 'bronze', count(*), count(payer_account) + count(memo) FROM ({BRONZE_INGEST})
        UNION ALL
        SELECT 'silver', count(*),
               count(full_name) + count(email) + count(phone) + count(birth_date)
        FROM ({LATEST_CUSTOMERS})
        UNION ALL
        SELECT 'gold', count(*), 0 FROM ({CURRENT_PAYMENTS})
    )
    SELECT persona, layer,
           CASE WHEN persona = 'platform' OR persona = 'bi' AND layer = 'gold' THEN 'clear'
                WHEN persona = 'analyst' AND layer <> 'bronze' THEN 'masked'
                WHEN persona = 'scientist' AND layer = 'silver' THEN 'tokenized'
                ELSE 'denied' END AS treatment,
           if(treatment = 'denied', 0, total_rows) AS visible_rows,
           if(treatment IN ('masked', 'tokenized'), personal_values, 0) AS protected_values,
           if(treatment = 'clear', personal_values, 0) AS clear_values
    FROM (SELECT *, unnest(['platform', 'analyst', 'scientist', 'bi']) AS persona FROM layers)"""

_ENTITLEMENTS = f"""
    SELECT principal_name, company_id FROM access_grants
    UNION
    SELECT principal_name, company.company_id
    FROM access_grants JOIN ({LATEST_COMPANIES}) company USING (region)"""

TENANT_ROW_FILTER = f"""
    FROM ({CURRENT_PAYMENTS})
    SEMI JOIN (FROM ({_ENTITLEMENTS}) WHERE principal_name = 'user_000') USING (company_id)"""

TENANT_REVENUE_BY_PRINCIPAL = f"""
    SELECT principal_name, transaction_date_sk // 100 AS month_key,
           count(DISTINCT company_id) AS companies, {REVENUE_MEASURES}
    FROM ({CURRENT_PAYMENTS}) JOIN ({_ENTITLEMENTS}) USING (company_id)
    WHERE principal_name IS NOT NULL GROUP BY ALL"""

GOVERNED_LAKE_SQL = f"""
    WITH payments AS (
        SELECT 'bronze' AS layer, company_id, customer_id FROM ({BRONZE_INGEST})
        UNION ALL SELECT 'silver', company_id, customer_id FROM ({SILVER_PAYMENTS_BUILD})
        UNION ALL SELECT 'gold', company_id, customer_id FROM ({DAILY_BATCH_RUN})
    ), views AS MATERIALIZED ({PERSONA_ACCESS_VIEWS}),
    granted AS (SELECT company_id FROM ({_ENTITLEMENTS}) WHERE principal_name = 'user_000'),
    seen AS (
        SELECT persona, layer, company_id,
               CASE treatment WHEN 'clear' THEN customer_id WHEN 'tokenized' THEN md5(customer_id)
                    ELSE lpad(if(length(customer_id) > 4, right(customer_id, 4), ''),
                              length(customer_id)::INT, '*') END AS customer
        FROM views JOIN payments USING (layer)
        WHERE treatment <> 'denied'
          AND (layer <> 'gold' OR persona = 'platform' OR company_id IN (FROM granted))
    )
    SELECT persona, layer, 'allowed' AS status, company_id, count(*) AS row_count,
           count(DISTINCT customer) AS customers,
           count(*) FILTER (customer = 'CU0000000000') AS guest_rows
    FROM seen GROUP BY ALL
    UNION ALL BY NAME
    SELECT persona, layer, 'denied' AS status FROM views WHERE treatment = 'denied'"""
