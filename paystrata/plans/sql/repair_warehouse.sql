WITH clients AS (
    SELECT * FROM (FROM dim_client UNION ALL BY NAME FROM client_exports)
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY export_id NULLS FIRST) = 1
),
merchants AS (
    SELECT * FROM (FROM dim_merchant UNION ALL BY NAME FROM merchant_exports)
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY export_id NULLS FIRST) = 1
),
repaired AS (
    SELECT paid.*, segment,
           tx_id > 0 AND (in_first_load OR tx_id > (SELECT coalesce(max(tx_id), 0) FROM facts WHERE in_first_load))
               AS was_offered,
           tx_id NOT IN (SELECT tx_id FROM facts) AS was_orphan,
           tx_date IS NOT NULL AND city IS NOT NULL AND category IS NOT NULL AS in_daily
    FROM payments AS paid
    LEFT JOIN clients ON clients.client_id = paid.client_id
    LEFT JOIN merchants ON merchants.merchant_id = paid.merchant_id
    WHERE (paid.client_id IS NULL OR clients.client_id IS NOT NULL)
      AND (paid.merchant_id IS NULL OR merchants.merchant_id IS NOT NULL)
)
SELECT count(*) FILTER (was_offered AND was_orphan) AS released_facts,
       count(*) FILTER (NOT was_offered) AS skipped_facts,
       (SELECT count(*) FROM payments) AS staged_rows,
       count(*) AS fact_rows,
       count(*) FILTER (in_daily AND least(tx_id, client_id, merchant_id) >= 0 AND amount IS NOT NULL
                        AND currency IS NOT NULL AND status IS NOT NULL AND segment IS NOT NULL) AS wide_rows,
       coalesce(sum(spent), 0) AS fact_rub,
       coalesce(sum(spent) FILTER (in_daily), 0) AS daily_rub,
       coalesce(sum(spent) FILTER (client_id IS NOT NULL), 0) AS client_rub
FROM repaired
