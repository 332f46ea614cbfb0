WITH clients AS (
    FROM (SELECT *, 0 AS since FROM dim_client
          UNION ALL BY NAME
          SELECT *, if(changed_at < TIMESTAMP '2026-10-06', 1, 2) AS since FROM client_exports)
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY since, export_id) = 1
),
merchants AS (
    FROM (SELECT *, 0 AS since FROM dim_merchant
          UNION ALL BY NAME
          SELECT *, if(changed_at < TIMESTAMP '2026-10-06', 1, 2) AS since FROM merchant_exports)
    WHERE merchant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY since, export_id) = 1
),
-- Incoming payments have no id here: theirs are above every watermark.
acceptable AS (
    SELECT *,
           greatest(if(tx_id IS NULL, 2, 1), clients.since, merchants.since) AS run,
           if(status = 'success', amount * if(currency = 'USD', 90, if(currency = 'EUR', 100, 1)), NULL) AS spent,
           tx_ts IS NOT NULL AND city IS NOT NULL AND category IS NOT NULL AS has_group
    FROM (FROM transactions_raw WHERE tx_id > 0 UNION ALL BY NAME FROM incoming_payments)
    LEFT JOIN clients USING (client_id)
    LEFT JOIN merchants USING (merchant_id)
    WHERE (client_id IS NULL OR clients.since IS NOT NULL) AND (merchant_id IS NULL OR merchants.since IS NOT NULL)
),
loaded AS (
    SELECT *,
           has_group AND client_id >= 0 AND merchant_id >= 0 AND amount IS NOT NULL AND currency IS NOT NULL
               AND status IS NOT NULL AND segment IS NOT NULL AS in_wide
    FROM acceptable
    WHERE run = 1 OR tx_id IS NULL OR tx_id > (SELECT coalesce(max(tx_id), 0) FROM acceptable WHERE run = 1)
)
SELECT run_no,
       (SELECT count(*) FROM payments) + if(run_no > 1, (SELECT count(*) FROM incoming_payments), 0) AS staged_rows,
       (SELECT count(*) FROM clients WHERE since <= run_no) AS dim_client_rows,
       (SELECT count(*) FROM merchants WHERE since <= run_no) AS dim_merchant_rows,
       count(run) AS fact_rows,
       count(*) FILTER (in_wide) AS wide_rows,
       coalesce(sum(spent), 0) AS fact_rub,
       coalesce(sum(spent) FILTER (has_group AND (run = 1 OR tx_ts >= TIMESTAMP '2026-10-10')), 0) AS daily_rub,
       coalesce(sum(spent) FILTER (client_id IS NOT NULL), 0) AS client_rub,
       coalesce(sum(spent) FILTER (in_wide), 0) AS wide_rub
FROM (VALUES (1), (2), (3)) AS runs(run_no) LEFT JOIN loaded ON run <= run_no
GROUP BY run_no
