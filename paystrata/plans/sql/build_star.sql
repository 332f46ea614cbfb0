WITH clients AS (
    SELECT client_id FROM dim_client UNION SELECT client_id FROM client_exports WHERE client_id IS NOT NULL
),
merchants AS (
    SELECT merchant_id FROM dim_merchant UNION SELECT merchant_id FROM merchant_exports WHERE merchant_id IS NOT NULL
),
loaded AS (
    SELECT *
    FROM payments
    WHERE tx_id > 0
      AND (client_id IS NULL OR client_id IN (FROM clients))
      AND (merchant_id IS NULL OR merchant_id IN (FROM merchants))
)
SELECT run_no,
       if(run_no = 1, (SELECT count(*) FROM clients) - (SELECT count(*) FROM dim_client), 0) AS new_clients,
       if(run_no = 1, (SELECT count(*) FROM merchants) - (SELECT count(*) FROM dim_merchant), 0) AS new_merchants,
       if(run_no = 1, (SELECT count(*) FROM loaded), 0) AS new_facts,
       (SELECT count(*) FROM payments) AS staged_rows,
       (SELECT count(*) FROM loaded) AS fact_rows,
       (SELECT coalesce(max(tx_id), 0) FROM loaded) AS watermark,
       (SELECT coalesce(sum(amount_rub), 0) FROM loaded) AS fact_rub,
       (SELECT count(*) FROM payments) = (SELECT count(*) FROM loaded) AS passed
FROM (VALUES (1), (2)) AS runs(run_no)
