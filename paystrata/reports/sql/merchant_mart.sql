WITH audiences AS (
    SELECT merchant_id, count(*) AS payers, count(*) FILTER (visits > 1) AS repeaters
    FROM (SELECT merchant_id, client_id, count(*) AS visits FROM successes WHERE client_id IS NOT NULL GROUP BY ALL)
    GROUP BY 1
)
SELECT merchant_id, category, count(tx_id) AS tx_count,
       CAST((20000 * count(*) FILTER (status = 'declined') + count(tx_id))
            // nullif(2 * count(tx_id), 0) * 0.01 AS DECIMAL(5, 2)) AS declined_share,
       coalesce(payers, 0) AS clients, coalesce(repeaters, 0) AS repeat_clients, coalesce(sum(spent), 0) AS total_rub,
       list(spent ORDER BY spent NULLS LAST)[(count(spent) + 1) // 2] AS median_rub,
       list(spent ORDER BY spent NULLS LAST)[(95 * count(spent) + 99) // 100] AS p95_rub
FROM dim_merchant LEFT JOIN payments USING (merchant_id) LEFT JOIN audiences USING (merchant_id)
GROUP BY merchant_id, category, payers, repeaters
