SELECT 'client' AS dimension, client_id AS missing_id,
       count(*) AS tx_count, min(tx_id) AS first_tx_id, max(tx_ts) AS last_tx_ts,
       coalesce(client_id IN (SELECT client_id FROM client_exports), false) AS in_exports
FROM payments ANTI JOIN dim_client USING (client_id)
WHERE client_id IS NOT NULL
GROUP BY client_id
UNION ALL
SELECT 'merchant', merchant_id, count(*), min(tx_id), max(tx_ts),
       coalesce(merchant_id IN (SELECT merchant_id FROM merchant_exports), false)
FROM payments ANTI JOIN dim_merchant USING (merchant_id)
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
