SELECT 'client' AS dimension, client_id AS member_id,
       if(export_id IS NULL, 'Клиент ' || client_id, full_name) AS member_name,
       city, NULL AS category, export_id IS NULL AS is_placeholder, tx_count
FROM (SELECT client_id, count(*) AS tx_count FROM payments ANTI JOIN dim_client USING (client_id) GROUP BY 1)
LEFT JOIN client_exports USING (client_id)
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY export_id) = 1
UNION ALL
SELECT 'merchant', merchant_id, if(export_id IS NULL, 'Магазин ' || merchant_id, merchant_name),
       NULL, category, export_id IS NULL, tx_count
FROM (SELECT merchant_id, count(*) AS tx_count FROM payments ANTI JOIN dim_merchant USING (merchant_id) GROUP BY 1)
LEFT JOIN merchant_exports USING (merchant_id)
WHERE merchant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY export_id) = 1
