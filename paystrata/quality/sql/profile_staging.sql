WITH cells AS (
    SELECT 'tx_id' AS column_name, CAST(tx_id AS VARCHAR) AS cell, tx_id < 1 AS odd FROM transactions_raw
    UNION ALL SELECT 'client_id', client_id, client_id < 1 FROM transactions_raw
    UNION ALL SELECT 'merchant_id', merchant_id, merchant_id < 1 FROM transactions_raw
    UNION ALL SELECT 'amount', amount, amount <= 0 FROM transactions_raw
    UNION ALL SELECT 'currency', currency, currency NOT IN ('RUB', 'USD', 'EUR') FROM transactions_raw
    UNION ALL SELECT 'status', status, status NOT IN ('success', 'declined') FROM transactions_raw
    UNION ALL SELECT 'tx_ts', tx_ts, tx_ts > loaded_at FROM transactions_raw
    UNION ALL SELECT 'loaded_at', loaded_at, false FROM transactions_raw
)
SELECT column_name, count(copies) AS row_count, count(copies) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, coalesce(max(copies), 0) AS top_count,
       count(*) FILTER (odd) AS unexpected_count
FROM (SELECT column_name FROM (DESCRIBE transactions_raw))
LEFT JOIN (SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS copies FROM cells) USING (column_name)
GROUP BY 1
