WITH keys AS (
    SELECT 'transactions_raw' AS table_name, CAST(tx_id AS VARCHAR) AS key_text FROM transactions_raw
    UNION ALL SELECT 'transactions_resent', CAST(tx_id AS VARCHAR) FROM transactions_resent
    UNION ALL SELECT 'client_exports', CAST(client_id AS VARCHAR) FROM client_exports
    UNION ALL SELECT 'merchant_exports', CAST(merchant_id AS VARCHAR) FROM merchant_exports
    UNION ALL SELECT 'fx_rates', strftime(rate_date, '%Y-%m-%d') || '|' || currency FROM fx_rates
)
SELECT table_name, coalesce(key_text, 'NULL') AS key_value,
       if(key_text IS NULL, 'null_key', 'duplicate') AS problem, count(*) AS row_count
FROM keys
GROUP BY table_name, key_text
HAVING key_text IS NULL OR count(*) > 1
