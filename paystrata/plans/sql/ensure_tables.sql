SELECT 'stg.transactions_raw' AS table_name, count(*) AS row_count FROM transactions_raw
UNION ALL SELECT 'dds.dim_client', count(*) FROM dim_client
UNION ALL SELECT 'dds.dim_merchant', count(*) FROM dim_merchant
UNION ALL
SELECT unnest(['dds.fact_transactions', 'mart.daily_city_category', 'mart.client_stats', 'dwh.transactions_wide']), 0
