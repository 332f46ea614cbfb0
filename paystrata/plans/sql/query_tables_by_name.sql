WITH runs(run_no) AS (VALUES (1), (2)),
loaded AS (
    SELECT run_no, facts.*
    FROM runs, facts
    WHERE if(in_first_load, tx_id > 0,
             run_no = 2 AND tx_id > (SELECT greatest(max(tx_id), 0) FROM facts WHERE in_first_load))
),
stored(run_no, table_name, spent) AS (
    SELECT run_no, 'dds.fact_transactions', spent FROM loaded
    UNION ALL
    SELECT run_no, 'dwh.transactions_wide', spent FROM loaded SEMI JOIN wide USING (tx_id)
    UNION ALL
    SELECT run_no, 'mart.client_stats', sum(spent)
    FROM (FROM runs, dim_client) LEFT JOIN loaded USING (run_no, client_id)
    GROUP BY run_no, client_id
    UNION ALL
    SELECT run_no, 'mart.daily_city_category', sum(spent)
    FROM (SELECT run_no, tx_id FROM loaded) JOIN reportable USING (tx_id)
    WHERE in_first_load OR tx_date >= DATE '2026-10-03'
    GROUP BY run_no, tx_date, city, category
),
names(table_name) AS (
    VALUES ('dds.fact_transactions'), ('dwh.transactions_wide'), ('mart.client_stats'), ('mart.daily_city_category')
)
SELECT run_no, table_name, count(stored.run_no) AS row_count, coalesce(sum(spent), 0) AS spend_rub
FROM (FROM runs, names) LEFT JOIN stored USING (run_no, table_name)
GROUP BY ALL
