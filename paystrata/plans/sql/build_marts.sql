WITH daily AS (
    SELECT 1 AS run_no, * FROM reportable WHERE in_first_load
    UNION ALL
    SELECT 2, * FROM reportable WHERE in_first_load OR tx_date >= DATE '2026-10-03'
),
seen AS (
    SELECT 1 AS run_no, * FROM facts WHERE in_first_load
    UNION ALL
    SELECT 2, * FROM facts
),
totals AS (
    SELECT run_no,
           (SELECT count(DISTINCT (tx_date, city, category)) FROM daily WHERE run_no = runs.run_no) AS daily_rows,
           (SELECT count(*) FROM dim_client) AS client_rows,
           (SELECT coalesce(sum(spent), 0) FROM seen WHERE run_no = runs.run_no) AS fact_rub,
           (SELECT coalesce(sum(spent), 0) FROM daily WHERE run_no = runs.run_no) AS daily_rub,
           (SELECT coalesce(sum(spent), 0) FROM seen WHERE run_no = runs.run_no AND client_id IS NOT NULL) AS client_rub
    FROM (VALUES (1), (2)) AS runs(run_no)
)
SELECT *, fact_rub = daily_rub AND fact_rub = client_rub AS passed FROM totals
