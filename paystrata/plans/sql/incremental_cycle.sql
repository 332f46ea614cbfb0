WITH arrived AS (
    SELECT *, CASE WHEN in_first_load THEN 1 WHEN loaded_at < TIMESTAMP '2026-10-09' THEN 2 ELSE 3 END AS run
    FROM facts
    WHERE tx_id > 0
),
watermarks AS (
    SELECT run, coalesce(max(max(tx_id)) OVER earlier_runs, 0) AS watermark
    FROM arrived
    GROUP BY run
    WINDOW earlier_runs AS (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
loaded AS (
    SELECT *,
           tx_id IN (SELECT tx_id FROM wide) AS in_wide,
           tx_id IN (SELECT tx_id FROM reportable)
               AND (run = 1 OR tx_date >= if(run = 2, DATE '2026-10-01', DATE '2026-10-03')) AS in_daily
    FROM arrived JOIN watermarks USING (run)
    WHERE tx_id > watermark
)
SELECT run_no,
       count(tx_id) AS fact_rows,
       count(*) FILTER (in_wide) AS wide_rows,
       coalesce(sum(spent), 0) AS fact_rub,
       coalesce(sum(spent) FILTER (in_daily), 0) AS daily_rub,
       coalesce(sum(spent) FILTER (client_id IS NOT NULL), 0) AS client_rub,
       coalesce(sum(spent) FILTER (in_wide), 0) AS wide_rub
FROM (VALUES (1), (2), (3), (4)) AS runs(run_no) LEFT JOIN loaded ON run <= run_no
GROUP BY run_no
