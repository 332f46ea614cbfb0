WITH passes(pass_no, run_at) AS (
    VALUES (1, TIMESTAMP '2026-10-11'), (2, TIMESTAMP '2026-10-14'), (3, TIMESTAMP '2026-10-15')
),
schedule(version_no, published_at) AS (
    VALUES (1, TIMESTAMP '2026-10-04'), (2, TIMESTAMP '2026-10-06'), (3, TIMESTAMP '2026-10-08'),
           (4, TIMESTAMP '2026-10-10'), (5, TIMESTAMP '2026-10-14 12:00:00')
),
versions AS (
    SELECT *, lead(published_at) OVER (ORDER BY version_no) AS replaced_at,
           (SELECT count(client_id) FROM facts WHERE version_no = 5 OR loaded_at < published_at) AS tx
    FROM schedule
)
SELECT pass_no, version_no,
       CASE WHEN run_at < published_at THEN 'writing'
            WHEN run_at >= replaced_at + INTERVAL 72 HOUR THEN 'removed'
            WHEN run_at >= replaced_at THEN 'kept'
            ELSE 'current' END AS state,
       if(state = 'kept', date_diff('hour', replaced_at, run_at), NULL) AS age_hours,
       if(state IN ('kept', 'current'), tx, NULL) AS tx_count
FROM passes, versions
