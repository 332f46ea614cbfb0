WITH sent AS (
    SELECT *, if(in_first_load, 1, 2) AS run
    FROM wide
    WHERE tx_id > if(in_first_load, 0, (SELECT greatest(max(tx_id), 0) FROM wide WHERE in_first_load))
)
SELECT run_no,
       coalesce(max(tx_id) FILTER (run < run_no), 0) AS watermark,
       count(*) FILTER (run = run_no) AS appended_rows,
       (SELECT count(*) FROM facts WHERE in_first_load OR run_no > 1) AS fact_rows,
       count(tx_id) AS target_rows,
       count(DISTINCT tx_id) AS target_ids,
       coalesce(sum(spent), 0) AS target_rub,
       count(tx_id) = (SELECT count(*) FROM facts WHERE in_first_load OR run_no > 1) AS passed
FROM (VALUES (1), (2), (3)) AS runs(run_no) LEFT JOIN sent ON run <= run_no
GROUP BY run_no
