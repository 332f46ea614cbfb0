SELECT *, staged_rows = fact_rows AS passed
FROM (SELECT (SELECT count(*) FROM payments) AS staged_rows, (SELECT count(*) FROM facts) AS fact_rows)
