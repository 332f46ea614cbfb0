SELECT *, fact_rows = wide_rows AS passed
FROM (SELECT (SELECT count(*) FROM facts) AS fact_rows, (SELECT count(*) FROM wide) AS wide_rows)
