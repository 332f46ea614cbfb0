SELECT tx_date,
       count(*) AS staged_rows,
       count(*) FILTER (in_fact) AS fact_rows,
       count(*) FILTER (in_wide) AS wide_rows,
       coalesce(sum(spent), 0) AS staged_rub,
       coalesce(sum(spent) FILTER (in_fact), 0) AS fact_rub,
       coalesce(sum(spent) FILTER (in_wide), 0) AS wide_rub,
       staged_rows = fact_rows AND fact_rows = wide_rows AND staged_rub = fact_rub AND fact_rub = wide_rub AS passed
FROM (
    SELECT *, tx_id IN (SELECT tx_id FROM facts) AS in_fact, tx_id IN (SELECT tx_id FROM wide) AS in_wide FROM payments
)
GROUP BY tx_date
