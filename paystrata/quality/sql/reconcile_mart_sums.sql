SELECT *, fact_rub = daily_rub AND fact_rub = client_rub AS passed
FROM (
    SELECT (SELECT coalesce(sum(spent), 0) FROM facts) AS fact_rub,
           (SELECT coalesce(sum(spent), 0) FROM reportable) AS daily_rub,
           (SELECT coalesce(sum(spent), 0) FROM facts WHERE client_id IS NOT NULL) AS client_rub
)
