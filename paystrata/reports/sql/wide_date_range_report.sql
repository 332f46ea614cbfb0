SELECT tx_date, segment, currency, count(*) AS tx, count(DISTINCT client_id) AS clients,
       coalesce(sum(amount) FILTER (status = 'success'), 0) AS sum_amount, coalesce(sum(spent), 0) AS sum_rub
FROM wide
WHERE tx_date BETWEEN DATE '2026-08-25' AND DATE '2026-09-07'
GROUP BY ALL
