SELECT CAST(grouping(tx_month, city, segment, category) AS INTEGER) AS rolled_up, tx_month, city, segment, category,
       count(*) AS tx_total, count(*) FILTER (status = 'declined') AS tx_declined,
       count(DISTINCT client_id) AS clients, coalesce(sum(spent), 0) AS sum_rub
FROM wide
GROUP BY CUBE (tx_month, city, segment, category)
HAVING count(*) > 0
