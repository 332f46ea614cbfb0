SELECT tx_month, count(*) AS row_count, count(DISTINCT tx_id) AS distinct_ids,
       min(tx_id) AS min_tx_id, max(tx_id) AS max_tx_id, sum(amount_rub) AS sum_rub
FROM wide
GROUP BY 1
