SELECT client_id, new_tx, tx_count, total_rub, avg_check_rub, declined_share, last_tx_ts
FROM client_figures
JOIN (SELECT client_id, count(*) AS new_tx FROM facts WHERE NOT in_first_load GROUP BY 1) USING (client_id)
