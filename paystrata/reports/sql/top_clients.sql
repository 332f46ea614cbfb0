SELECT client_id, full_name, city, segment, tx_count, total_rub
FROM client_figures
ORDER BY total_rub DESC, client_id
LIMIT 10
