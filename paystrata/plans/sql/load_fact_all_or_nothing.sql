SELECT date_trunc('hour', loaded_at) AS batch_hour,
       count(*) AS staged_rows,
       count(*) FILTER (orphan) AS orphan_rows,
       min(tx_id) FILTER (orphan) AS first_orphan_id,
       NOT bool_or(orphan) AS accepted,
       if(bool_or(orphan), 0, count(*)) AS fact_rows
FROM (SELECT *, tx_id NOT IN (SELECT tx_id FROM facts) AS orphan FROM payments)
GROUP BY 1
