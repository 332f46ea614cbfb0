SELECT lag(tx_id) OVER by_id + 1 AS gap_start,
       tx_id - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_ids,
       coalesce(lag(loaded_at) OVER by_id = loaded_at, false) AS inside_load
FROM transactions_raw
WINDOW by_id AS (ORDER BY tx_id)
QUALIFY missing_ids > 0
