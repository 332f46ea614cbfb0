WITH counts AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(tx_id) AS "not_null:tx_id",
           count(*) - count(tx_ts) AS "not_null:tx_ts",
           count(*) - count(tx_date) AS "not_null:tx_date",
           count(*) - count(client_id) AS "not_null:client_id",
           count(*) - count(city) AS "not_null:city",
           count(*) - count(segment) AS "not_null:segment",
           count(*) - count(merchant_id) AS "not_null:merchant_id",
           count(*) - count(category) AS "not_null:category",
           count(*) - count(amount) AS "not_null:amount",
           count(*) - count(currency) AS "not_null:currency",
           count(*) - count(amount_rub) AS "not_null:amount_rub",
           count(*) - count(status) AS "not_null:status",
           count(*) FILTER (tx_id < 0) AS "non_negative:tx_id",
           count(*) FILTER (client_id < 0) AS "non_negative:client_id",
           count(*) FILTER (merchant_id < 0) AS "non_negative:merchant_id",
           count(*) FILTER (abs(amount) >= 10000000000) AS "in_range:amount",
           count(*) FILTER (abs(amount_rub) >= 1000000000000) AS "in_range:amount_rub"
    FROM joined
)
SELECT split_part(label, ':', 1) AS rule, split_part(label, ':', 2) AS column_name,
       checked_rows, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME label VALUE violations)
