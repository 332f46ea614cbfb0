WITH quotes AS (
    SELECT currency, rate_date, arg_max(rate_rub, rate_id) AS rate_rub
    FROM fx_rates
    WHERE rate_rub IS NOT NULL
    GROUP BY ALL
),
valued AS (
    SELECT paid.*, CAST(round(CAST(amount AS DECIMAL(24, 2)) * if(paid.currency = 'RUB', 1, rate_rub), 2)
                        AS DECIMAL(24, 2)) AS market_value
    FROM (SELECT * FROM successes WHERE amount IS NOT NULL AND tx_ts IS NOT NULL) AS paid
    ASOF LEFT JOIN quotes ON quotes.currency = paid.currency AND paid.tx_date >= quotes.rate_date
)
SELECT tx_month, currency, count(*) AS tx, count(*) - count(market_value) AS unrated_tx,
       sum(amount_rub) AS fixed_rub, sum(market_value) AS market_rub
FROM valued
GROUP BY ALL
