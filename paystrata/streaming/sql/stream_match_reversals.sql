SELECT DISTINCT resend_id, tx_id, paid.merchant_id, amount_rub,
       (epoch_us(resent.loaded_at) - epoch_us(paid.loaded_at)) // 1000000 AS delay_seconds
FROM successes AS paid JOIN transactions_resent AS resent USING (tx_id)
WHERE resent.status = 'reversed' AND resent.loaded_at BETWEEN paid.loaded_at AND paid.loaded_at + INTERVAL 72 HOUR
