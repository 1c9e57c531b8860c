SELECT user_id, symbol, position, last_updated, '2024/03/15' AS folder FROM positions WHERE last_updated = DATE '2024-03-15'
