-- One row per distinct silver tick with its first load time and number of copies.
SELECT "timestamp", symbol, price, volume, exchange, data_source,
       min(processed_at) AS first_processed_at, count(*) AS copies
FROM silver_ticks
GROUP BY "timestamp", symbol, price, volume, exchange, data_source
