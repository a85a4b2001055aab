-- One-minute OHLC bars per symbol.
WITH u AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, symbol, "timestamp" AS ts, price, volume, exchange, data_source
    FROM silver_ticks
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume >= 0
)
SELECT symbol, timezone('UTC', date_trunc('minute', timezone('UTC', ts))) AS minute_start,
       first(price ORDER BY ts, price) AS open_price, max(price) AS high_price, min(price) AS low_price,
       first(price ORDER BY ts DESC, price DESC) AS close_price,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS ticks
FROM u GROUP BY symbol, minute_start
