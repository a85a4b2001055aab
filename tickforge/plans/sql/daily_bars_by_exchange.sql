-- Daily OHLC bars of usable silver rows per UTC date, symbol and exchange.
WITH u AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, symbol, exchange, "timestamp" AS ts, price, volume
    FROM silver_ticks
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume >= 0
)
SELECT date, symbol, exchange,
       first(price ORDER BY ts, price) AS open_price, max(price) AS high_price, min(price) AS low_price,
       first(price ORDER BY ts DESC, price DESC) AS close_price,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS ticks
FROM u GROUP BY date, symbol, exchange
