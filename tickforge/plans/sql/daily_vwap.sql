-- Volume-weighted average price per UTC date and symbol.
WITH u AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, symbol, "timestamp" AS ts, price, volume, exchange, data_source
    FROM silver_ticks
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume >= 0
)
SELECT date, symbol,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) END AS vwap,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS ticks
FROM u GROUP BY date, symbol
