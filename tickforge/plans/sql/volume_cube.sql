-- Volume and ticks over every subset of (date, symbol, exchange).
WITH u AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, symbol, "timestamp" AS ts, price, volume, exchange, data_source
    FROM silver_ticks
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume >= 0
)
SELECT date, symbol, exchange, CAST(GROUPING(date, symbol, exchange) AS INTEGER) AS grouping_id,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS ticks
FROM u GROUP BY CUBE (date, symbol, exchange)
