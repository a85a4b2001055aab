-- Volume and ticks by (symbol, exchange), per symbol and in total.
WITH u AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, symbol, "timestamp" AS ts, price, volume, exchange, data_source
    FROM silver_ticks
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume >= 0
)
SELECT symbol, exchange,
       CAST(CASE GROUPING(symbol, exchange) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS ticks
FROM u GROUP BY ROLLUP (symbol, exchange)
