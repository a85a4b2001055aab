-- Volume per symbol in half-hour slots of India Standard Time.
WITH u AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, symbol, "timestamp" AS ts, price, volume, exchange, data_source
    FROM silver_ticks
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume >= 0
), s AS (
    SELECT symbol, volume,
           CAST((((epoch_us(ts) // 60000000) + 330) % 1440 + 1440) % 1440 AS BIGINT) AS m
    FROM u
), a AS (
    SELECT symbol, lpad(CAST((m // 30 * 30) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST((m // 30 * 30) % 60 AS VARCHAR), 2, '0') AS slot_start,
           CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS ticks
    FROM s GROUP BY symbol, slot_start
)
SELECT symbol, slot_start, total_volume, ticks,
       CASE WHEN sum(total_volume) OVER (PARTITION BY symbol) > 0
            THEN total_volume / sum(total_volume) OVER (PARTITION BY symbol) END AS volume_share
FROM a
