-- Stretches over fifteen minutes between consecutive distinct tick times per symbol and UTC date.
WITH u AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, symbol, "timestamp" AS ts, price, volume, exchange, data_source
    FROM silver_ticks
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume >= 0
), d AS (SELECT DISTINCT symbol, date, ts FROM u WHERE symbol IS NOT NULL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY symbol, date ORDER BY ts) AS prev_ts FROM d)
SELECT symbol, date, prev_ts AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev_ts)) / 60000000.0 AS gap_minutes
FROM l WHERE prev_ts IS NOT NULL AND (epoch_us(ts) - epoch_us(prev_ts)) / 60000000.0 > 15
