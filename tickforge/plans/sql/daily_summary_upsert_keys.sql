-- Gold after merging the recomputed bars by (date, symbol).
WITH u AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, symbol, "timestamp" AS ts, price, volume, exchange, data_source
    FROM silver_ticks
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume >= 0
), bars AS (
    SELECT date, symbol,
           first(price ORDER BY ts, price) AS open_price,
           max(price) AS high_price,
           min(price) AS low_price,
           first(price ORDER BY ts DESC, price DESC) AS close_price,
           CAST(sum(volume) AS BIGINT) AS total_volume
    FROM u GROUP BY date, symbol
)
SELECT p.* FROM daily_bars_prior p
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.date = p.date AND b.symbol IS NOT DISTINCT FROM p.symbol)
UNION ALL
SELECT * FROM bars
