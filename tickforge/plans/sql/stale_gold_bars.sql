-- Prior gold bars that disagree with a recomputation, on dates both tables cover.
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
),
common AS (SELECT DISTINCT date FROM daily_bars_prior INTERSECT SELECT DISTINCT date FROM bars),
p AS (SELECT * FROM daily_bars_prior WHERE date IN (SELECT date FROM common)),
n AS (SELECT * FROM bars WHERE date IN (SELECT date FROM common)),
pk AS (
    SELECT p.date, p.symbol, count(*) AS prior_rows,
           max(CASE WHEN n.date IS NULL THEN 0 ELSE 1 END) AS has_new,
           max(CASE WHEN p.open_price IS NOT DISTINCT FROM n.open_price AND p.high_price IS NOT DISTINCT FROM n.high_price
                     AND p.low_price IS NOT DISTINCT FROM n.low_price AND p.close_price IS NOT DISTINCT FROM n.close_price
                     AND p.total_volume IS NOT DISTINCT FROM n.total_volume THEN 0 ELSE 1 END) AS any_diff
    FROM p LEFT JOIN n ON n.date = p.date AND n.symbol IS NOT DISTINCT FROM p.symbol
    GROUP BY p.date, p.symbol
)
SELECT date, symbol, CASE WHEN has_new = 0 THEN 'only_prior' ELSE 'differs' END AS status, prior_rows
FROM pk WHERE has_new = 0 OR any_diff = 1
UNION ALL
SELECT n.date, n.symbol, 'only_new', 0
FROM n WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.date = n.date AND p.symbol IS NOT DISTINCT FROM n.symbol)
