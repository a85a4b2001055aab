-- Trading days inside a symbol's first..last bar range without a bar of that symbol.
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
days AS (SELECT DISTINCT date FROM bars),
span AS (SELECT symbol, min(date) AS f, max(date) AS l FROM bars WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT s.symbol, d.date
FROM span s JOIN days d ON d.date BETWEEN s.f AND s.l
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = s.symbol AND b.date = d.date)
