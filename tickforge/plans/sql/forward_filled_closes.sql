-- Close per symbol on every trading day from its first bar, carrying the last close forward.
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
span AS (SELECT symbol, min(date) AS f FROM bars WHERE symbol IS NOT NULL GROUP BY symbol),
grid AS (SELECT s.symbol, d.date FROM span s JOIN days d ON d.date >= s.f),
j AS (
    SELECT g.symbol, g.date, b.close_price, b.date AS bar_date
    FROM grid g LEFT JOIN bars b ON b.symbol = g.symbol AND b.date = g.date
)
SELECT symbol, date,
       last(close_price IGNORE NULLS) OVER w AS close_price,
       last(bar_date IGNORE NULLS) OVER w AS source_date,
       bar_date IS NULL AS filled
FROM j
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)
