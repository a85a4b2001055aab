-- Pearson correlation of close returns for every pair of symbols sharing a date.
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
r AS (
    SELECT date, symbol, close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY date) - 1 AS x,
           lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date
    FROM bars WHERE symbol IS NOT NULL
), rr AS (SELECT * FROM r WHERE prev_date IS NOT NULL),
p AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
           corr(a.x, b.x) AS c, var_pop(a.x) AS va, var_pop(b.x) AS vb
    FROM rr a JOIN rr b ON a.date = b.date AND a.symbol < b.symbol
    GROUP BY a.symbol, b.symbol
)
SELECT symbol_a, symbol_b, n_days, CASE WHEN n_days >= 3 AND va > 0 AND vb > 0 THEN c END AS correlation FROM p
