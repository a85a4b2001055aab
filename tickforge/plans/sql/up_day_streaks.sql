-- Longest run of consecutive bars closing above the previous bar.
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
m AS (
    SELECT date, symbol,
           coalesce(close_price > lag(close_price) OVER (PARTITION BY symbol ORDER BY date), false) AS up,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS pos
    FROM bars WHERE symbol IS NOT NULL
), r AS (
    SELECT *, pos - sum(CAST(up AS INTEGER)) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM m
), s AS (
    SELECT symbol, run, count(*) AS len, min(date) AS s_start, max(date) AS s_end FROM r WHERE up GROUP BY symbol, run
), best AS (
    SELECT symbol, len, s_start, s_end,
           row_number() OVER (PARTITION BY symbol ORDER BY len DESC, s_start) AS k
    FROM s
)
SELECT DISTINCT b.symbol, CAST(coalesce(x.len, 0) AS INTEGER) AS longest_streak, x.s_start AS streak_start, x.s_end AS streak_end
FROM (SELECT DISTINCT symbol FROM bars WHERE symbol IS NOT NULL) b
LEFT JOIN best x ON x.symbol = b.symbol AND x.k = 1
