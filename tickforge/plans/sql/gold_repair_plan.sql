-- What a repair of the stored gold table should do per (date, symbol).
WITH u AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, symbol, "timestamp" AS ts, price, volume
    FROM silver_ticks
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume >= 0
), bars AS (
    SELECT date, symbol, first(price ORDER BY ts, price) AS open_price, max(price) AS high_price,
           min(price) AS low_price, first(price ORDER BY ts DESC, price DESC) AS close_price,
           CAST(sum(volume) AS BIGINT) AS total_volume
    FROM u GROUP BY date, symbol
), p AS (
    SELECT date, symbol, count(*) AS prior_rows, min(open_price) AS o, min(high_price) AS h, min(low_price) AS l,
           min(close_price) AS c, min(total_volume) AS v
    FROM daily_bars_prior GROUP BY date, symbol
), covered AS (SELECT DISTINCT date FROM bars),
j AS (
    SELECT coalesce(p.date, b.date) AS date, CASE WHEN p.date IS NULL THEN b.symbol ELSE p.symbol END AS symbol,
           p.date AS p_date, b.date AS b_date, p.prior_rows,
           p.o IS NOT DISTINCT FROM b.open_price AND p.h IS NOT DISTINCT FROM b.high_price
             AND p.l IS NOT DISTINCT FROM b.low_price AND p.c IS NOT DISTINCT FROM b.close_price
             AND p.v IS NOT DISTINCT FROM b.total_volume AS same
    FROM p FULL OUTER JOIN bars b ON p.date = b.date AND p.symbol IS NOT DISTINCT FROM b.symbol
)
SELECT j.date, j.symbol,
       CASE WHEN p_date IS NULL THEN 'insert'
            WHEN b_date IS NULL AND c.date IS NOT NULL THEN 'delete'
            WHEN b_date IS NULL THEN 'keep'
            WHEN prior_rows = 1 AND same THEN 'keep'
            ELSE 'replace' END AS action,
       CAST(coalesce(prior_rows, 0) AS BIGINT) AS prior_rows
FROM j LEFT JOIN covered c ON c.date = j.date
