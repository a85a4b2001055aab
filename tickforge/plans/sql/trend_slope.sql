-- Least-squares line of the close against days since 2025-01-01.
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
pts AS (
    SELECT symbol, CAST(date - DATE '2025-01-01' AS DOUBLE) AS x, close_price AS y FROM bars WHERE symbol IS NOT NULL
), a AS (
    SELECT symbol, count(*) AS n, covar_pop(y, x) AS sxy, var_pop(x) AS sxx, var_pop(y) AS syy, avg(x) AS mx, avg(y) AS my
    FROM pts GROUP BY symbol
)
SELECT symbol, CAST(n AS BIGINT) AS bars,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r_squared
FROM a
