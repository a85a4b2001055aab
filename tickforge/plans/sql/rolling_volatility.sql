-- Twenty-return rolling sample standard deviation of log returns.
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
    SELECT date, symbol,
           ln(close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY date)) AS log_return,
           lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date
    FROM bars WHERE symbol IS NOT NULL
), v AS (
    SELECT date, symbol,
           CASE WHEN count(log_return) OVER w >= 20 THEN stddev_samp(log_return) OVER w END AS vol_20
    FROM r WHERE prev_date IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT date, symbol, vol_20, vol_20 * sqrt(252) AS vol_20_annual FROM v
