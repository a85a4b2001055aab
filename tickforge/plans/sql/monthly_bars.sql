-- Daily bars rolled up to calendar months.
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
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month_start,
       first(open_price ORDER BY date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, first(close_price ORDER BY date DESC) AS close_price,
       CAST(sum(total_volume) AS BIGINT) AS total_volume, CAST(count(*) AS INTEGER) AS trading_days
FROM bars WHERE symbol IS NOT NULL
GROUP BY symbol, month_start
