-- Close return, log return and opening gap against each symbol's previous bar.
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
p AS (
    SELECT date, symbol, open_price, close_price,
           lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
           lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
    FROM bars WHERE symbol IS NOT NULL
)
SELECT date, symbol, prev_date, close_price / prev_close - 1 AS close_return,
       ln(close_price / prev_close) AS log_return, open_price / prev_close - 1 AS open_gap
FROM p WHERE prev_date IS NOT NULL
