-- Each NSE tick with the latest BSE tick of its symbol at most 60 seconds earlier.
WITH u AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, symbol, "timestamp" AS ts, price, volume, exchange, data_source
    FROM silver_ticks
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume >= 0
), nse AS (SELECT ts, symbol, price AS nse_price FROM u WHERE exchange = 'NSE' AND symbol IS NOT NULL),
bse AS (SELECT symbol, ts AS bse_ts, max(price) AS bse_price FROM u WHERE exchange = 'BSE' AND symbol IS NOT NULL GROUP BY symbol, ts),
m AS (
    SELECT n.ts, n.symbol, n.nse_price, b.bse_ts, b.bse_price
    FROM nse n ASOF JOIN bse b ON n.symbol = b.symbol AND n.ts >= b.bse_ts
)
SELECT ts AS "timestamp", symbol, nse_price, bse_ts AS bse_timestamp, bse_price, nse_price - bse_price AS spread
FROM m WHERE epoch_us(ts) - epoch_us(bse_ts) <= 60000000
