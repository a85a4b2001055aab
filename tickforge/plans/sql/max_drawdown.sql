-- Largest fall of the close from its running peak, with peak and trough dates.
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
    SELECT date, symbol, close_price,
           max(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
    FROM bars WHERE symbol IS NOT NULL
), d AS (SELECT *, 1 - close_price / peak AS dd FROM m),
w AS (SELECT symbol, max(dd) AS max_drawdown, count(*) AS bars FROM d GROUP BY symbol),
t AS (
    SELECT d.symbol, min(d.date) AS trough_date
    FROM d JOIN w ON d.symbol = w.symbol AND d.dd = w.max_drawdown AND w.max_drawdown > 0
    GROUP BY d.symbol
), tp AS (SELECT t.symbol, t.trough_date, d.peak FROM t JOIN d ON d.symbol = t.symbol AND d.date = t.trough_date),
p AS (
    SELECT tp.symbol, min(d.date) AS peak_date
    FROM tp JOIN d ON d.symbol = tp.symbol AND d.date <= tp.trough_date AND d.close_price = tp.peak
    GROUP BY tp.symbol
)
SELECT w.symbol, w.max_drawdown, p.peak_date, t.trough_date, CAST(w.bars AS BIGINT) AS bars
FROM w LEFT JOIN t ON t.symbol = w.symbol LEFT JOIN p ON p.symbol = w.symbol
