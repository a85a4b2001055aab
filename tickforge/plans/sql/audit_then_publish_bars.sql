WITH ticks AS (
    SELECT CAST(timestamp AS DATE) AS date, symbol,
           coalesce(isfinite(price) AND price > 0 AND volume >= 0, false) AS used
    FROM silver_ticks
    WHERE timestamp IS NOT NULL
),
audit AS (
    SELECT date,
           count(*) AS silver_rows,
           count(*) FILTER (NOT used) AS rejected_rows,
           5 - count(DISTINCT symbol) FILTER (used AND symbol IN ('RELIANCE', 'INFY', 'TCS', 'WIPRO', 'HDFC')) AS missing_symbols,
           -- NULL symbols form a bar of their own
           count(DISTINCT symbol) FILTER (used) + coalesce(max(1) FILTER (used AND symbol IS NULL), 0) AS bars
    FROM ticks
    GROUP BY date
),
judged AS (
    SELECT *, missing_symbols = 0 AND rejected_rows / silver_rows <= 0.01 AS published FROM audit
),
prior AS (SELECT date, count(*) AS n FROM daily_bars_prior GROUP BY date)
SELECT date, silver_rows, rejected_rows, missing_symbols, published,
       CASE WHEN published THEN bars ELSE coalesce(n, 0) END AS gold_rows
FROM judged LEFT JOIN prior USING (date)
