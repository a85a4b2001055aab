-- NSE, BSE and other volume per UTC date and symbol, with BSE's share.
WITH u AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, symbol, "timestamp" AS ts, price, volume, exchange, data_source
    FROM silver_ticks
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND volume IS NOT NULL AND volume >= 0
), a AS (
    SELECT date, symbol,
           CAST(sum(CASE WHEN exchange = 'NSE' THEN volume ELSE 0 END) AS BIGINT) AS nse_volume,
           CAST(sum(CASE WHEN exchange = 'BSE' THEN volume ELSE 0 END) AS BIGINT) AS bse_volume,
           CAST(sum(CASE WHEN exchange IS NULL OR exchange NOT IN ('NSE', 'BSE') THEN volume ELSE 0 END) AS BIGINT) AS other_volume
    FROM u GROUP BY date, symbol
)
SELECT *, CASE WHEN nse_volume + bse_volume > 0 THEN bse_volume / (nse_volume + bse_volume) END AS bse_share FROM a
