-- Every (gold row, failed check) pair of the existing gold table.
WITH g AS (
    SELECT *, count(*) OVER (PARTITION BY date, symbol) AS key_rows FROM daily_bars_prior
), c AS (
    SELECT *, [
        CASE WHEN key_rows > 1 THEN 'duplicate_key' END,
        CASE WHEN symbol IS NULL OR symbol IN ('', 'None') THEN 'missing_symbol' END,
        CASE WHEN coalesce(high_price < low_price, false) THEN 'high_below_low' END,
        CASE WHEN coalesce(open_price < low_price OR open_price > high_price, false) THEN 'open_outside_range' END,
        CASE WHEN coalesce(close_price < low_price OR close_price > high_price, false) THEN 'close_outside_range' END,
        CASE WHEN NOT coalesce(isfinite(open_price) AND open_price > 0 AND isfinite(high_price) AND high_price > 0
                               AND isfinite(low_price) AND low_price > 0 AND isfinite(close_price) AND close_price > 0, false)
             THEN 'bad_price' END,
        CASE WHEN total_volume IS NULL OR total_volume < 0 THEN 'bad_volume' END
    ] AS checks FROM g
)
SELECT date, symbol, open_price, high_price, low_price, close_price, total_volume, x AS "check"
FROM (SELECT *, unnest(checks) AS x FROM c) WHERE x IS NOT NULL
