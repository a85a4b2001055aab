-- Loads per trading date (runs of processed_at without a pause over one hour) and their delay.
WITH r AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, processed_at
    FROM silver_ticks WHERE "timestamp" IS NOT NULL
), g AS (
    SELECT *, CASE WHEN lag(processed_at) OVER (PARTITION BY date ORDER BY processed_at) IS NULL
                     OR epoch_us(processed_at) - epoch_us(lag(processed_at) OVER (PARTITION BY date ORDER BY processed_at)) >= 3600000000
                   THEN 1 ELSE 0 END AS new_load
    FROM r
), s AS (
    SELECT *, sum(new_load) OVER (PARTITION BY date ORDER BY processed_at ROWS UNBOUNDED PRECEDING) AS load_no FROM g
), l AS (
    SELECT date, load_no, count(*) AS rows, min(processed_at) AS load_start, max(processed_at) AS load_end
    FROM s GROUP BY date, load_no
)
SELECT date, load_start, load_end, rows,
       (epoch_us(load_start) - epoch_us(timezone('UTC', CAST(date + 1 AS TIMESTAMP)))) / 3600000000.0 AS delay_hours,
       count(*) OVER (PARTITION BY date) AS loads_of_date
FROM l
