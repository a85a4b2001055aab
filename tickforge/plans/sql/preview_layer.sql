-- The first ten silver rows in ascending order of every column, NULLs first.
SELECT * FROM silver_ticks
ORDER BY "timestamp" NULLS FIRST, symbol NULLS FIRST, price NULLS FIRST, volume NULLS FIRST,
         exchange NULLS FIRST, data_source NULLS FIRST, processed_at NULLS FIRST
LIMIT 10
