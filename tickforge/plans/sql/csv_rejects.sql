-- Every non-header CSV line the cleansing rules drop, with its first failing rule.
WITH l AS (
    SELECT source_file, line_no, line, string_split(line, ',') AS f, starts_with(line, 'timestamp') AS header
    FROM price_lines
), t AS (
    SELECT *, len(f) AS nf,
           regexp_replace(f[1], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_ts,
           regexp_replace(f[2], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_symbol,
           regexp_replace(f[3], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_price,
           regexp_replace(f[4], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_volume,
           regexp_replace(f[5], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_exchange,
           regexp_replace(f[6], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t_source
    FROM l
), p AS (
    SELECT *,
           CASE WHEN regexp_full_match(t_price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(TRY_CAST(t_price AS DOUBLE)) THEN TRY_CAST(t_price AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(t_volume, '[+-]?\d+') THEN TRY_CAST(t_volume AS BIGINT) END AS volume,
           regexp_extract(t_ts, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(\.\d+)?(Z|[+-]\d{2}(?::?\d{2})?)?)?)?)?$',
                          ['d', 'h', 'mi', 's', 'fr', 'z']) AS ts_parts,
           regexp_full_match(t_ts, '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?)?)?)?') AS ts_ok
    FROM t
), z AS (
    SELECT *,
           CASE WHEN ts_parts.z = '' OR ts_parts.z = 'Z' THEN '+00:00'
                WHEN length(ts_parts.z) = 3 THEN ts_parts.z || ':00'
                WHEN length(ts_parts.z) = 5 THEN substr(ts_parts.z, 1, 3) || ':' || substr(ts_parts.z, 4, 2)
                ELSE ts_parts.z END AS zone
    FROM p
), ts AS (
    SELECT *,
           CASE WHEN ts_ok AND coalesce(TRY_CAST(nullif(ts_parts.h, '') AS INTEGER), 0) <= 23 THEN
                TRY_CAST(ts_parts.d || ' ' || coalesce(nullif(ts_parts.h, ''), '00') || ':' || coalesce(nullif(ts_parts.mi, ''), '00')
                         || ':' || coalesce(nullif(ts_parts.s, ''), '00') || ts_parts.fr || zone AS TIMESTAMPTZ) END AS ts
    FROM z
), tagged AS (
    SELECT source_file, line_no, line, header, ts AS "timestamp", t_symbol AS symbol, price, volume,
           t_exchange AS exchange, t_source AS data_source,
           CASE WHEN header THEN NULL
                WHEN nf < 6 THEN 'too_few_fields'
                WHEN price IS NULL THEN 'bad_price'
                WHEN volume IS NULL THEN 'bad_volume'
                WHEN t_symbol NOT IN ('RELIANCE', 'INFY', 'TCS', 'WIPRO', 'HDFC') THEN 'unknown_symbol'
                WHEN price <= 0 THEN 'non_positive_price'
                WHEN volume < 0 THEN 'negative_volume'
                WHEN t_exchange NOT IN ('NSE', 'BSE') THEN 'unknown_exchange'
                WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
    FROM ts
)
SELECT 'csv' AS stage, reason, line AS payload FROM tagged WHERE reason IS NOT NULL
