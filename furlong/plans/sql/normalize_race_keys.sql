-- One race key from card file names, chart fields and positional fields, and its parts read back.
WITH lines AS (
@lines
), card AS (
    SELECT 'card' AS source, coalesce(source_file, '') || '|' || coalesce(race_number, '') AS raw,
           upper(regexp_extract(trim(source_file), '^SIMD([0-9]{8})([A-Za-z]{2,3})_USA\.xml$', 2)) AS t,
           try_strptime(regexp_extract(trim(source_file), '^SIMD([0-9]{8})([A-Za-z]{2,3})_USA\.xml$', 1), '%Y%m%d')::DATE AS d,
           CASE WHEN regexp_matches(trim(race_number), '^[+-]?[0-9]+$') THEN try_cast(trim(race_number) AS INTEGER) END AS n
    FROM card_races
), chart AS (
    SELECT 'chart', coalesce(track_code, '') || '|' || coalesce(race_date, '') || '|' || coalesce(CAST(race_number AS VARCHAR), ''),
           upper(trim(track_code)),
           CASE WHEN regexp_matches(trim(race_date), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(\+[0-9]{2}:[0-9]{2}|T.*)?$')
                THEN try_strptime(substr(trim(race_date), 1, 10), '%Y-%m-%d')::DATE
                WHEN regexp_matches(trim(race_date), '^[0-9]{8}$') THEN try_strptime(trim(race_date), '%Y%m%d')::DATE END,
           race_number
    FROM chart_races
), line_keys AS (
    SELECT 'lines', coalesce(f[1], '') || '|' || coalesce(f[2], '') || '|' || coalesce(f[3], ''),
           upper(trim(f[1])),
           CASE WHEN regexp_matches(trim(f[2]), '^[0-9]{8}$') THEN try_strptime(trim(f[2]), '%Y%m%d')::DATE
                WHEN regexp_matches(trim(f[2]), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(\+[0-9]{2}:[0-9]{2}|T.*)?$')
                THEN try_strptime(substr(trim(f[2]), 1, 10), '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_matches(trim(f[3]), '^[+-]?[0-9]+$') THEN try_cast(trim(f[3]) AS INTEGER) END
    FROM lines
), keys AS (
    SELECT DISTINCT source, raw,
           CASE WHEN regexp_matches(t, '^[A-Z]{2,3}$') AND d IS NOT NULL AND n IS NOT NULL AND n >= 0
                THEN t || '-' || strftime(d, '%Y-%m-%d') || '-R' || printf('%02d', n) END AS race_id
    FROM (SELECT * FROM card UNION ALL SELECT * FROM chart UNION ALL SELECT * FROM line_keys)
)
SELECT source, raw, race_id, regexp_extract(race_id, '^([A-Z]{2,3})-', 1) AS track,
       CAST(regexp_extract(race_id, '-([0-9]{4}-[0-9]{2}-[0-9]{2})-R', 1) AS DATE) AS race_date,
       CAST(regexp_extract(race_id, '-R([0-9]+)$', 1) AS INTEGER) AS race_number
FROM keys
