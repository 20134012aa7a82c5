-- Every distinct race distance text, trimmed, in furlongs and yards.
WITH d AS (
    SELECT DISTINCT trim(distance_text) AS distance_text FROM card_races
    UNION
    SELECT DISTINCT trim(p.distance) FROM (SELECT unnest(past_performances) AS p FROM card_starters)
), x AS (
    SELECT distance_text, lower(distance_text) AS dt FROM d
), f AS (
    SELECT distance_text,
           CASE WHEN regexp_matches(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])')
                 AND (regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 3) = ''
                      OR try_cast(regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 4) AS DOUBLE) <> 0)
           THEN (CAST(regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 1) AS DOUBLE)
                 + coalesce(try_cast(regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 3) AS DOUBLE)
                            / try_cast(regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 4) AS DOUBLE), 0))
                * CASE regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 5) WHEN 'm' THEN 8 ELSE 1 END
           END AS furlongs
    FROM x
)
SELECT distance_text, furlongs, furlongs * 220 AS yards FROM f
