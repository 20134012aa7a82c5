-- Every distinct card odds text as decimal odds and as a ratio; junk, zero and blanks as NULL.
WITH o AS (
    SELECT DISTINCT odds AS odds_raw FROM card_starters
), t AS (
    SELECT odds_raw, trim(odds_raw) AS ot,
           regexp_matches(trim(odds_raw), '^([0-9]+(\.[0-9]+)?)[/-]([0-9]+(\.[0-9]+)?)$') AS is_frac
    FROM o
), r AS (
    SELECT odds_raw, is_frac,
           CASE WHEN is_frac THEN CAST(regexp_extract(ot, '^([0-9]+(\.[0-9]+)?)[/-]([0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE)
                                  / nullif(CAST(regexp_extract(ot, '^([0-9]+(\.[0-9]+)?)[/-]([0-9]+(\.[0-9]+)?)$', 3) AS DOUBLE), 0)
                WHEN regexp_matches(ot, '^[0-9]+(\.[0-9]+)?$') THEN CAST(ot AS DOUBLE) END AS ratio
    FROM t
)
SELECT odds_raw,
       CASE WHEN ratio > 0 THEN CASE WHEN is_frac THEN ratio + 1 ELSE ratio END END AS decimal,
       CASE WHEN ratio > 0 THEN ratio END AS ratio
FROM r
