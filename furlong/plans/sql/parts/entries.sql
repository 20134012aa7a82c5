-- The entries table: one row per card race and starter slot, typed.
WITH starters AS (
    SELECT DISTINCT * FROM card_starters
), keyed AS (
    SELECT s.*,
           upper(regexp_extract(trim(source_file), '^SIMD([0-9]{8})([A-Za-z]{2,3})_USA\.xml$', 2)) AS track,
           try_strptime(regexp_extract(trim(source_file), '^SIMD([0-9]{8})([A-Za-z]{2,3})_USA\.xml$', 1), '%Y%m%d')::DATE AS race_date,
           CASE WHEN regexp_matches(trim(race_number), '^[+-]?[0-9]+$') THEN try_cast(trim(race_number) AS INTEGER) END AS race_number_int
    FROM starters s
), starter_rows AS (
    SELECT *, track || '-' || strftime(race_date, '%Y-%m-%d') || '-R' || printf('%02d', race_number_int) AS race_id
    FROM keyed
    WHERE track <> '' AND race_date IS NOT NULL AND race_number_int IS NOT NULL AND race_number_int >= 0
), races AS (
    SELECT upper(regexp_extract(trim(source_file), '^SIMD([0-9]{8})([A-Za-z]{2,3})_USA\.xml$', 2)) || '-'
               || strftime(try_strptime(regexp_extract(trim(source_file), '^SIMD([0-9]{8})([A-Za-z]{2,3})_USA\.xml$', 1), '%Y%m%d')::DATE, '%Y-%m-%d')
               || '-R' || printf('%02d', try_cast(trim(race_number) AS INTEGER)) AS race_id,
           loaded_at,
           upper(trim(surface_code)) AS surface,
           lower(trim(distance_text)) AS dt,
           CASE WHEN regexp_matches(trim(purse_usa), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(trim(purse_usa) AS DOUBLE) END AS purse
    FROM card_races
    WHERE regexp_matches(trim(race_number), '^[+-]?[0-9]+$')
), race_facts AS (
    SELECT race_id, surface, purse,
           CASE WHEN regexp_matches(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])')
                 AND (regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 3) = ''
                      OR try_cast(regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 4) AS DOUBLE) <> 0)
           THEN (CAST(regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 1) AS DOUBLE)
                 + coalesce(try_cast(regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 3) AS DOUBLE)
                            / try_cast(regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 4) AS DOUBLE), 0))
                * CASE regexp_extract(dt, '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 5) WHEN 'm' THEN 8 ELSE 1 END
           END AS distance_f
    FROM races
    WHERE race_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY loaded_at DESC, surface DESC NULLS LAST,
                                  distance_f DESC NULLS LAST, purse DESC NULLS LAST) = 1
), one_per_slot AS (
    SELECT * FROM starter_rows
    QUALIFY row_number() OVER (PARTITION BY race_id, starter_seq ORDER BY horse_name ASC NULLS LAST,
              program_number ASC NULLS LAST, odds ASC NULLS LAST, post_position ASC NULLS LAST,
              weight_carried ASC NULLS LAST) = 1
), odds_parts AS (
    SELECT *, trim(odds) AS ot,
           regexp_matches(trim(odds), '^([0-9]+(\.[0-9]+)?)[/-]([0-9]+(\.[0-9]+)?)$') AS is_frac
    FROM one_per_slot
), odds_read AS (
    SELECT *,
           CASE WHEN is_frac THEN
                    CAST(regexp_extract(ot, '^([0-9]+(\.[0-9]+)?)[/-]([0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE)
                    / nullif(CAST(regexp_extract(ot, '^([0-9]+(\.[0-9]+)?)[/-]([0-9]+(\.[0-9]+)?)$', 3) AS DOUBLE), 0)
                WHEN regexp_matches(ot, '^[0-9]+(\.[0-9]+)?$') THEN CAST(ot AS DOUBLE)
           END AS ratio
    FROM odds_parts
)
SELECT e.race_id, e.starter_seq AS slot, e.track, e.race_date, e.race_number_int AS race_number,
       f.surface, f.distance_f, f.purse,
       trim(e.horse_name) AS horse,
       nullif(trim(regexp_replace(regexp_replace(
           replace(replace(lower(regexp_replace(trim(e.horse_name), '^(?i)dh-', '')), chr(8216), ''''), chr(8217), ''''),
           '[^a-z0-9'' ]', '', 'g'), ' +', ' ', 'g')), '') AS horse_key,
       nullif(concat_ws(' ', nullif(trim(e.jockey_first), ''), nullif(trim(e.jockey_last), '')), '') AS jockey,
       nullif(concat_ws(' ', nullif(trim(e.trainer_first), ''), nullif(trim(e.trainer_last), '')), '') AS trainer,
       e.program_number, e.post_position, e.weight_carried AS weight, e.odds AS odds_raw,
       CASE WHEN e.ratio > 0 THEN CASE WHEN e.is_frac THEN e.ratio + 1 ELSE e.ratio END END AS odds,
       e.past_performances
FROM odds_read e
LEFT JOIN race_facts f ON f.race_id = e.race_id
