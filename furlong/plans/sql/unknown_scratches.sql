-- Distinct scratch notices naming a race or slot that no scoring entry has.
WITH scoring AS (
@scoring
), notices AS (
    SELECT DISTINCT track_code, race_date, race_number, starter_number AS slot,
           CASE WHEN regexp_matches(upper(trim(track_code)), '^[A-Z]{2,3}$') AND race_number >= 0
                THEN upper(trim(track_code)) || '-' || strftime(try_strptime(trim(race_date), '%Y%m%d')::DATE, '%Y-%m-%d')
                     || '-R' || printf('%02d', race_number) END AS race_id
    FROM scratch_notices
)
SELECT x.race_id, x.slot, x.track_code, x.race_date, x.race_number FROM notices x
WHERE NOT EXISTS (SELECT 1 FROM scoring s WHERE s.race_id = x.race_id AND s.slot = x.slot)
