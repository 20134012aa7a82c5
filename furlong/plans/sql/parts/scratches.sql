-- Distinct race and slot named by scratch notices.
SELECT DISTINCT upper(trim(track_code)) || '-' || strftime(try_strptime(trim(race_date), '%Y%m%d')::DATE, '%Y-%m-%d')
                || '-R' || printf('%02d', race_number) AS race_id,
       starter_number AS slot
FROM scratch_notices
WHERE regexp_matches(upper(trim(track_code)), '^[A-Z]{2,3}$') AND try_strptime(trim(race_date), '%Y%m%d') IS NOT NULL
  AND race_number IS NOT NULL AND race_number >= 0 AND starter_number IS NOT NULL
