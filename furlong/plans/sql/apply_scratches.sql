-- Scoring entries with scratched odds removed and the real-starter flag.
WITH scoring AS (
@scoring
), scratched AS (
@scratches
), flagged AS (
    SELECT s.race_id, s.slot, CASE WHEN x.race_id IS NULL THEN s.odds END AS odds
    FROM scoring s LEFT JOIN scratched x ON x.race_id = s.race_id AND x.slot = s.slot
)
SELECT race_id, slot, odds, coalesce(odds IS NOT NULL AND odds < 999, false) AS real_starter FROM flagged
