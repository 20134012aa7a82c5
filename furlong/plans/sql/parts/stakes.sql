-- Per draw row: win probability, decimal card odds, real-starter flag and Kelly stake.
WITH probs AS (
@probabilities
), scoring AS (
@scoring
), scratched AS (
@scratches
), inputs AS (
    SELECT p.race_id, p.slot, p.p_win, s.odds + 1 AS odds,
           (x.race_id IS NULL AND s.odds IS NOT NULL) AS real_starter
    FROM probs p
    LEFT JOIN scoring s ON s.race_id = p.race_id AND s.slot = p.slot
    LEFT JOIN scratched x ON x.race_id = p.race_id AND x.slot = p.slot
)
SELECT race_id, slot, odds, p_win, real_starter,
       CASE WHEN real_starter AND odds - 1 > 0 THEN greatest(((odds - 1) * p_win - (1 - p_win)) / (odds - 1), 0.0)
            ELSE 0.0 END AS kelly
FROM inputs
