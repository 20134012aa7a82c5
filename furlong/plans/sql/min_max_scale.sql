-- Scoring odds and weight scaled to the training card range, 0 for a constant column.
WITH entries AS (
@entries
), scoring AS (
@scoring
), r AS (
    SELECT min(odds) AS lo_o, max(odds) AS hi_o, min(weight) AS lo_w, max(weight) AS hi_w FROM entries
)
SELECT race_id, slot,
       CASE WHEN odds IS NULL THEN NULL WHEN hi_o = lo_o THEN 0.0 ELSE (odds - lo_o) / (hi_o - lo_o) END AS odds_scaled,
       CASE WHEN weight IS NULL THEN NULL WHEN hi_w = lo_w THEN 0.0 ELSE (weight - lo_w) / (hi_w - lo_w) END AS weight_scaled
FROM scoring, r
