-- Feature list [odds, distance, purse, weight, mean past finish] and finish label per labelled starter.
WITH entries AS (
@entries
), results AS (
@results
), hist AS (
@history
), raced AS (
    SELECT DISTINCT race_id FROM results
), lab AS (
    SELECT e.race_id, e.slot, e.odds, e.distance_f, e.purse, e.weight, r.finish_position,
           (e.race_id IN (SELECT race_id FROM raced) AND r.race_id IS NULL) AS scratched
    FROM entries e LEFT JOIN results r ON r.race_id = e.race_id AND r.horse_key = e.horse_key
), f AS (
    SELECT l.*, list_avg(list_transform(h.h, lambda x: x.finish_pos::DOUBLE)) AS mean_finish
    FROM lab l JOIN hist h USING (race_id, slot)
)
SELECT race_id, slot, [odds, distance_f, purse, CAST(weight AS DOUBLE), mean_finish] AS features,
       CAST(finish_position AS DOUBLE) AS label
FROM f
WHERE finish_position IS NOT NULL AND NOT scratched AND odds IS NOT NULL AND distance_f IS NOT NULL
  AND purse IS NOT NULL AND weight IS NOT NULL AND mean_finish IS NOT NULL
