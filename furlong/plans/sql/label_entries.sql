-- Card entries with their official finish by race and folded name, and scratched starters.
WITH entries AS (
@entries
), results AS (
@results
), raced AS (
    SELECT DISTINCT race_id FROM results
)
SELECT e.race_id, e.slot, e.horse, e.horse_key, r.finish_position, coalesce(r.dead_heat, false) AS dead_heat,
       (e.race_id IN (SELECT race_id FROM raced) AND r.race_id IS NULL) AS scratched
FROM entries e
LEFT JOIN results r ON r.race_id = e.race_id AND r.horse_key = e.horse_key
