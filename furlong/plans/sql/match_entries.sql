-- Card entries left-joined to results on race and folded name.
WITH entries AS (
@entries
), results AS (
@results
)
SELECT e.race_id, e.slot, e.horse_key, r.finish_position,
       CASE WHEN r.race_id IS NULL THEN 'left_only' ELSE 'both' END AS matched
FROM entries e
LEFT JOIN results r ON r.race_id = e.race_id AND r.horse_key = e.horse_key
