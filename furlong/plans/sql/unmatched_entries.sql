-- Card entries that no result row matches by race and folded name.
WITH entries AS (
@entries
), results AS (
@results
)
SELECT e.race_id, e.slot, e.horse_key, NULL::INTEGER AS finish_position, 'left_only' AS matched
FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM results r WHERE r.race_id = e.race_id AND r.horse_key = e.horse_key)
