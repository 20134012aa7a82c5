-- Result rows that have a horse name, a finish position and odds.
WITH results AS (
@results
)
SELECT race_id, slot, horse, finish_position, odds
FROM results
WHERE coalesce(trim(horse), '') <> '' AND finish_position IS NOT NULL AND odds IS NOT NULL
