-- Winner flag and 3-2-1 points for the first three finishers.
WITH results AS (
@results
)
SELECT race_id, slot, coalesce(finish_position = 1, false) AS is_winner,
       CASE finish_position WHEN 1 THEN 3 WHEN 2 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS points
FROM results
