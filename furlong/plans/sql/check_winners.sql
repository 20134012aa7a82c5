-- Races whose results do not have exactly one winner, with the winner count.
WITH results AS (
@results
)
SELECT race_id, count(*) FILTER (WHERE finish_position = 1) AS winners
FROM results
GROUP BY race_id
HAVING count(*) FILTER (WHERE finish_position = 1) <> 1
