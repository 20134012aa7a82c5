-- Result rows of every race on the earliest race day present.
WITH results AS (
@results
), days AS (
    SELECT race_id, CAST(regexp_extract(race_id, '-([0-9]{4}-[0-9]{2}-[0-9]{2})-R', 1) AS DATE) AS race_date
    FROM results
)
SELECT race_id, slot, horse, finish_position
FROM results
WHERE race_id IN (SELECT race_id FROM days WHERE race_date = (SELECT min(race_date) FROM days))
