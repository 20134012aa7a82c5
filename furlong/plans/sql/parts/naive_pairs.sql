-- Pairs of the naive finish forecast (mean past finish) and the official finish.
WITH entries AS (
@entries
), results AS (
@results
), hist AS (
@history
), labelled AS (
    SELECT e.race_id, e.slot, r.finish_position
    FROM entries e LEFT JOIN results r ON r.race_id = e.race_id AND r.horse_key = e.horse_key
), form AS (
    SELECT race_id, slot, list_avg(list_transform(h, lambda x: x.finish_pos::DOUBLE)) AS mean_finish FROM hist
)
SELECT f.mean_finish AS pred, CAST(l.finish_position AS DOUBLE) AS actual
FROM labelled l JOIN form f USING (race_id, slot)
WHERE f.mean_finish IS NOT NULL AND l.finish_position IS NOT NULL
