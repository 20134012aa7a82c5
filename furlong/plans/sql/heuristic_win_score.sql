-- A model-free win score from odds, mean past finish and last speed figure, with a band of 0.15.
WITH scoring AS (
@scoring
), parts AS (
    SELECT race_id, slot,
           CASE WHEN odds IS NULL THEN 0.5 ELSE least(greatest(0.8 - odds / 20, 0.1), 0.9) END AS s0,
           list_avg(list_transform(history, lambda x: x.finish_position::DOUBLE)) AS mf,
           history[1].speed_figure AS spd
    FROM scoring
), s1 AS (
    SELECT race_id, slot, spd,
           CASE WHEN mf IS NULL THEN s0 ELSE (s0 + least(greatest(1 - mf / 10, 0.1), 0.9)) / 2 END AS s
    FROM parts
), s2 AS (
    SELECT race_id, slot, CASE WHEN spd IS NULL THEN s ELSE (s + least(greatest((spd - 70) / 40, 0.1), 0.9)) / 2 END AS score
    FROM s1
)
SELECT race_id, slot, score, greatest(0.0, score - 0.15) AS lower, least(1.0, score + 0.15) AS upper FROM s2
