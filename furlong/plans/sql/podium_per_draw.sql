-- First, second and third slot of each race in each draw, among positive scores.
WITH d AS (
    SELECT DISTINCT race_id, slot, draws FROM model_draws
), long AS (
    SELECT race_id, slot, i AS draw, draws[i] AS score FROM d, range(1, len(draws) + 1) t(i)
), ranked AS (
    SELECT race_id, draw, slot, row_number() OVER (PARTITION BY race_id, draw ORDER BY score DESC, slot) AS pos
    FROM long WHERE score > 0
), draws AS (
    SELECT DISTINCT race_id, CAST(draw AS INTEGER) AS draw FROM long
)
SELECT x.race_id, x.draw,
       max(r.slot) FILTER (WHERE r.pos = 1) AS first,
       max(r.slot) FILTER (WHERE r.pos = 2) AS second,
       max(r.slot) FILTER (WHERE r.pos = 3) AS third
FROM draws x LEFT JOIN ranked r ON r.race_id = x.race_id AND r.draw = x.draw
GROUP BY x.race_id, x.draw
