-- The three starters of each race with the highest win probability, with their draw interval.
WITH probs AS (
@probabilities
), d AS (
    SELECT DISTINCT race_id, slot, draws FROM model_draws
), intervals AS (
    SELECT race_id, slot, quantile_cont(v, 0.05) AS lo, quantile_cont(v, 0.95) AS hi
    FROM (SELECT race_id, slot, unnest(draws) AS v FROM d) GROUP BY race_id, slot
), picked AS (
    SELECT race_id, slot, p_win, row_number() OVER (PARTITION BY race_id ORDER BY p_win DESC, slot) AS pick
    FROM probs
)
SELECT p.race_id, CAST(p.pick AS INTEGER) AS pick, p.slot, p.p_win, i.lo, i.hi
FROM picked p LEFT JOIN intervals i ON i.race_id = p.race_id AND i.slot = p.slot
WHERE p.pick <= 3
