-- Mean, median, population deviation and 5 to 95 percent interval of each starter's draws.
WITH d AS (
    SELECT DISTINCT race_id, slot, draws FROM model_draws
), long AS (
    SELECT race_id, slot, unnest(draws) AS v FROM d
), stats AS (
    SELECT race_id, slot, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_pop(v) AS sd,
           quantile_cont(v, 0.05) AS lo, quantile_cont(v, 0.95) AS hi
    FROM long GROUP BY race_id, slot
)
SELECT d.race_id, d.slot, s.mean, s.median, s.sd, s.lo, s.hi
FROM d LEFT JOIN stats s ON s.race_id = d.race_id AND s.slot = d.slot
