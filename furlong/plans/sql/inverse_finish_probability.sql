-- Win probability as one over the predicted finish rank, normalised within each race.
WITH d AS (
    SELECT DISTINCT race_id, slot, draws FROM model_draws
), ranked AS (
    SELECT race_id, slot, rank() OVER (PARTITION BY race_id ORDER BY list_avg(draws) DESC NULLS LAST) AS r FROM d
)
SELECT race_id, slot, (1.0 / r) / sum(1.0 / r) OVER (PARTITION BY race_id) AS p FROM ranked
