-- Softmax of mean draws within each race; NULL scores get NULL and stay out of the sum.
WITH d AS (
    SELECT DISTINCT race_id, slot, list_avg(draws) AS score FROM model_draws
), shifted AS (
    SELECT race_id, slot, exp(score - max(score) OVER (PARTITION BY race_id)) AS e FROM d
)
SELECT race_id, slot, e / sum(e) OVER (PARTITION BY race_id) AS p FROM shifted
