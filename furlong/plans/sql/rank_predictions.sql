-- Starters ranked within each race by mean draw, ties sharing the lowest rank, NULL scores last.
WITH d AS (
    SELECT DISTINCT race_id, slot, draws FROM model_draws
)
SELECT race_id, slot, list_avg(draws) AS score,
       CAST(rank() OVER (PARTITION BY race_id ORDER BY list_avg(draws) DESC NULLS LAST) AS INTEGER) AS rank
FROM d
