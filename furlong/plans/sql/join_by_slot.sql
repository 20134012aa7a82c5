-- Draw rows joined to scoring entries by race and slot, with the mean draw as prediction.
WITH scoring AS (
@scoring
)
SELECT d.race_id, d.slot, d.pred, s.horse, s.odds
FROM (SELECT DISTINCT race_id, slot, list_avg(draws) AS pred FROM model_draws) d
JOIN scoring s ON s.race_id = d.race_id AND s.slot = d.slot
