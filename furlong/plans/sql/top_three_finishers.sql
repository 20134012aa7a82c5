-- First three finishers of every charted race (latest chart version); dead heats all stay.
WITH results AS (
@results
)
SELECT race_id, finish_position, horse, jockey, trainer, odds
FROM results
WHERE finish_position IN (1, 2, 3)
