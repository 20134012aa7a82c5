-- Typed scoring entries from positional card lines, with their dated past-race blocks.
WITH scoring AS (
@scoring
)
SELECT race_id, slot, track, race_date, race_number, horse, jockey, trainer, odds, distance_f, surface, history
FROM scoring
