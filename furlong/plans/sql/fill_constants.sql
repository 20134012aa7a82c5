-- Entries with NULL odds as 999, other NULL numbers as 0 and NULL text as Unknown.
WITH entries AS (
@entries
)
SELECT race_id, slot, coalesce(odds, 999.0) AS odds, coalesce(purse, 0.0) AS purse,
       coalesce(distance_f, 0.0) AS distance_f, coalesce(surface, 'Unknown') AS surface,
       coalesce(trainer, 'Unknown') AS trainer
FROM entries
