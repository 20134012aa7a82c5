-- One row per card race with its starters in slot order; facts from the lowest slot.
WITH entries AS (
@entries
)
SELECT race_id,
       arg_min(surface, slot) AS surface,
       arg_min(distance_f, slot) AS distance_f,
       CAST(count(*) AS INTEGER) AS field_size,
       list({'slot': slot, 'horse': horse, 'odds': odds} ORDER BY slot) AS starters
FROM entries
GROUP BY race_id
