-- One card entry per race and folded horse name, the lowest slot.
WITH entries AS (
@entries
)
SELECT race_id, horse_key, slot, horse
FROM entries
QUALIFY row_number() OVER (PARTITION BY race_id, horse_key ORDER BY slot) = 1
