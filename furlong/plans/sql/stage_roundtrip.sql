-- The entries stage as reloaded from its partitioned table.
WITH entries AS (
@entries
)
SELECT race_id, slot, horse, odds FROM entries
