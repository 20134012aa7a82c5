-- Card-born and positional-born entries appended by column name, duplicates kept.
WITH entries AS (
@entries
), scoring AS (
@scoring
)
SELECT race_id, slot, 'card' AS source, horse, odds FROM entries
UNION ALL
SELECT race_id, slot, 'lines', horse, odds FROM scoring
