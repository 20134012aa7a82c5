-- The ten highest win probabilities over all races.
WITH probs AS (
@probabilities
)
SELECT race_id, slot, p_win FROM probs ORDER BY p_win DESC, race_id, slot LIMIT 10
