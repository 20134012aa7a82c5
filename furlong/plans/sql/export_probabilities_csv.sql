-- The race probabilities, as read back from the exported CSV.
WITH probs AS (
@probabilities
)
SELECT race_id, slot, p_win, p_place, p_show FROM probs
