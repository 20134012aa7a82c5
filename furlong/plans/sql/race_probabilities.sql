-- Win, place and show probability per starter from its rank in each ensemble draw.
WITH probs AS (
@probabilities
)
SELECT race_id, slot, p_win, p_place, p_show FROM probs
