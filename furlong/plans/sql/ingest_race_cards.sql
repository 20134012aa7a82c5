-- Typed entries: one row per card race and slot, starters without a usable race key left out.
WITH entries AS (
@entries
)
SELECT race_id, slot, track, race_date, race_number, surface, distance_f, purse, horse, horse_key, jockey, trainer,
       program_number, post_position, weight, odds_raw, odds
FROM entries
