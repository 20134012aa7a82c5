-- One row per card starter and past race; starters without history kept once.
WITH entries AS (
@entries
)
SELECT race_id, slot, CAST(i - 1 AS INTEGER) AS pp_index, past_performances[i].race_date AS pp_date,
       past_performances[i].track_id AS pp_track, past_performances[i].start.official_finish AS finish
FROM entries, range(1, len(past_performances) + 1) t(i)
UNION ALL
SELECT race_id, slot, NULL, NULL, NULL, NULL FROM entries WHERE len(past_performances) = 0
