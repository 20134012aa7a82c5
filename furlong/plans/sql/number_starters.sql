-- Order by post position within each race, and each race's ordinal on its card.
WITH entries AS (
@entries
)
SELECT race_id, slot,
       CAST(row_number() OVER (PARTITION BY race_id ORDER BY post_position NULLS LAST, slot) AS INTEGER) AS post_slot,
       CAST(dense_rank() OVER (PARTITION BY track, race_date ORDER BY race_number) AS INTEGER) AS card_ordinal
FROM entries
