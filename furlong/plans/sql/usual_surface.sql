-- Most frequent past surface (ties to the smallest code) and the first known one; Unknown with none.
WITH entries AS (
@entries
), hist AS (
@history
), counted AS (
    SELECT race_id, slot, s, count(*) AS n
    FROM (SELECT race_id, slot, unnest(list_filter(list_transform(h, lambda x: x.surface), lambda v: v IS NOT NULL)) AS s FROM hist)
    GROUP BY ALL
), usual AS (
    SELECT race_id, slot, s FROM counted
    QUALIFY row_number() OVER (PARTITION BY race_id, slot ORDER BY n DESC, s) = 1
)
SELECT h.race_id, h.slot, coalesce(u.s, 'Unknown') AS usual_surface,
       coalesce(list_filter(list_transform(h.h, lambda x: x.surface), lambda v: v IS NOT NULL)[1], 'Unknown') AS first_surface
FROM hist h LEFT JOIN usual u ON u.race_id = h.race_id AND u.slot = h.slot
