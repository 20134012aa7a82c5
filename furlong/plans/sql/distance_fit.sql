-- Mean gap between past and today's distance, and today's distance minus the last one.
WITH entries AS (
@entries
), hist AS (
@history
)
SELECT race_id, slot,
       list_avg(list_transform(h, lambda x: abs(x.distance_f - today_distance))) AS mean_gap,
       today_distance - h[1].distance_f AS last_change
FROM hist
