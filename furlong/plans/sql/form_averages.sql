-- Means over the five-race history, and the population deviation of finish.
WITH entries AS (
@entries
), hist AS (
@history
)
SELECT race_id, slot,
       list_avg(list_transform(h, lambda x: x.finish_pos::DOUBLE)) AS mean_finish,
       list_avg(list_transform(h, lambda x: x.lengths_finish)) AS mean_lengths_finish,
       list_avg(list_transform(h, lambda x: x.lengths_last_call)) AS mean_lengths_last_call,
       list_avg(list_transform(h, lambda x: x.distance_f)) AS mean_distance_f,
       list_stddev_pop(list_transform(h, lambda x: x.finish_pos::DOUBLE)) AS sd_finish
FROM hist
