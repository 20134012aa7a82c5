-- Past finish and lengths scaled by field size, mean field size, and last field size over it.
WITH entries AS (
@entries
), hist AS (
@history
)
SELECT race_id, slot,
       list_avg(list_transform(h, lambda x: x.finish_pos::DOUBLE / nullif(x.starters, 0))) AS mean_rel_finish,
       list_avg(list_transform(h, lambda x: x.lengths_finish * x.distance_f / nullif(x.starters, 0))) AS mean_rel_lengths,
       list_avg(list_transform(h, lambda x: x.starters::DOUBLE)) AS mean_field,
       h[1].starters / list_avg(list_transform(h, lambda x: x.starters::DOUBLE)) AS last_field_ratio
FROM hist
