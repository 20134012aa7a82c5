-- Recency-weighted sums of past finishes and lengths back (weights .4 .3 .2 .1 0).
WITH entries AS (
@entries
), hist AS (
@history
)
SELECT race_id, slot,
       coalesce(list_sum(list_transform(h, lambda x, i: coalesce(x.finish_pos, 0) * [0.4, 0.3, 0.2, 0.1, 0.0][i])), 0.0)::DOUBLE AS weighted_finish,
       coalesce(list_sum(list_transform(h, lambda x, i: coalesce(x.lengths_finish, 0) * [0.4, 0.3, 0.2, 0.1, 0.0][i])), 0.0)::DOUBLE AS weighted_lengths
FROM hist
