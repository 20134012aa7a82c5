-- Wins over past races with a finish, 0 when none.
WITH entries AS (
@entries
), hist AS (
@history
)
SELECT race_id, slot,
       coalesce(len(list_filter(h, lambda x: x.finish_pos = 1))::DOUBLE
                / nullif(len(list_filter(h, lambda x: x.finish_pos IS NOT NULL)), 0), 0.0) AS win_rate
FROM hist
