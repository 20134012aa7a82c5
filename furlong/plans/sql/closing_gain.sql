-- Mean of last-call position minus finish position over the five-race history.
WITH entries AS (
@entries
), hist AS (
@history
)
SELECT race_id, slot,
       list_avg(list_transform(h, lambda x: (x.last_call_pos - x.finish_pos)::DOUBLE)) AS closing_gain
FROM hist
