-- Mean past purse, and today's purse against that mean and against the last purse.
WITH entries AS (
@entries
), hist AS (
@history
)
SELECT race_id, slot,
       list_avg(list_transform(h, lambda x: x.purse)) AS mean_past_purse,
       today_purse - list_avg(list_transform(h, lambda x: x.purse)) AS purse_vs_mean,
       today_purse - h[1].purse AS purse_vs_last
FROM hist
