-- Days from each past race to today's race; the first is the layoff.
WITH entries AS (
@entries
), hist AS (
@history
)
SELECT race_id, slot,
       list_transform(h, lambda x: CAST(date_diff('day', x.race_date, today) AS INTEGER)) AS days,
       CAST(date_diff('day', h[1].race_date, today) AS INTEGER) AS layoff
FROM hist
