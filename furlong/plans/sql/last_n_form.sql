-- Over the five newest dated past races: mean finish, top-three count, mean speed and mean days since.
WITH entries AS (
@entries
), tagged AS (
    SELECT race_id, slot, race_date AS today,
           list_transform(past_performances, lambda p, i: {
               'k': date_diff('day', CASE WHEN regexp_matches(substr(p.race_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                          THEN try_strptime(substr(p.race_date, 1, 10), '%Y-%m-%d')::DATE END, DATE '2200-01-01'),
               'i': i,
               'd': CASE WHEN regexp_matches(substr(p.race_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         THEN try_strptime(substr(p.race_date, 1, 10), '%Y-%m-%d')::DATE END,
               'fin': nullif(p.start.official_finish, 0),
               'spd': p.start.speed_figure}) AS t
    FROM entries
), newest AS (
    SELECT race_id, slot, today, list_sort(list_filter(t, lambda x: x.d IS NOT NULL))[1:5] AS h FROM tagged
)
SELECT race_id, slot,
       round(list_avg(list_transform(h, lambda x: x.fin::DOUBLE)), 2) AS mean_finish,
       CAST(len(list_filter(h, lambda x: x.fin BETWEEN 1 AND 3)) AS INTEGER) AS top3,
       round(list_avg(list_transform(h, lambda x: x.spd::DOUBLE)), 2) AS mean_speed,
       round(list_avg(list_transform(h, lambda x: date_diff('day', x.d, today)::DOUBLE)), 1) AS mean_days
FROM newest
