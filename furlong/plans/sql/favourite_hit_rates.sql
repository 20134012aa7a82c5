-- How often the lowest-odds starter wins, is top two, top three, exactly second and exactly third.
WITH results AS (
@results
), fav AS (
    SELECT race_id, finish_position FROM results WHERE odds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY odds, slot) = 1
)
SELECT count(*) AS races,
       avg(CASE WHEN finish_position = 1 THEN 1.0 ELSE 0.0 END) AS win,
       avg(CASE WHEN finish_position <= 2 THEN 1.0 ELSE 0.0 END) AS top2,
       avg(CASE WHEN finish_position <= 3 THEN 1.0 ELSE 0.0 END) AS top3,
       avg(CASE WHEN finish_position = 2 THEN 1.0 ELSE 0.0 END) AS second,
       avg(CASE WHEN finish_position = 3 THEN 1.0 ELSE 0.0 END) AS third
FROM fav
