-- NULL speed, lengths and odds filled with mean, median and mode fitted on races before 2024-07-01.
WITH results AS (
@results
), train AS (
    SELECT * FROM results WHERE CAST(regexp_extract(race_id, '-([0-9]{4}-[0-9]{2}-[0-9]{2})-R', 1) AS DATE) < DATE '2024-07-01'
), fit AS (
    SELECT (SELECT avg(speed_rating) FROM train) AS fit_speed,
           (SELECT quantile_cont(lengths_back, 0.5) FROM train) AS fit_lengths,
           (SELECT odds FROM train WHERE odds IS NOT NULL GROUP BY odds ORDER BY count(*) DESC, odds LIMIT 1) AS fit_odds
)
SELECT race_id, slot, coalesce(CAST(speed_rating AS DOUBLE), fit_speed) AS speed_rating,
       coalesce(lengths_back, fit_lengths) AS lengths_back, coalesce(odds, fit_odds) AS odds
FROM results, fit
