-- Exact profile of the numeric result columns.
WITH results AS (
@results
), long AS (
    SELECT 'finish_position' AS column_name, CAST(finish_position AS DOUBLE) AS v FROM results
    UNION ALL SELECT 'odds', odds FROM results
    UNION ALL SELECT 'speed_rating', CAST(speed_rating AS DOUBLE) FROM results
    UNION ALL SELECT 'lengths_back', lengths_back FROM results
    UNION ALL SELECT 'win_time', win_time FROM results
)
SELECT column_name,
       count(*) AS rows,
       count(v) AS valid,
       count(v) / count(*) AS valid_share,
       count(DISTINCT v) AS "distinct",
       min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS stddev,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM long
GROUP BY column_name
