-- Result rows per finish position (NULL its own row), with race count and mean entries per race.
WITH results AS (
@results
), totals AS (
    SELECT count(DISTINCT race_id) AS races, count(*) AS n FROM results
)
SELECT r.finish_position, count(*) AS entries, t.races, t.n / t.races AS mean_entries
FROM results r CROSS JOIN totals t
GROUP BY r.finish_position, t.races, t.n
