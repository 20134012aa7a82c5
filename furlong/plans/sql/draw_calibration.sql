-- Per decile of model win probability, predicted and actual share of winners.
WITH probs AS (
@probabilities
), placings AS (
@placings
), ranked AS (
    SELECT p_win, won, row_number() OVER (ORDER BY p_win, race_id, slot) AS r, count(*) OVER () AS n
    FROM probs JOIN placings USING (race_id, slot)
)
SELECT CAST(1 + (10 * (r - 1)) // n AS INTEGER) AS decile, count(*) AS starters, count(*) FILTER (WHERE won) AS winners,
       min(p_win) AS min_p, max(p_win) AS max_p, avg(p_win) AS mean_p, count(*) FILTER (WHERE won) / count(*) AS win_share
FROM ranked GROUP BY 1
