-- Spearman correlation of the mean-past-finish forecast with the official finish (average ranks for ties).
WITH pairs AS (
@naive_pairs
), ranked AS (
    SELECT rank() OVER (ORDER BY pred) + (count(*) OVER (PARTITION BY pred) - 1) / 2.0 AS rp,
           rank() OVER (ORDER BY actual) + (count(*) OVER (PARTITION BY actual) - 1) / 2.0 AS ra
    FROM pairs
)
SELECT count(*) AS n, CASE WHEN count(*) >= 2 THEN corr(rp, ra) END AS rho FROM ranked
