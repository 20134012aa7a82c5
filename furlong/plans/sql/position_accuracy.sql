-- Share of pairs whose forecast, rounded half to even and clipped to the finish range, is the finish.
WITH pairs AS (
@naive_pairs
), rng AS (
    SELECT min(actual) AS lo, max(actual) AS hi FROM pairs
)
SELECT count(*) AS n, avg(CASE WHEN least(greatest(round_even(pred, 0), lo), hi) = actual THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pairs, rng
