-- Overlap of the market's top k and the actual top k per race, over k times the races.
WITH results AS (
@results
), ranks AS (
    SELECT race_id, slot,
           row_number() OVER (PARTITION BY race_id ORDER BY odds NULLS LAST, slot) AS mp,
           row_number() OVER (PARTITION BY race_id ORDER BY finish_position NULLS LAST, slot) AS ap
    FROM results
), ks AS (
    SELECT unnest([1, 3]) AS k
), races AS (
    SELECT count(DISTINCT race_id) AS n FROM results
)
SELECT CAST(k AS INTEGER) AS k, n AS races,
       count(*) FILTER (WHERE mp <= k AND ap <= k) / (k * n) AS accuracy
FROM ranks, ks, races GROUP BY k, n
