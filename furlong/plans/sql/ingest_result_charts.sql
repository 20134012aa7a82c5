-- Results table: for each race key only the latest chart version counts, one row per finisher.
WITH results AS (
@results
)
SELECT * FROM results
