-- Confusion counts and rates of calling a win when 1 / (odds + 1) is above 0.5.
WITH results AS (
@results
), c AS (
    SELECT 1 / (odds + 1) > 0.5 AS predicted, coalesce(finish_position = 1, false) AS actual
    FROM results WHERE odds IS NOT NULL
), k AS (
    SELECT count(*) FILTER (WHERE predicted AND actual) AS tp, count(*) FILTER (WHERE predicted AND NOT actual) AS fp,
           count(*) FILTER (WHERE NOT predicted AND NOT actual) AS tn, count(*) FILTER (WHERE NOT predicted AND actual) AS fn
    FROM c
)
SELECT tp, fp, tn, fn,
       coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0.0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
       coalesce(tn / nullif(tn + fp, 0), 0.0) AS specificity,
       coalesce(tn / nullif(tn + fn, 0), 0.0) AS npv
FROM k
