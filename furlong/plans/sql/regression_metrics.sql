-- MSE, RMSE, MAE and R squared of the mean-past-finish forecast against the official finish.
WITH pairs AS (
@naive_pairs
), m AS (
    SELECT avg(actual) AS mean_actual FROM pairs
)
SELECT 'finish' AS target, count(*) AS n, avg((pred - actual) ^ 2) AS mse, sqrt(avg((pred - actual) ^ 2)) AS rmse,
       avg(abs(pred - actual)) AS mae,
       1 - sum((pred - actual) ^ 2) / nullif(sum((actual - mean_actual) ^ 2), 0) AS r2
FROM pairs, m
