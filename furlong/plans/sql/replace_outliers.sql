-- Values beyond three interquartile ranges outside the quartiles replaced by the column median.
WITH results AS (
@results
), q AS (
    SELECT quantile_cont(odds, [0.25, 0.5, 0.75]) AS o, quantile_cont(lengths_back, [0.25, 0.5, 0.75]) AS l,
           quantile_cont(win_time, [0.25, 0.5, 0.75]) AS w
    FROM results
)
SELECT race_id, slot,
       CASE WHEN odds < o[1] - 3 * (o[3] - o[1]) OR odds > o[3] + 3 * (o[3] - o[1]) THEN o[2] ELSE odds END AS odds,
       CASE WHEN lengths_back < l[1] - 3 * (l[3] - l[1]) OR lengths_back > l[3] + 3 * (l[3] - l[1]) THEN l[2] ELSE lengths_back END AS lengths_back,
       CASE WHEN win_time < w[1] - 3 * (w[3] - w[1]) OR win_time > w[3] + 3 * (w[3] - w[1]) THEN w[2] ELSE win_time END AS win_time
FROM results, q
