-- ROC points of 1 / (odds + 1) against actual wins, one per distinct score, with the trapezoid area.
WITH results AS (
@results
), c AS (
    SELECT 1 / (odds + 1) AS score, coalesce(finish_position = 1, false) AS actual FROM results WHERE odds IS NOT NULL
), tot AS (
    SELECT count(*) FILTER (WHERE actual) AS p, count(*) FILTER (WHERE NOT actual) AS n FROM c
), per AS (
    SELECT score, count(*) FILTER (WHERE actual) AS tp, count(*) FILTER (WHERE NOT actual) AS fp FROM c GROUP BY score
), pts AS (
    SELECT score, sum(tp) OVER w / nullif(p, 0) AS tpr, sum(fp) OVER w / nullif(n, 0) AS fpr
    FROM per, tot WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), steps AS (
    SELECT fpr, tpr, coalesce(lag(fpr) OVER o, 0) AS f0, coalesce(lag(tpr) OVER o, 0) AS t0
    FROM pts WINDOW o AS (ORDER BY score DESC)
), area AS (
    SELECT sum((fpr - f0) * (tpr + t0) / 2) AS a0, 1 - max(fpr) AS rest_f, max(tpr) AS last_t FROM steps
)
SELECT score AS threshold, tpr, fpr, (SELECT a0 + rest_f * (last_t + 1) / 2 FROM area) AS auc FROM pts
