-- The jockey's win share on each result row, over all rows and over earlier days only.
WITH results AS (
@results
), r AS (
    SELECT *, CAST(regexp_extract(race_id, '-([0-9]{4}-[0-9]{2}-[0-9]{2})-R', 1) AS DATE) AS day FROM results
), d AS (
    SELECT jockey, day, count(*) AS n, count(*) FILTER (WHERE finish_position = 1) AS w
    FROM r WHERE jockey IS NOT NULL GROUP BY ALL
), c AS (
    SELECT jockey, day,
           sum(w) OVER (PARTITION BY jockey) / sum(n) OVER (PARTITION BY jockey) AS win_rate_all,
           sum(w) OVER p / nullif(sum(n) OVER p, 0) AS win_rate_prior
    FROM d WINDOW p AS (PARTITION BY jockey ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT r.race_id, r.slot, c.win_rate_all::DOUBLE AS win_rate_all, c.win_rate_prior::DOUBLE AS win_rate_prior
FROM r LEFT JOIN c ON c.jockey = r.jockey AND c.day = r.day
