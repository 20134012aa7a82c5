-- Per result row: the jockey's and trainer's starts and mean finish on earlier race days.
WITH results AS (
@results
), r AS (
    SELECT *, CAST(regexp_extract(race_id, '-([0-9]{4}-[0-9]{2}-[0-9]{2})-R', 1) AS DATE) AS day FROM results
), jd AS (
    SELECT jockey, day, count(*) AS n, sum(finish_position) AS fs, count(finish_position) AS fc
    FROM r WHERE jockey IS NOT NULL GROUP BY ALL
), jc AS (
    SELECT jockey, day,
           coalesce(sum(n) OVER w, 0) AS starts,
           sum(fs) OVER w / nullif(sum(fc) OVER w, 0) AS mean_finish
    FROM jd WINDOW w AS (PARTITION BY jockey ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), td AS (
    SELECT trainer, day, count(*) AS n, sum(finish_position) AS fs, count(finish_position) AS fc
    FROM r WHERE trainer IS NOT NULL GROUP BY ALL
), tc AS (
    SELECT trainer, day,
           coalesce(sum(n) OVER w, 0) AS starts,
           sum(fs) OVER w / nullif(sum(fc) OVER w, 0) AS mean_finish
    FROM td WINDOW w AS (PARTITION BY trainer ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT r.race_id, r.slot,
       CAST(coalesce(jc.starts, 0) AS BIGINT) AS jockey_starts, jc.mean_finish::DOUBLE AS jockey_mean_finish,
       CAST(coalesce(tc.starts, 0) AS BIGINT) AS trainer_starts, tc.mean_finish::DOUBLE AS trainer_mean_finish
FROM r
LEFT JOIN jc ON jc.jockey = r.jockey AND jc.day = r.day
LEFT JOIN tc ON tc.trainer = r.trainer AND tc.day = r.day
