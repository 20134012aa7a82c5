-- Per result row: starts, wins and mean finish of the jockey and trainer together on earlier race days.
WITH results AS (
@results
), r AS (
    SELECT *, regexp_extract(race_id, '-([0-9]{4}-[0-9]{2}-[0-9]{2})-R', 1) AS day FROM results
)
SELECT a.race_id, a.slot, a.horse_key, a.trainer || '_' || a.jockey AS pair_key,
       count(b.race_id) AS pair_starts, count(*) FILTER (WHERE b.finish_position = 1) AS pair_wins,
       avg(b.finish_position) AS pair_mean_finish
FROM r a LEFT JOIN r b ON b.jockey = a.jockey AND b.trainer = a.trainer AND b.day < a.day
GROUP BY a.race_id, a.slot, a.horse_key, a.trainer, a.jockey
