-- Every charted race of the horses that ran in the first race (by race id), in race order.
WITH results AS (
@results
), chosen AS (
    SELECT DISTINCT horse_key FROM results WHERE race_id = (SELECT min(race_id) FROM results)
)
SELECT r.horse_key, r.race_id, CAST(regexp_extract(r.race_id, '-([0-9]{4}-[0-9]{2}-[0-9]{2})-R', 1) AS DATE) AS race_date,
       r.surface, r.distance, r.jockey, r.trainer, r.finish_position, r.odds
FROM results r JOIN chosen c USING (horse_key)
