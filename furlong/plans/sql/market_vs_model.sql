-- Per race with a real starter: the lowest-odds starter and the highest-scoring one.
WITH scoring AS (
@scoring
), scratched AS (
@scratches
), real AS (
    SELECT s.race_id, s.slot, CASE WHEN x.race_id IS NULL THEN s.odds END AS odds, d.score
    FROM scoring s
    LEFT JOIN scratched x ON x.race_id = s.race_id AND x.slot = s.slot
    JOIN (SELECT DISTINCT race_id, slot, list_avg(draws) AS score FROM model_draws) d
      ON d.race_id = s.race_id AND d.slot = s.slot
), r AS (
    SELECT * FROM real WHERE odds IS NOT NULL AND odds < 999
), fav AS (
    SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY odds, slot) = 1
), best AS (
    SELECT * FROM r WHERE score IS NOT NULL QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY score DESC, slot) = 1
)
SELECT f.race_id, f.slot AS favourite_slot, f.odds AS favourite_odds, f.score AS favourite_score,
       b.slot AS model_slot, b.odds AS model_odds, b.score AS model_score
FROM fav f LEFT JOIN best b USING (race_id)
