-- Per card jockey: past races of the horses they ride, mean finish and win share.
WITH s AS (
    SELECT DISTINCT * FROM card_starters
), runs AS (
    SELECT jockey_first || ' ' || jockey_last AS jockey,
           unnest(list_filter(past_performances, lambda p: p.start IS NOT NULL)) AS p
    FROM s
), per AS (
    SELECT jockey, count(p) AS past_races,
           avg(CASE WHEN p.start.official_finish > 0 THEN p.start.official_finish END) AS mean_finish,
           count(*) FILTER (WHERE p.start.official_finish = 1) AS wins
    FROM runs GROUP BY jockey
), jockeys AS (
    SELECT DISTINCT jockey_first || ' ' || jockey_last AS jockey FROM s
)
SELECT j.jockey, coalesce(p.past_races, 0) AS past_races, p.mean_finish,
       coalesce(p.wins / nullif(p.past_races, 0), 0.0) AS win_share
FROM jockeys j LEFT JOIN per p USING (jockey)
