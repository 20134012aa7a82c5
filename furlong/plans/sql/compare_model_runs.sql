-- Brier score and share of winning picks of each model run; the lowest value of a draw wins.
WITH placings AS (
@placings
), runners AS (
    SELECT DISTINCT d.run_id, d.race_id, d.slot, d.draws, coalesce(p.won, false)::INTEGER AS won
    FROM run_draws d JOIN placings p USING (race_id, slot)
), long AS (
    SELECT run_id, race_id, slot, unnest(draws) AS value, generate_subscripts(draws, 1) AS draw FROM runners
), firsts AS (
    SELECT run_id, race_id, slot FROM long WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, race_id, draw ORDER BY value, slot) = 1
), wins AS (
    SELECT run_id, race_id, slot, count(*) AS wins FROM firsts GROUP BY ALL
), scored AS (
    SELECT r.run_id, r.race_id, r.slot, r.won,
           coalesce(w.wins, 0) / max(len(r.draws)) OVER (PARTITION BY r.run_id, r.race_id) AS p
    FROM runners r LEFT JOIN wins w ON w.run_id = r.run_id AND w.race_id = r.race_id AND w.slot = r.slot
), picks AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, race_id ORDER BY p DESC, slot) AS pick FROM scored
)
SELECT run_id, count(DISTINCT race_id) AS races, count(*) AS runners, avg((p - won) ** 2) AS brier,
       avg(won) FILTER (WHERE pick = 1) AS pick_share
FROM picks GROUP BY run_id
