-- Win, place and show shares of each starter over its race's ensemble draws.
WITH d AS (
    SELECT DISTINCT race_id, slot, draws FROM model_draws
), long AS (
    SELECT race_id, slot, i AS draw, draws[i] AS score FROM d, range(1, len(draws) + 1) t(i)
), ranked AS (
    SELECT race_id, slot, row_number() OVER (PARTITION BY race_id, draw ORDER BY score DESC, slot) AS pos
    FROM long WHERE score > 0
), width AS (
    SELECT race_id, max(len(draws)) AS n FROM d GROUP BY race_id
), counts AS (
    SELECT race_id, slot, count(*) FILTER (WHERE pos = 1) AS w, count(*) FILTER (WHERE pos <= 2) AS p,
           count(*) FILTER (WHERE pos <= 3) AS s
    FROM ranked GROUP BY race_id, slot
)
SELECT d.race_id, d.slot,
       coalesce(c.w, 0) / w.n AS p_win, coalesce(c.p, 0) / w.n AS p_place, coalesce(c.s, 0) / w.n AS p_show
FROM d JOIN width w USING (race_id) LEFT JOIN counts c ON c.race_id = d.race_id AND c.slot = d.slot
