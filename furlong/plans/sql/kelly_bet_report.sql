-- Per race the real starter with the largest Kelly stake, or a no-bet row when that stake is 0.
WITH stakes AS (
@stakes
), best AS (
    SELECT race_id, slot, odds, p_win, kelly FROM stakes WHERE real_starter
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY kelly DESC, p_win DESC, odds DESC, slot DESC) = 1
), races AS (
    SELECT DISTINCT race_id FROM stakes
)
SELECT r.race_id,
       CASE WHEN b.kelly > 0 THEN b.slot END AS slot, CASE WHEN b.kelly > 0 THEN b.odds END AS odds,
       CASE WHEN b.kelly > 0 THEN b.p_win END AS p_win, CASE WHEN b.kelly > 0 THEN b.kelly END AS kelly
FROM races r LEFT JOIN best b USING (race_id)
