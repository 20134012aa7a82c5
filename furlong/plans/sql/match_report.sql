-- Match counts between card entries and chart results.
WITH entries AS (
@entries
), results AS (
@results
), raced AS (
    SELECT DISTINCT race_id FROM results
), labelled AS (
    SELECT e.race_id, e.horse_key, r.race_id IS NOT NULL AS matched,
           (e.race_id IN (SELECT race_id FROM raced) AND r.race_id IS NULL) AS scratched
    FROM entries e
    LEFT JOIN results r ON r.race_id = e.race_id AND r.horse_key = e.horse_key
)
SELECT
    (SELECT count(DISTINCT race_id) FROM labelled) AS card_races,
    (SELECT count(DISTINCT race_id) FROM labelled WHERE race_id IN (SELECT race_id FROM raced)) AS matched_races,
    (SELECT count(*) FROM labelled) AS entries,
    (SELECT count(*) FROM labelled WHERE matched) AS matched_horses,
    (SELECT count(*) FROM labelled WHERE scratched) AS scratched,
    (SELECT count(*) FROM results WHERE dead_heat) AS dead_heat_horses,
    (SELECT count(*) FROM results r WHERE NOT EXISTS (
        SELECT 1 FROM entries e WHERE e.race_id = r.race_id AND e.horse_key = r.horse_key)) AS unmatched_results
