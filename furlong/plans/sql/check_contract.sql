-- NULL counts of the required entry columns that have NULLs (all required columns exist).
WITH entries AS (
@entries
), counts AS (
    SELECT 'race_id' AS column_name, count(*) - count(race_id) AS n FROM entries
    UNION ALL SELECT 'slot', count(*) - count(slot) FROM entries
    UNION ALL SELECT 'horse', count(*) - count(horse) FROM entries
    UNION ALL SELECT 'odds', count(*) - count(odds) FROM entries
    UNION ALL SELECT 'distance_f', count(*) - count(distance_f) FROM entries
    UNION ALL SELECT 'purse', count(*) - count(purse) FROM entries
    UNION ALL SELECT 'surface', count(*) - count(surface) FROM entries
)
SELECT column_name, 'null' AS problem, n AS rows FROM counts WHERE n > 0
