-- Each card race with the purse, distance and track condition of its latest chart version.
WITH entries AS (
@entries
), charts AS (
    SELECT upper(trim(track_code)) || '-' || strftime(try_cast(race_date AS DATE), '%Y-%m-%d') || '-R'
               || printf('%02d', race_number) AS race_id,
           loaded_at, purse, distance, track_condition
    FROM chart_races
    WHERE race_number IS NOT NULL
), latest AS (
    SELECT * FROM charts
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY loaded_at DESC, track_condition DESC NULLS LAST,
                                  distance DESC NULLS LAST, purse DESC NULLS LAST) = 1
)
SELECT e.race_id, l.purse AS chart_purse, l.distance AS chart_distance, l.track_condition
FROM (SELECT DISTINCT race_id FROM entries) e
LEFT JOIN latest l USING (race_id)
