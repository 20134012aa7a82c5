-- Card race purse and race number read as numbers, raw text kept; a reloaded race keeps its latest load.
WITH latest AS (
    SELECT * FROM card_races
    QUALIFY row_number() OVER (PARTITION BY source_file, race_number
                               ORDER BY loaded_at DESC, purse_usa DESC NULLS LAST) = 1
)
SELECT source_file, race_number, purse_usa,
       CASE WHEN regexp_matches(trim(purse_usa), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(trim(purse_usa) AS DOUBLE) END AS purse,
       CASE WHEN regexp_matches(trim(race_number), '^[+-]?[0-9]+$') THEN try_cast(trim(race_number) AS INTEGER) END AS race_number_int
FROM latest
