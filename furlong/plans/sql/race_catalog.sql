-- One row per card race (its latest load) with its facts, horses joined by semicolons in starter order, and horse count.
WITH races AS (
    SELECT source_file, race_number, race_type, surface_code, distance_text, purse_usa, grade FROM card_races
    QUALIFY row_number() OVER (PARTITION BY source_file, race_number
                               ORDER BY loaded_at DESC, race_type DESC NULLS LAST, surface_code DESC NULLS LAST,
                                        distance_text DESC NULLS LAST, purse_usa DESC NULLS LAST, grade DESC NULLS LAST) = 1
), names AS (
    SELECT source_file, race_number, trim(horse_name) AS horse, min(starter_seq) AS first_seq
    FROM card_starters
    WHERE horse_name IS NOT NULL
    GROUP BY 1, 2, 3
), horses AS (
    SELECT source_file, race_number, string_agg(horse, ';' ORDER BY first_seq, horse) AS horses
    FROM names GROUP BY 1, 2
), counts AS (
    SELECT source_file, race_number, count(DISTINCT starter_seq) AS horse_count FROM card_starters GROUP BY 1, 2
)
SELECT r.source_file, r.race_number, r.race_type, r.surface_code, r.distance_text, r.purse_usa, r.grade,
       h.horses, coalesce(c.horse_count, 0) AS horse_count
FROM races r
LEFT JOIN horses h ON h.source_file = r.source_file AND h.race_number = r.race_number
LEFT JOIN counts c ON c.source_file = r.source_file AND c.race_number = r.race_number
