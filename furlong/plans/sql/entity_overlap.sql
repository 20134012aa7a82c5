-- Horse names and trainer surnames present on both the training cards and the scoring cards.
WITH scoring AS (
@scoring
), train AS (
    SELECT 'horse' AS kind, lower(trim(regexp_replace(horse_name, '\s+', ' ', 'g'))) AS name FROM card_starters
    UNION SELECT 'trainer', lower(trim(regexp_replace(trainer_last, '\s+', ' ', 'g'))) FROM card_starters
), score AS (
    SELECT 'horse' AS kind, lower(trim(regexp_replace(horse, '\s+', ' ', 'g'))) AS name FROM scoring
    UNION SELECT 'trainer', lower(trim(regexp_replace(
        CASE WHEN strpos(trim(trainer), ',') > 0 THEN trim(split_part(trim(trainer), ',', 1))
             ELSE split_part(trim(trainer), ' ', 1) END, '\s+', ' ', 'g'))) FROM scoring
)
SELECT kind, name FROM train WHERE name IS NOT NULL AND name <> ''
INTERSECT
SELECT kind, name FROM score WHERE name IS NOT NULL AND name <> ''
