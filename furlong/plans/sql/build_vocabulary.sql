-- Dense ids from 0 for the distinct lower-cased card horse names, in code point order.
WITH v AS (
    SELECT DISTINCT lower(trim(horse_name)) AS value FROM card_starters
    WHERE horse_name IS NOT NULL AND trim(horse_name) <> ''
)
SELECT 'horse' AS field, value, row_number() OVER (ORDER BY value) - 1 AS id FROM v
