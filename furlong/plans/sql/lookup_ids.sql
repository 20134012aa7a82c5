-- Training vocabulary id of each scoring horse, -1 when unseen.
WITH scoring AS (
@scoring
), v AS (
    SELECT value, row_number() OVER (ORDER BY value) - 1 AS id
    FROM (SELECT DISTINCT lower(trim(horse_name)) AS value FROM card_starters
          WHERE horse_name IS NOT NULL AND trim(horse_name) <> '')
)
SELECT s.race_id, s.slot, coalesce(v.id, -1) AS horse_id
FROM scoring s LEFT JOIN v ON v.value = lower(trim(s.horse))
