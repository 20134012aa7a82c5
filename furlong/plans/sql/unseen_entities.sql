-- Folded scoring horse names that no training card horse has.
WITH scoring AS (
@scoring
), fold AS (
    SELECT nullif(trim(regexp_replace(regexp_replace(
               replace(replace(lower(regexp_replace(trim(horse), '^(?i)dh-', '')), chr(8216), ''''), chr(8217), ''''),
               '[^a-z0-9'' ]', '', 'g'), ' +', ' ', 'g')), '') AS horse_key FROM scoring
), train AS (
    SELECT nullif(trim(regexp_replace(regexp_replace(
               replace(replace(lower(regexp_replace(trim(horse_name), '^(?i)dh-', '')), chr(8216), ''''), chr(8217), ''''),
               '[^a-z0-9'' ]', '', 'g'), ' +', ' ', 'g')), '') AS horse_key FROM card_starters
)
SELECT DISTINCT horse_key FROM fold WHERE horse_key IS NOT NULL AND horse_key NOT IN (SELECT horse_key FROM train WHERE horse_key IS NOT NULL)
