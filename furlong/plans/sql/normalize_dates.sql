-- Every distinct past-race date text, ISO with an optional offset or time, or yyyyMMdd, as a date.
WITH lines AS (
@lines
), texts AS (
    SELECT DISTINCT p.race_date AS date_text FROM (SELECT unnest(past_performances) AS p FROM card_starters)
    WHERE p.race_date IS NOT NULL AND trim(p.race_date) <> ''
    UNION
    SELECT DISTINCT l.f[m.column_number]
    FROM lines l JOIN column_map m ON m.header_name LIKE 'pp_date_%' AND m.column_number IS NOT NULL
    WHERE nullif(trim(l.f[m.column_number]), '') IS NOT NULL
)
SELECT date_text,
       CASE WHEN regexp_matches(trim(date_text), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(\+[0-9]{2}:[0-9]{2}|T.*)?$')
                 THEN try_strptime(substr(trim(date_text), 1, 10), '%Y-%m-%d')::DATE
            WHEN regexp_matches(trim(date_text), '^[0-9]{8}$') THEN try_strptime(trim(date_text), '%Y%m%d')::DATE END AS race_date
FROM texts
