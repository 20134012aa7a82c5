-- The past-race blocks of each positional line as rows, empty blocks skipped.
WITH lines AS (
@lines
), m AS (
    SELECT header_name AS name, column_number AS pos FROM column_map WHERE column_number IS NOT NULL
), p AS (
    SELECT max(pos) FILTER (WHERE name = 'track') AS p_track, max(pos) FILTER (WHERE name = 'race_date') AS p_date,
           max(pos) FILTER (WHERE name = 'race_number') AS p_number, max(pos) FILTER (WHERE name = 'post_position') AS p_post
    FROM m
), keyed AS (
    SELECT l.f,
           upper(trim(f[p_track])) || '-' || strftime(try_strptime(trim(f[p_date]), '%Y%m%d')::DATE, '%Y-%m-%d') || '-R'
               || printf('%02d', CASE WHEN regexp_matches(trim(f[p_number]), '^[+-]?[0-9]+$') THEN try_cast(trim(f[p_number]) AS INTEGER) END) AS race_id,
           CASE WHEN regexp_matches(trim(f[p_post]), '^[+-]?[0-9]+$') THEN try_cast(trim(f[p_post]) AS INTEGER) END AS slot
    FROM lines l, p
)
SELECT k.race_id, k.slot, CAST(r.k AS INTEGER) AS k,
       CASE WHEN regexp_matches(trim(k.f[md.pos]), '^[0-9]{8}$') THEN try_strptime(trim(k.f[md.pos]), '%Y%m%d')::DATE END AS pp_date,
       nullif(trim(k.f[mt.pos]), '') AS pp_track,
       CASE WHEN regexp_matches(trim(k.f[mf.pos]), '^[+-]?[0-9]+$') THEN try_cast(trim(k.f[mf.pos]) AS INTEGER) END AS finish,
       CASE WHEN regexp_matches(trim(k.f[ms.pos]), '^[+-]?[0-9]+$') THEN try_cast(trim(k.f[ms.pos]) AS INTEGER) END AS speed,
       CASE WHEN regexp_matches(trim(k.f[mo.pos]), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(trim(k.f[mo.pos]) AS DOUBLE) END AS odds
FROM keyed k, range(1, 11) r(k)
LEFT JOIN m md ON md.name = 'pp_date_' || r.k
LEFT JOIN m mt ON mt.name = 'pp_track_' || r.k
LEFT JOIN m mf ON mf.name = 'pp_finish_position_' || r.k
LEFT JOIN m ms ON ms.name = 'pp_speed_figure_' || r.k
LEFT JOIN m mo ON mo.name = 'pp_odds_' || r.k
WHERE nullif(trim(k.f[md.pos]), '') IS NOT NULL
