-- Scoring entries from positional card lines: typed fields and the ten past-race blocks.
WITH lines AS (
@lines
), m AS (
    SELECT header_name AS name, column_number AS pos FROM column_map WHERE column_number IS NOT NULL
), p AS (
    SELECT max(pos) FILTER (WHERE name = 'track') AS p_track, max(pos) FILTER (WHERE name = 'race_date') AS p_date,
           max(pos) FILTER (WHERE name = 'race_number') AS p_number, max(pos) FILTER (WHERE name = 'post_position') AS p_post,
           max(pos) FILTER (WHERE name = 'horse_name') AS p_horse, max(pos) FILTER (WHERE name = 'jockey') AS p_jockey,
           max(pos) FILTER (WHERE name = 'trainer') AS p_trainer, max(pos) FILTER (WHERE name = 'morning_line_odds') AS p_odds,
           max(pos) FILTER (WHERE name = 'distance_yards') AS p_yards, max(pos) FILTER (WHERE name = 'surface') AS p_surface,
           max(pos) FILTER (WHERE name = 'purse') AS p_purse, max(pos) FILTER (WHERE name = 'weight') AS p_weight
    FROM m
), named AS (
    SELECT l.source_file, l.line_number, l.f,
           nullif(trim(f[p_track]), '') AS track,
           CASE WHEN regexp_matches(trim(f[p_date]), '^[0-9]{8}$') THEN try_strptime(trim(f[p_date]), '%Y%m%d')::DATE END AS race_date,
           CASE WHEN regexp_matches(trim(f[p_number]), '^[+-]?[0-9]+$') THEN try_cast(trim(f[p_number]) AS INTEGER) END AS race_number,
           CASE WHEN regexp_matches(trim(f[p_post]), '^[+-]?[0-9]+$') THEN try_cast(trim(f[p_post]) AS INTEGER) END AS slot,
           nullif(trim(f[p_horse]), '') AS horse,
           nullif(trim(f[p_jockey]), '') AS jockey,
           nullif(trim(f[p_trainer]), '') AS trainer,
           CASE WHEN regexp_matches(trim(f[p_odds]), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(trim(f[p_odds]) AS DOUBLE) END AS odds,
           CASE WHEN regexp_matches(trim(f[p_yards]), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(trim(f[p_yards]) AS DOUBLE) / 220 END AS distance_f,
           upper(nullif(trim(f[p_surface]), '')) AS surface,
           CASE WHEN regexp_matches(trim(f[p_purse]), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(trim(f[p_purse]) AS DOUBLE) END AS purse,
           CASE WHEN regexp_matches(trim(f[p_weight]), '^[+-]?[0-9]+$') THEN try_cast(trim(f[p_weight]) AS INTEGER) END AS weight
    FROM lines l, p
), blocks AS (
    SELECT n.source_file, n.line_number, k,
           n.f[md.pos] AS d, n.f[mt.pos] AS t, n.f[mf.pos] AS fin, n.f[ms.pos] AS spd, n.f[my.pos] AS yds, n.f[mo.pos] AS odds
    FROM named n, range(1, 11) r(k)
    LEFT JOIN m md ON md.name = 'pp_date_' || k
    LEFT JOIN m mt ON mt.name = 'pp_track_' || k
    LEFT JOIN m mf ON mf.name = 'pp_finish_position_' || k
    LEFT JOIN m ms ON ms.name = 'pp_speed_figure_' || k
    LEFT JOIN m my ON my.name = 'pp_distance_yards_' || k
    LEFT JOIN m mo ON mo.name = 'pp_odds_' || k
), typed_blocks AS (
    SELECT source_file, line_number, CAST(k AS INTEGER) AS k,
           CASE WHEN regexp_matches(trim(d), '^[0-9]{8}$') THEN try_strptime(trim(d), '%Y%m%d')::DATE
                WHEN regexp_matches(trim(d), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(\+[0-9]{2}:[0-9]{2}|T.*)?$') THEN try_cast(substr(trim(d), 1, 10) AS DATE) END AS race_date,
           nullif(trim(t), '') AS track,
           CASE WHEN regexp_matches(trim(fin), '^[+-]?[0-9]+$') THEN try_cast(trim(fin) AS INTEGER) END AS finish_position,
           CASE WHEN regexp_matches(trim(spd), '^[+-]?[0-9]+$') THEN try_cast(trim(spd) AS INTEGER) END AS speed_figure,
           CASE WHEN regexp_matches(trim(yds), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN abs(try_cast(trim(yds) AS DOUBLE)) / 220 END AS distance_f,
           CASE WHEN regexp_matches(trim(odds), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(trim(odds) AS DOUBLE) END AS odds
    FROM blocks
    WHERE nullif(trim(d), '') IS NOT NULL
), history AS (
    SELECT source_file, line_number,
           list({'race_date': race_date, 'track': track, 'finish_position': finish_position,
                 'speed_figure': speed_figure, 'distance_f': distance_f} ORDER BY k) AS history
    FROM typed_blocks GROUP BY source_file, line_number
), keyed AS (
    SELECT CASE WHEN regexp_matches(upper(n.track), '^[A-Z]{2,3}$') THEN
               upper(n.track) || '-' || strftime(n.race_date, '%Y-%m-%d') || '-R' || printf('%02d', n.race_number) END AS race_id,
           n.*, coalesce(h.history, []) AS history
    FROM named n LEFT JOIN history h ON h.source_file = n.source_file AND h.line_number = n.line_number
)
SELECT * EXCLUDE (f) FROM keyed
