-- Each entry's five-race history: the first five past races in list order, those without a start dropped.
SELECT race_id, slot, race_date AS today, distance_f AS today_distance, surface AS today_surface, purse AS today_purse,
       list_transform(list_filter(past_performances[1:5], lambda p: p.start IS NOT NULL), lambda p: {
           'race_date': CASE WHEN regexp_matches(substr(p.race_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                             THEN try_strptime(substr(p.race_date, 1, 10), '%Y-%m-%d')::DATE END,
           'track': p.track_id,
           'finish_pos': nullif(p.start.official_finish, 0),
           'start_pos': list_filter(p.start.points_of_call, lambda c: c.call = 'S')[1].position,
           'last_call_pos': list_filter(p.start.points_of_call,
                                        lambda c: c.call NOT IN ('S', 'F') AND c.printed = 'Y')[-1].position,
           'lengths_last_call': list_filter(p.start.points_of_call,
                                            lambda c: c.call NOT IN ('S', 'F') AND c.printed = 'Y')[-1].lengths_behind,
           'lengths_finish': CASE WHEN nullif(p.start.official_finish, 0) = 1 THEN 0.0
                                  ELSE list_filter(p.start.points_of_call, lambda c: c.call = 'F')[1].lengths_behind END,
           'speed_figure': p.start.speed_figure,
           'surface': upper(trim(p.surface)),
           'distance_f': CASE WHEN regexp_matches(lower(trim(p.distance)), '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])')
                                AND (regexp_extract(lower(trim(p.distance)), '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 3) = ''
                                     OR try_cast(regexp_extract(lower(trim(p.distance)), '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 4) AS DOUBLE) <> 0)
                          THEN (CAST(regexp_extract(lower(trim(p.distance)), '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 1) AS DOUBLE)
                                + coalesce(try_cast(regexp_extract(lower(trim(p.distance)), '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 3) AS DOUBLE)
                                           / try_cast(regexp_extract(lower(trim(p.distance)), '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 4) AS DOUBLE), 0))
                               * CASE regexp_extract(lower(trim(p.distance)), '^([0-9]+)(\s+([0-9]+)/([0-9]+))?\s*([mf])', 5) WHEN 'm' THEN 8 ELSE 1 END
                          END,
           'purse': p.purse_usa,
           'starters': p.number_of_starters
       }) AS h
FROM entries
