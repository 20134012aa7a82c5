-- Starts on today's surface, and wins on it over past races with a known surface.
WITH entries AS (
@entries
), hist AS (
@history
)
SELECT race_id, slot,
       len(list_filter(h, lambda x: x.surface = upper(today_surface)))::INTEGER AS starts_on_surface,
       coalesce(len(list_filter(h, lambda x: x.surface = upper(today_surface) AND x.finish_pos = 1))::DOUBLE
                / nullif(len(list_filter(h, lambda x: x.surface IS NOT NULL)), 0), 0.0) AS surface_win_rate
FROM hist
