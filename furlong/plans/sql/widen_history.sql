-- The five-race history as pp1 to pp5 finish and speed columns.
WITH entries AS (
@entries
), hist AS (
    SELECT race_id, slot, list_filter(past_performances[1:5], lambda p: p.start IS NOT NULL) AS h FROM entries
)
SELECT race_id, slot,
       h[1].start.official_finish AS pp1_finish, h[1].start.speed_figure AS pp1_speed,
       h[2].start.official_finish AS pp2_finish, h[2].start.speed_figure AS pp2_speed,
       h[3].start.official_finish AS pp3_finish, h[3].start.speed_figure AS pp3_speed,
       h[4].start.official_finish AS pp4_finish, h[4].start.speed_figure AS pp4_speed,
       h[5].start.official_finish AS pp5_finish, h[5].start.speed_figure AS pp5_speed
FROM hist
