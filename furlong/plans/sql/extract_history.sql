-- Each card starter's five-race history with call summaries.
WITH entries AS (
@entries
), hist AS (
@history
)
SELECT race_id, slot,
       list_transform(h, lambda x: {'race_date': x.race_date, 'track': x.track, 'finish_pos': x.finish_pos,
                                    'start_pos': x.start_pos, 'last_call_pos': x.last_call_pos,
                                    'lengths_last_call': x.lengths_last_call, 'lengths_finish': x.lengths_finish,
                                    'speed_figure': x.speed_figure}) AS history
FROM hist
