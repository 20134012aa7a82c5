-- Field size and strength, and last finish, purse and post relative to their race means.
WITH entries AS (
@entries
), hist AS (
@history
), f AS (
    SELECT e.race_id, e.slot, e.purse, e.post_position,
           list_avg(list_transform(h.h, lambda x: x.finish_pos::DOUBLE)) AS mean_finish,
           h.h[1].finish_pos AS last_finish
    FROM entries e JOIN hist h USING (race_id, slot)
)
SELECT race_id, slot, count(*) OVER r AS field_size, avg(mean_finish) OVER r AS field_strength,
       last_finish / nullif(avg(last_finish) OVER r, 0) AS rel_last_finish,
       purse / nullif(avg(purse) OVER r, 0) AS rel_purse,
       post_position / nullif(avg(post_position) OVER r, 0) AS rel_post
FROM f WINDOW r AS (PARTITION BY race_id)
