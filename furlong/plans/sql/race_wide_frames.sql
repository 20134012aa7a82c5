-- One row per charted card race with odds and finish points of slots 1 to 14 in fixed columns.
WITH entries AS (
@entries
), results AS (
@results
), raced AS (
    SELECT DISTINCT race_id FROM results
), lab AS (
    SELECT e.race_id, e.slot, e.odds, e.distance_f, e.purse, r.finish_position,
           (r.race_id IS NULL) AS scratched
    FROM entries e JOIN raced USING (race_id)
    LEFT JOIN results r ON r.race_id = e.race_id AND r.horse_key = e.horse_key
), v AS (
    SELECT race_id, slot, distance_f, purse,
           CASE WHEN scratched OR odds IS NULL THEN 999.0 ELSE odds END AS o,
           CASE WHEN scratched THEN 0.0 WHEN finish_position = 1 THEN 3.0 WHEN finish_position = 2 THEN 2.0
                WHEN finish_position = 3 THEN 1.0 ELSE 0.0 END AS pts
    FROM lab
)
SELECT race_id, arg_min(distance_f, slot) AS distance_f, arg_min(purse, slot) AS purse,
       coalesce(max(o) FILTER (WHERE slot = 1), 999.0) AS st1_odds, coalesce(max(pts) FILTER (WHERE slot = 1), 0.0) AS st1_pts,
       coalesce(max(o) FILTER (WHERE slot = 2), 999.0) AS st2_odds, coalesce(max(pts) FILTER (WHERE slot = 2), 0.0) AS st2_pts,
       coalesce(max(o) FILTER (WHERE slot = 3), 999.0) AS st3_odds, coalesce(max(pts) FILTER (WHERE slot = 3), 0.0) AS st3_pts,
       coalesce(max(o) FILTER (WHERE slot = 4), 999.0) AS st4_odds, coalesce(max(pts) FILTER (WHERE slot = 4), 0.0) AS st4_pts,
       coalesce(max(o) FILTER (WHERE slot = 5), 999.0) AS st5_odds, coalesce(max(pts) FILTER (WHERE slot = 5), 0.0) AS st5_pts,
       coalesce(max(o) FILTER (WHERE slot = 6), 999.0) AS st6_odds, coalesce(max(pts) FILTER (WHERE slot = 6), 0.0) AS st6_pts,
       coalesce(max(o) FILTER (WHERE slot = 7), 999.0) AS st7_odds, coalesce(max(pts) FILTER (WHERE slot = 7), 0.0) AS st7_pts,
       coalesce(max(o) FILTER (WHERE slot = 8), 999.0) AS st8_odds, coalesce(max(pts) FILTER (WHERE slot = 8), 0.0) AS st8_pts,
       coalesce(max(o) FILTER (WHERE slot = 9), 999.0) AS st9_odds, coalesce(max(pts) FILTER (WHERE slot = 9), 0.0) AS st9_pts,
       coalesce(max(o) FILTER (WHERE slot = 10), 999.0) AS st10_odds, coalesce(max(pts) FILTER (WHERE slot = 10), 0.0) AS st10_pts,
       coalesce(max(o) FILTER (WHERE slot = 11), 999.0) AS st11_odds, coalesce(max(pts) FILTER (WHERE slot = 11), 0.0) AS st11_pts,
       coalesce(max(o) FILTER (WHERE slot = 12), 999.0) AS st12_odds, coalesce(max(pts) FILTER (WHERE slot = 12), 0.0) AS st12_pts,
       coalesce(max(o) FILTER (WHERE slot = 13), 999.0) AS st13_odds, coalesce(max(pts) FILTER (WHERE slot = 13), 0.0) AS st13_pts,
       coalesce(max(o) FILTER (WHERE slot = 14), 999.0) AS st14_odds, coalesce(max(pts) FILTER (WHERE slot = 14), 0.0) AS st14_pts
FROM v GROUP BY race_id
