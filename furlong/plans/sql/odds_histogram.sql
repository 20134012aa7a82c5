-- Twenty equal-width bins of final odds per outcome; the maximum falls in the last bin.
WITH results AS (
@results
), o AS (
    SELECT odds, CASE WHEN finish_position = 1 THEN 'win' ELSE 'other' END AS outcome FROM results WHERE odds IS NOT NULL
), edges AS (
    SELECT min(odds) AS lo, (max(odds) - min(odds)) / 20 AS width FROM o
), binned AS (
    SELECT outcome, CAST(least(floor((odds - lo) / width) + 1, 20) AS INTEGER) AS bin, lo, width FROM o, edges
)
SELECT outcome, bin, lo + (bin - 1) * width AS lower, lo + bin * width AS upper, count(*) AS rows
FROM binned GROUP BY outcome, bin, lo, width
