-- Scoring odds and purse as z-scores with mean and sample deviation of the training cards.
WITH entries AS (
@entries
), scoring AS (
@scoring
), m AS (
    SELECT avg(odds) AS mo, stddev_samp(odds) AS so, avg(purse) AS mp, stddev_samp(purse) AS sp FROM entries
)
SELECT race_id, slot,
       CASE WHEN coalesce(so, 0) = 0 THEN odds ELSE (odds - mo) / so END AS odds_z,
       CASE WHEN coalesce(sp, 0) = 0 THEN purse ELSE (purse - mp) / sp END AS purse_z
FROM scoring, m
