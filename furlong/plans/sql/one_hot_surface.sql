-- Surface indicators of the scoring entries for the training card surfaces A, D and T.
WITH scoring AS (
@scoring
)
SELECT race_id, slot,
       CASE WHEN upper(surface) = 'A' THEN 1 ELSE 0 END AS surface_A,
       CASE WHEN upper(surface) = 'D' THEN 1 ELSE 0 END AS surface_D,
       CASE WHEN upper(surface) = 'T' THEN 1 ELSE 0 END AS surface_T
FROM scoring
