-- Per card file: races, starters loaded, rejected and duplicate rows; plus a total row.
WITH entries AS (
@entries
), s AS (
    SELECT *, CASE WHEN regexp_matches(trim(race_number), '^[+-]?[0-9]+$') THEN try_cast(trim(race_number) AS INTEGER) END AS rn
    FROM card_starters
), dups AS (
    SELECT a.source_file, a.n - b.n AS duplicate_rows
    FROM (SELECT source_file, count(*) AS n FROM card_starters GROUP BY source_file) a
    JOIN (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM card_starters) GROUP BY source_file) b USING (source_file)
), per AS (
    SELECT source_file, count(DISTINCT rn) AS races, count(*) FILTER (WHERE rn IS NULL) AS rejected FROM s GROUP BY source_file
), loaded AS (
    SELECT regexp_extract(race_id, '^([A-Z]+)-', 1) AS track, strftime(race_date, '%Y%m%d') AS d, count(*) AS starters
    FROM entries GROUP BY ALL
), files AS (
    SELECT DISTINCT source_file,
           upper(regexp_extract(trim(source_file), '^SIMD([0-9]{8})([A-Za-z]{2,3})_USA\.xml$', 2)) AS track,
           regexp_extract(trim(source_file), '^SIMD([0-9]{8})([A-Za-z]{2,3})_USA\.xml$', 1) AS d
    FROM card_starters
)
SELECT p.source_file, p.races, coalesce(l.starters, 0) AS starters, p.rejected, d.duplicate_rows
FROM per p JOIN files f USING (source_file) JOIN dups d USING (source_file)
LEFT JOIN loaded l ON l.track = f.track AND l.d = f.d
UNION ALL
SELECT NULL, (SELECT count(DISTINCT race_id) FROM entries), (SELECT count(*) FROM entries),
       (SELECT sum(rejected) FROM per), (SELECT sum(duplicate_rows) FROM dups)
