-- The results table: latest chart version per race key, one row per finisher.
WITH chart_rows AS (
    SELECT DISTINCT * FROM chart_entries WHERE race_number IS NOT NULL
), keyed AS (
    SELECT
        upper(trim(track_code)) || '-' || strftime(try_cast(race_date AS DATE), '%Y-%m-%d') || '-R'
            || printf('%02d', race_number) AS race_id,
        entry_seq AS slot,
        regexp_replace(trim(horse_name), '^(?i)dh-', '') AS horse,
        regexp_matches(trim(horse_name), '^(?i)dh-') AS dead_heat,
        official_fin AS finish_position,
        list_filter(points_of_call, lambda p: p.which = 'FINAL')[1].lengths AS lengths_back,
        dollar_odds AS odds,
        speed_rating,
        nullif(concat_ws(' ', nullif(trim(jockey_first), ''), nullif(trim(jockey_middle), ''),
                         nullif(trim(jockey_last), '')), '') AS jockey,
        nullif(concat_ws(' ', nullif(trim(trainer_first), ''), nullif(trim(trainer_middle), ''),
                         nullif(trim(trainer_last), '')), '') AS trainer,
        win_payoff, place_payoff, show_payoff, loaded_at
    FROM chart_rows
), folded AS (
    SELECT *, nullif(trim(regexp_replace(regexp_replace(
                   replace(replace(lower(horse), chr(8216), ''''), chr(8217), ''''),
                   '[^a-z0-9'' ]', '', 'g'), ' +', ' ', 'g')), '') AS horse_key
    FROM keyed
), latest AS (
    SELECT * FROM folded
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY race_id)
), one_per_horse AS (
    SELECT * FROM latest
    QUALIFY row_number() OVER (PARTITION BY race_id, coalesce(horse_key, '#' || slot) ORDER BY slot DESC, finish_position ASC NULLS LAST,
                                odds ASC NULLS LAST, speed_rating ASC NULLS LAST, lengths_back ASC NULLS LAST, horse,
                                dead_heat, jockey ASC NULLS LAST, trainer ASC NULLS LAST, win_payoff ASC NULLS LAST,
                                place_payoff ASC NULLS LAST, show_payoff ASC NULLS LAST) = 1
), races AS (
    SELECT DISTINCT
        upper(trim(track_code)) || '-' || strftime(try_cast(race_date AS DATE), '%Y-%m-%d') || '-R'
            || printf('%02d', race_number) AS race_id,
        loaded_at, surface, track_condition, distance, purse, win_time
    FROM chart_races WHERE race_number IS NOT NULL
)
SELECT e.race_id, e.slot, e.horse, e.horse_key, e.dead_heat, e.finish_position, e.lengths_back, e.odds,
       e.speed_rating, e.jockey, e.trainer, e.win_payoff, e.place_payoff, e.show_payoff,
       r.surface, r.track_condition, r.distance, r.purse, r.win_time, e.loaded_at
FROM one_per_horse e
LEFT JOIN races r ON r.race_id = e.race_id AND r.loaded_at = e.loaded_at
