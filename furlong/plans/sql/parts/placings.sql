-- Placings of each scoring race's latest chart version.
SELECT race_id, slot, max(fin = 1) AS won, max(win_payoff) AS payoff
FROM (SELECT upper(trim(track_code)) || '-' || race_date || '-R' || printf('%02d', race_number) AS race_id,
             post_pos AS slot, official_fin AS fin, win_payoff, loaded_at FROM scoring_results)
WHERE race_id IS NOT NULL
GROUP BY race_id, slot, loaded_at
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY race_id)
