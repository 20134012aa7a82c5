-- Kelly stake fraction of every draw row from its win probability and decimal card odds.
WITH stakes AS (
@stakes
)
SELECT race_id, slot, odds, p_win, kelly FROM stakes
