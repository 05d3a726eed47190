-- Matched bids and untracked sales together.
SELECT * EXCLUDE (gap_seconds) FROM matched_lot_bids
UNION ALL BY NAME
SELECT * FROM untracked_lot_bids
