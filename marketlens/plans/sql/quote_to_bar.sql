-- Listing snapshots in the twelve-column bar layout, keyed by day and board.
SELECT trade_date, board, symbol, name, open, close, high, low, volume, amount, amplitude, change_pct, change, turnover_rate
FROM quote_snapshots
