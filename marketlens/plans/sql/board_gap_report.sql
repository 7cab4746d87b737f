-- Per board: report-window sessions with no bar, with the name on its latest row.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date BETWEEN DATE '2025-10-13' AND DATE '2025-12-31' ORDER BY trade_date DESC LIMIT 28),
boards AS (SELECT symbol, arg_max(name, trade_date) AS name FROM board_bars GROUP BY symbol),
have AS (SELECT DISTINCT symbol, trade_date FROM board_bars)
SELECT boards.symbol, s.trade_date, boards.name
FROM boards CROSS JOIN s
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.symbol = boards.symbol AND h.trade_date = s.trade_date)
