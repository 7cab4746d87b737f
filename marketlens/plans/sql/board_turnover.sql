-- Turnover in yi of boards 880823 and 880878 per report session.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date BETWEEN DATE '2025-10-13' AND DATE '2025-12-31' ORDER BY trade_date DESC LIMIT 28),
b AS (SELECT DISTINCT symbol, trade_date, amount / 1e8 AS amount_yi FROM board_bars WHERE symbol IN ('880823', '880878')),
g AS (SELECT symbol, trade_date FROM s CROSS JOIN (VALUES ('880823'), ('880878')) v(symbol))
SELECT g.symbol, g.trade_date, b.amount_yi FROM g LEFT JOIN b USING (symbol, trade_date)
