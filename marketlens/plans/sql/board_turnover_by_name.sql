-- Turnover in yi of the boards named 微盘股 and 百元股 per draft session (the 10
-- sessions before 2025-12-31); NULL on a session without the board's row.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date <= DATE '2025-12-30' ORDER BY trade_date DESC LIMIT 10),
b AS (SELECT DISTINCT name, trade_date, amount / 1e8 AS amount_yi FROM board_bars WHERE name IN ('微盘股', '百元股')),
g AS (SELECT name, trade_date FROM s CROSS JOIN (VALUES ('微盘股'), ('百元股')) v(name))
SELECT g.name, g.trade_date, b.amount_yi FROM g LEFT JOIN b USING (name, trade_date)
