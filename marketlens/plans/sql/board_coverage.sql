-- Distinct board rows from 2025-11-03 to 2025-12-31 for boards present on every session of the range.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date BETWEEN DATE '2025-11-03' AND DATE '2025-12-31'),
r AS (SELECT DISTINCT * FROM board_bars WHERE trade_date BETWEEN DATE '2025-11-03' AND DATE '2025-12-31'),
ok AS (
  SELECT symbol FROM (SELECT DISTINCT symbol FROM board_bars) b
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.symbol = b.symbol AND r.trade_date = s.trade_date))
)
SELECT r.symbol, r.name, r.trade_date, r.amount FROM r WHERE r.symbol IN (SELECT symbol FROM ok)
