-- The 28 latest distinct sessions from 2025-10-13 up to 2025-12-31 (as of
-- 2025-12-31 16:00, past the 15:00 close), ranked 1 = latest.
SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date DESC) AS INTEGER) AS rank
FROM (
  SELECT DISTINCT trade_date FROM session_days
  WHERE trade_date BETWEEN DATE '2025-10-13' AND DATE '2025-12-31'
  ORDER BY trade_date DESC LIMIT 28
)
