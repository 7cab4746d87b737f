-- One amount per security and report session; gaps and NaN are NULL.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date BETWEEN DATE '2025-10-13' AND DATE '2025-12-31' ORDER BY trade_date DESC LIMIT 28),
sym AS (SELECT DISTINCT market, symbol FROM daily_bars),
b AS (SELECT DISTINCT market, symbol, trade_date, CASE WHEN amount::VARCHAR IN ('nan', '-nan') THEN NULL ELSE amount END AS amount FROM daily_bars)
SELECT sym.market, sym.symbol, s.trade_date, b.amount
FROM sym CROSS JOIN s LEFT JOIN b USING (market, symbol, trade_date)
