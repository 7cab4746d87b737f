-- CSI 300 turnover in yi (hk_stock_amount / 100) per report session.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date BETWEEN DATE '2025-10-13' AND DATE '2025-12-31' ORDER BY trade_date DESC LIMIT 28),
i AS (SELECT DISTINCT trade_date, hk_stock_amount / 100 AS amount_yi FROM index_bars WHERE symbol = '62#000300')
SELECT s.trade_date, i.amount_yi FROM s LEFT JOIN i USING (trade_date)
