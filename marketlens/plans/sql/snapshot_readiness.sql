-- Per session of the period: distinct Shenzhen rows, Shanghai turnover row present, ready.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date BETWEEN DATE '2024-01-02' AND DATE '2025-12-31'),
sz AS (SELECT trade_date, count(*) AS n FROM (SELECT DISTINCT * FROM szse_daily) GROUP BY trade_date),
sh AS (SELECT DISTINCT trade_date FROM sse_daily WHERE metric = '成交金额')
SELECT s.trade_date, coalesce(sz.n, 0) AS szse_rows, sh.trade_date IS NOT NULL AS sse_ok,
       coalesce(sz.n, 0) >= 14 AND sh.trade_date IS NOT NULL AS ready
FROM s LEFT JOIN sz USING (trade_date) LEFT JOIN sh ON sh.trade_date = s.trade_date
