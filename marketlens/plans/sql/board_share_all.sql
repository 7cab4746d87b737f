-- Every board's turnover in yi and its share (%) of the market total per report session.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date BETWEEN DATE '2025-10-13' AND DATE '2025-12-31' ORDER BY trade_date DESC LIMIT 28),
sz AS (
  SELECT trade_date, count(*) AS n,
         coalesce(sum(CASE WHEN category IN ('主板A股', '创业板A股') THEN amount END), 0) / 1e8 AS yi
  FROM (SELECT DISTINCT * FROM szse_daily) GROUP BY trade_date
),
sh AS (SELECT trade_date, arg_min(coalesce(main_a, 0) + coalesce(star, 0), row_no) AS yi FROM sse_daily WHERE metric = '成交金额' GROUP BY trade_date),
total AS (
  SELECT s.trade_date, CASE WHEN sz.n >= 14 THEN sz.yi END + sh.yi AS total_yi
  FROM s LEFT JOIN sz USING (trade_date) LEFT JOIN sh USING (trade_date)
),
b AS (SELECT DISTINCT symbol, trade_date, amount / 1e8 AS amount_yi FROM board_bars),
g AS (SELECT symbol, trade_date FROM (SELECT DISTINCT symbol FROM board_bars) CROSS JOIN s)
SELECT g.symbol, g.trade_date, b.amount_yi, b.amount_yi / nullif(total.total_yi, 0) * 100 AS share
FROM g LEFT JOIN b USING (symbol, trade_date) LEFT JOIN total USING (trade_date)
