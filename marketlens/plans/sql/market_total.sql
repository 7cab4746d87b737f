-- Per session of the period: Shenzhen and Shanghai A-share turnover, total, ready.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date BETWEEN DATE '2024-01-02' AND DATE '2025-12-31'),
sz AS (
  SELECT trade_date, count(*) AS n,
         coalesce(sum(CASE WHEN category IN ('主板A股', '创业板A股') THEN amount END), 0) / 1e8 AS yi
  FROM (SELECT DISTINCT * FROM szse_daily) GROUP BY trade_date
),
sh AS (SELECT trade_date, arg_min(coalesce(main_a, 0) + coalesce(star, 0), row_no) AS yi FROM sse_daily WHERE metric = '成交金额' GROUP BY trade_date),
t AS (
  SELECT s.trade_date, CASE WHEN sz.n >= 14 THEN sz.yi END AS sz_yi, sh.yi AS sh_yi
  FROM s LEFT JOIN sz USING (trade_date) LEFT JOIN sh USING (trade_date)
)
SELECT trade_date, sz_yi, sh_yi, sz_yi + sh_yi AS total_yi, (sz_yi + sh_yi) IS NOT NULL AS ready FROM t
