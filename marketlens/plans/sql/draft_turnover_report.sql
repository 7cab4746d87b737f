-- The report with draft settings: 10 sessions before 2025-12-31, boards by name, top-20 universe from listings.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date < DATE '2025-12-31' ORDER BY trade_date DESC LIMIT 10),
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
csi AS (SELECT DISTINCT trade_date, hk_stock_amount / 100 AS yi FROM index_bars WHERE symbol = '62#000300'),
board AS (SELECT DISTINCT name AS symbol, trade_date, amount / 1e8 AS yi FROM board_bars WHERE name IN ('微盘股', '百元股')),
u AS (
  SELECT DISTINCT * FROM daily_bars
  WHERE symbol IN (SELECT symbol FROM quote_snapshots WHERE board IN ('沪A', '深A', '创业板', '科创板'))
),
ranked AS (
  SELECT trade_date, amount, row_number() OVER (PARTITION BY trade_date ORDER BY amount DESC) AS rn
  FROM u WHERE amount IS NOT NULL AND amount::VARCHAR NOT IN ('nan', '-nan')
),
top AS (SELECT trade_date, sum(amount) / 1e8 AS yi FROM ranked WHERE rn <= 20 GROUP BY trade_date),
seg AS (
  SELECT s.trade_date, 'csi300' AS segment, csi.yi AS segment_yi FROM s LEFT JOIN csi USING (trade_date)
  UNION ALL SELECT s.trade_date, 'micro_cap', b.yi FROM s LEFT JOIN board b ON b.trade_date = s.trade_date AND b.symbol = '微盘股'
  UNION ALL SELECT s.trade_date, 'hundred_yuan', b.yi FROM s LEFT JOIN board b ON b.trade_date = s.trade_date AND b.symbol = '百元股'
  UNION ALL SELECT s.trade_date, 'top20', coalesce(top.yi, 0) FROM s LEFT JOIN top USING (trade_date)
),
shares AS (
  SELECT seg.trade_date, segment, segment_yi, total_yi, segment_yi / nullif(total_yi, 0) * 100 AS share
  FROM seg JOIN total USING (trade_date)
),
chg AS (
  SELECT *, (share / nullif(lag(share) OVER (PARTITION BY segment ORDER BY trade_date), 0) - 1) * 100 AS change
  FROM shares
),
report AS (
  SELECT trade_date,
    round_even(max(CASE WHEN segment = 'csi300' THEN share END) * 100, 0) / 100 + 0.0 AS csi300_share,
    round_even(max(CASE WHEN segment = 'csi300' THEN change END) * 100, 0) / 100 + 0.0 AS csi300_change,
    round_even(max(CASE WHEN segment = 'micro_cap' THEN share END) * 100, 0) / 100 + 0.0 AS micro_cap_share,
    round_even(max(CASE WHEN segment = 'micro_cap' THEN change END) * 100, 0) / 100 + 0.0 AS micro_cap_change,
    round_even(max(CASE WHEN segment = 'hundred_yuan' THEN share END) * 100, 0) / 100 + 0.0 AS hundred_yuan_share,
    round_even(max(CASE WHEN segment = 'hundred_yuan' THEN change END) * 100, 0) / 100 + 0.0 AS hundred_yuan_change,
    round_even(max(CASE WHEN segment = 'top20' THEN share END) * 100, 0) / 100 + 0.0 AS top20_share,
    round_even(max(CASE WHEN segment = 'top20' THEN change END) * 100, 0) / 100 + 0.0 AS top20_change
  FROM chg GROUP BY trade_date
)
SELECT * FROM report
