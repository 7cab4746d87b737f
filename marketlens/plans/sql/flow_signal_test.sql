-- Per segment, label and index: how the index moved on the sessions that followed.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date BETWEEN DATE '2024-01-02' AND DATE '2025-12-31'),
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
board AS (SELECT DISTINCT symbol, trade_date, amount / 1e8 AS yi FROM board_bars WHERE symbol IN ('880823', '880878')),
u AS (
  SELECT DISTINCT * FROM daily_bars
  WHERE (starts_with(market || symbol, 'sh60') OR starts_with(market || symbol, 'sh688')
      OR starts_with(market || symbol, 'sz000') OR starts_with(market || symbol, 'sz300'))
),
ranked AS (
  SELECT trade_date, amount, row_number() OVER (PARTITION BY trade_date ORDER BY amount DESC) AS rn
  FROM u WHERE amount IS NOT NULL AND amount::VARCHAR NOT IN ('nan', '-nan')
),
top AS (SELECT trade_date, sum(amount) / 1e8 AS yi FROM ranked WHERE rn <= 20 GROUP BY trade_date),
seg AS (
  SELECT s.trade_date, 'csi300' AS segment, csi.yi AS segment_yi FROM s LEFT JOIN csi USING (trade_date)
  UNION ALL SELECT s.trade_date, 'micro_cap', b.yi FROM s LEFT JOIN board b ON b.trade_date = s.trade_date AND b.symbol = '880823'
  UNION ALL SELECT s.trade_date, 'hundred_yuan', b.yi FROM s LEFT JOIN board b ON b.trade_date = s.trade_date AND b.symbol = '880878'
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
labels AS (
  SELECT trade_date, segment, CASE WHEN round_even(change * 100, 0) > 0 THEN 'red' WHEN round_even(change * 100, 0) < 0 THEN 'green' ELSE 'black' END AS label
  FROM chg
),
pairs AS (SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS next FROM s),
closes AS (SELECT DISTINCT symbol, trade_date, close FROM index_bars WHERE close > 0 AND close::VARCHAR NOT IN ('nan', '-nan')),
moved AS (
  SELECT a.symbol, a.trade_date, (b.close / a.close - 1) * 100 AS r
  FROM pairs JOIN closes a ON a.trade_date = pairs.trade_date JOIN closes b ON b.trade_date = pairs.next AND b.symbol = a.symbol
)
SELECT segment, label, symbol, count(*) AS sessions, count(*) FILTER (r > 0) AS up, avg(r) AS mean_return
FROM labels JOIN moved USING (trade_date) GROUP BY segment, label, symbol
