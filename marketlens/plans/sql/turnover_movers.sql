-- Per session: the 20 securities whose share of market turnover rose most since the session before.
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
),
days AS (SELECT trade_date, nullif(sz_yi + sh_yi, 0) AS total_yi, row_number() OVER (ORDER BY trade_date) AS n FROM t),
shares AS (
  SELECT d.n, d.trade_date, b.market, b.symbol, b.amount / 1e8 / d.total_yi * 100 AS share
  FROM (SELECT DISTINCT market, symbol, trade_date, amount FROM daily_bars) b JOIN days d USING (trade_date)
  WHERE regexp_matches(b.market || b.symbol, '^(sh60|sh688|sz000|sz300)') AND b.amount::VARCHAR NOT IN ('nan', '-nan') AND d.total_yi IS NOT NULL
)
SELECT a.trade_date, CAST(row_number() OVER w AS INTEGER) AS rank, a.market, a.symbol, a.share, a.share - b.share AS gain
FROM shares a JOIN shares b ON b.market = a.market AND b.symbol = a.symbol AND b.n = a.n - 1
WHERE a.share > b.share
WINDOW w AS (PARTITION BY a.trade_date ORDER BY a.share - b.share DESC, a.market, a.symbol)
QUALIFY row_number() OVER w <= 20
