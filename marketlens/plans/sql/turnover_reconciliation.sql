-- Per session and exchange: published A-share turnover against the sum of the securities' bars.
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
published AS (
  SELECT trade_date, 'sh' AS market, sh_yi AS published_yi FROM t UNION ALL SELECT trade_date, 'sz', sz_yi FROM t
),
bars AS (
  SELECT DISTINCT market, symbol, trade_date, amount FROM daily_bars
  WHERE regexp_matches(market || symbol, '^(sh60|sh68|sz00|sz30)') AND amount::VARCHAR NOT IN ('nan', '-nan')
),
summed AS (
  SELECT trade_date, market, count(*) FILTER (amount > 0) AS securities, sum(amount) / 1e8 AS bars_yi,
         sum(amount) FILTER (regexp_matches(market || symbol, '^(sh60|sh688|sz000|sz300)')) / 1e8 AS universe_yi
  FROM bars GROUP BY trade_date, market
)
SELECT trade_date, market, published_yi, coalesce(securities, 0) AS securities, coalesce(bars_yi, 0) AS bars_yi,
       coalesce(universe_yi, 0) AS universe_yi, coalesce(bars_yi, 0) / nullif(published_yi, 0) * 100 AS coverage
FROM published LEFT JOIN summed USING (trade_date, market)
