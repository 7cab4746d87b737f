-- Per session of the period: sum of the 20 largest distinct universe amounts in yi.
WITH s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date BETWEEN DATE '2024-01-02' AND DATE '2025-12-31'),
u AS (
  SELECT DISTINCT * FROM daily_bars
  WHERE (market || symbol LIKE 'sh60%' OR market || symbol LIKE 'sh688%' OR market || symbol LIKE 'sz000%' OR market || symbol LIKE 'sz300%')
),
r AS (
  SELECT trade_date, amount, row_number() OVER (PARTITION BY trade_date ORDER BY amount DESC) AS rn
  FROM u WHERE amount IS NOT NULL AND amount::VARCHAR NOT IN ('nan', '-nan')
),
t AS (SELECT trade_date, sum(amount) / 1e8 AS yi, count(*) AS m FROM r WHERE rn <= 20 GROUP BY trade_date)
SELECT s.trade_date, coalesce(t.yi, 0) AS amount_yi, CAST(coalesce(t.m, 0) AS INTEGER) AS members
FROM s LEFT JOIN t USING (trade_date)
