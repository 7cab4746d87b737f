-- Universe securities by the last 10 sessions up to 2025-12-31, amounts NULL on gaps.
WITH b AS (
  SELECT DISTINCT market || symbol AS code, trade_date, CASE WHEN amount::VARCHAR IN ('nan', '-nan') THEN NULL ELSE amount END AS amount
  FROM daily_bars
  WHERE starts_with(market || symbol, 'sh60') OR starts_with(market || symbol, 'sh688')
     OR starts_with(market || symbol, 'sz000') OR starts_with(market || symbol, 'sz300')
)
SELECT code,
  max(CASE WHEN trade_date = DATE '2025-12-18' THEN amount END) AS d_20251218,
  max(CASE WHEN trade_date = DATE '2025-12-19' THEN amount END) AS d_20251219,
  max(CASE WHEN trade_date = DATE '2025-12-22' THEN amount END) AS d_20251222,
  max(CASE WHEN trade_date = DATE '2025-12-23' THEN amount END) AS d_20251223,
  max(CASE WHEN trade_date = DATE '2025-12-24' THEN amount END) AS d_20251224,
  max(CASE WHEN trade_date = DATE '2025-12-25' THEN amount END) AS d_20251225,
  max(CASE WHEN trade_date = DATE '2025-12-26' THEN amount END) AS d_20251226,
  max(CASE WHEN trade_date = DATE '2025-12-29' THEN amount END) AS d_20251229,
  max(CASE WHEN trade_date = DATE '2025-12-30' THEN amount END) AS d_20251230,
  max(CASE WHEN trade_date = DATE '2025-12-31' THEN amount END) AS d_20251231
FROM b GROUP BY code
