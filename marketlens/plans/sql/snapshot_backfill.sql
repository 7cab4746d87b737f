-- The 2025-12-30 listing snapshot with unfilled rows completed from that day's bars.
WITH q AS (SELECT * FROM quote_snapshots WHERE trade_date = DATE '2025-12-30'),
b AS (SELECT DISTINCT * FROM daily_bars WHERE trade_date = DATE '2025-12-30'),
j AS (
  SELECT q.board, q.symbol, q.name, q.open AS q_open, q.close AS q_close, q.high AS q_high, q.low AS q_low,
         q.volume AS q_volume, q.amount AS q_amount, q.turnover_rate,
         b.open, b.close, b.high, b.low, b.volume, b.amount,
         q.turnover_rate IS NULL AND b.symbol IS NOT NULL AS f
  FROM q LEFT JOIN b ON q.turnover_rate IS NULL AND b.symbol = q.symbol
    AND b.market = CASE WHEN starts_with(q.symbol, '6') THEN 'sh' ELSE 'sz' END
)
SELECT board, symbol, name,
  CASE WHEN f THEN open ELSE q_open END AS open,
  CASE WHEN f THEN close ELSE q_close END AS close,
  CASE WHEN f THEN high ELSE q_high END AS high,
  CASE WHEN f THEN low ELSE q_low END AS low,
  CASE WHEN f THEN CAST(floor(volume / 100) AS BIGINT) ELSE q_volume END AS volume,
  CASE WHEN f THEN (CASE WHEN amount::VARCHAR IN ('nan', '-nan') THEN NULL ELSE amount END) ELSE q_amount END AS amount,
  turnover_rate, f AS filled
FROM j
