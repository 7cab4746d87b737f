-- Distinct dated amounts of board 微盘股 and of every sz security, 2025-11-03 to 2025-12-05.
SELECT * FROM (
  SELECT 'board' AS source, symbol, trade_date, CASE WHEN amount::VARCHAR IN ('nan', '-nan') THEN NULL ELSE amount END AS amount
  FROM (SELECT DISTINCT * FROM board_bars) WHERE name = '微盘股' AND trade_date BETWEEN DATE '2025-11-03' AND DATE '2025-12-05'
  UNION ALL
  SELECT 'stock', symbol, trade_date, CASE WHEN amount::VARCHAR IN ('nan', '-nan') THEN NULL ELSE amount END
  FROM (SELECT DISTINCT * FROM daily_bars) WHERE trade_date BETWEEN DATE '2025-11-03' AND DATE '2025-12-05'
    AND market = 'sz'
)
