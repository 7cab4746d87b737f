-- Today's listing snapshot as the live feed shows it at 2025-12-31 16:00: per
-- board and security, the latest quote fetched that day up to then (one with a
-- turnover rate beats one without), in the twelve-column bar layout.
SELECT trade_date, board, symbol, name, open, close, high, low, volume, amount,
       amplitude, change_pct, change, turnover_rate, fetched_at
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY board, symbol
                              ORDER BY turnover_rate IS NOT NULL DESC, fetched_at DESC) AS rn
    FROM quote_snapshots
    WHERE trade_date = DATE '2025-12-31'
      AND fetched_at >= TIMESTAMP '2025-12-31 00:00:00'
      AND fetched_at <= TIMESTAMP '2025-12-31 16:00:00'
)
WHERE rn = 1
