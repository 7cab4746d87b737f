-- Distinct symbols of the four board lists and how many lists hold each.
SELECT symbol, CAST(count(DISTINCT board) AS INTEGER) AS board_count
FROM quote_snapshots WHERE board IN ('沪A', '深A', '创业板', '科创板')
GROUP BY symbol
