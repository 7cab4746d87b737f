-- Per snapshot day and board: rows, rows missing measures, percent missing, last fetch.
SELECT trade_date, board, count(*) AS total, count_if(turnover_rate IS NULL) AS missing,
       count_if(turnover_rate IS NULL) / count(*) * 100 AS pct_missing, max(fetched_at) AS last_fetched
FROM quote_snapshots GROUP BY trade_date, board
