-- Shanghai A-share turnover in yi per day from the lowest-row_no turnover row.
SELECT trade_date, arg_min(coalesce(main_a, 0) + coalesce(star, 0), row_no) AS amount_yi
FROM sse_daily WHERE metric = '成交金额'
GROUP BY trade_date
