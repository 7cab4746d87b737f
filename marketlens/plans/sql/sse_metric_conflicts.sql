-- Days with more than one Shanghai turnover row: copies, value used, largest gap to the others.
WITH t AS (SELECT DISTINCT * FROM sse_daily WHERE metric = '成交金额'),
v AS (SELECT trade_date, row_no, coalesce(main_a, 0) + coalesce(star, 0) AS v FROM t),
d AS (SELECT trade_date, count(*) AS copies, arg_min(v, row_no) AS used_yi, min(row_no) AS first_row FROM v GROUP BY trade_date HAVING count(*) > 1)
SELECT d.trade_date, d.copies, d.used_yi, max(abs(d.used_yi - v.v)) AS max_other_diff
FROM d JOIN v ON v.trade_date = d.trade_date AND v.row_no <> d.first_row
GROUP BY d.trade_date, d.copies, d.used_yi
