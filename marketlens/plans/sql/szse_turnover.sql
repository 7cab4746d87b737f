-- Shenzhen A-share turnover in yi per day: main-board A + ChiNext A over distinct rows.
SELECT trade_date,
       coalesce(sum(CASE WHEN category IN ('主板A股', '创业板A股') THEN amount END), 0) / 1e8 AS amount_yi
FROM (SELECT DISTINCT * FROM szse_daily)
GROUP BY trade_date
