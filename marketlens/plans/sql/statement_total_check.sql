-- Every statement file's fills against its own total row.
WITH r AS (
  SELECT *, row_no = max(row_no) OVER (PARTITION BY account, file_name) AND coalesce(contract = '合计', false) AS is_total
  FROM (SELECT DISTINCT * FROM statement_rows)
),
f AS (
  SELECT account, file_name, count(*) FILTER (NOT is_total) AS fills,
         CAST(coalesce(sum(lots) FILTER (NOT is_total), 0) AS BIGINT) AS lots,
         coalesce(sum(fee) FILTER (NOT is_total), 0) AS fee,
         CAST(max(lots) FILTER (is_total) AS BIGINT) AS total_lots, max(fee) FILTER (is_total) AS total_fee,
         bool_or(is_total) AS has_total
  FROM r GROUP BY account, file_name
)
SELECT * EXCLUDE (has_total),
       CASE WHEN NOT has_total THEN 'no_total' WHEN lots IS DISTINCT FROM total_lots THEN 'lots_differ'
            WHEN total_fee IS NULL OR abs(total_fee - fee) > 0.005 THEN 'fee_differs' ELSE 'ok' END AS status
FROM f
