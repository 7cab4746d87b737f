-- Distinct statement rows failing a check, with the first failing reason.
WITH r AS (SELECT DISTINCT * FROM statement_rows),
last AS (SELECT account, file_name, max(row_no) AS last_row FROM r GROUP BY account, file_name),
x AS (
  SELECT r.*, last.last_row,
    coalesce(
      list_filter(list_transform(regexp_extract_all(file_name, '(\d{4}-\d{2}-\d{2})', 1),
                                 lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)[1],
      CASE WHEN regexp_full_match(trade_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(trade_date, '\d{8}') THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE)
           WHEN regexp_full_match(trade_date, '\d{1,7}') AND TRY_CAST(trade_date AS INTEGER) <= 2958465
             THEN DATE '1899-12-30' + TRY_CAST(trade_date AS INTEGER) END
    ) AS d,
    regexp_replace(side, '[\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g') AS s
  FROM r JOIN last USING (account, file_name)
)
SELECT account, file_name, row_no, reason FROM (
  SELECT account, file_name, row_no,
    CASE WHEN row_no >= last_row THEN 'total_row'
         WHEN NOT coalesce(contains(contract, 'IM'), false) THEN 'not_im'
         WHEN lots IS NULL OR lots <= 0 THEN 'bad_lots'
         WHEN d IS NULL THEN 'no_date'
         WHEN s IS NULL OR s NOT IN ('买', '卖') THEN 'bad_side'
         WHEN fee IS NULL THEN 'no_fee' END AS reason
  FROM x
) WHERE reason IS NOT NULL
