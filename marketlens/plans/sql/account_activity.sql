-- Per account: statement files by kind, fill rows, IM rows, lots and active days.
WITH r AS (SELECT DISTINCT * FROM statement_rows),
last AS (SELECT account, file_name, max(row_no) AS last_row FROM r GROUP BY account, file_name),
files AS (
  SELECT account,
    count_if(len(list_filter(list_transform(regexp_extract_all(file_name, '(\d{4}-\d{2}-\d{2})', 1),
             lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)) > 0) AS daily_files,
    count_if(len(list_filter(list_transform(regexp_extract_all(file_name, '(\d{4}-\d{2}-\d{2})', 1),
             lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)) = 0) AS monthly_files
  FROM (SELECT DISTINCT account, file_name FROM r) GROUP BY account
),
body AS (
  SELECT r.*, contains(r.contract, 'IM') AS im,
    coalesce(
      list_filter(list_transform(regexp_extract_all(file_name, '(\d{4}-\d{2}-\d{2})', 1),
                                 lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)[1],
      CASE WHEN regexp_full_match(trade_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(trade_date, '\d{8}') THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE)
           WHEN regexp_full_match(trade_date, '\d{1,7}') AND TRY_CAST(trade_date AS INTEGER) <= 2958465
             THEN DATE '1899-12-30' + TRY_CAST(trade_date AS INTEGER) END
    ) AS d
  FROM r JOIN last USING (account, file_name) WHERE r.row_no < last.last_row
),
f AS (
  SELECT account, count(*) AS fill_rows, count_if(im) AS im_fill_rows, sum(CASE WHEN im THEN lots END) AS lots,
         min(CASE WHEN im THEN d END) AS first_date, max(CASE WHEN im THEN d END) AS last_date,
         count(DISTINCT CASE WHEN im THEN d END) AS active_days
  FROM body GROUP BY account
)
SELECT account, daily_files, monthly_files, coalesce(fill_rows, 0) AS fill_rows, coalesce(im_fill_rows, 0) AS im_fill_rows,
       lots, first_date, last_date, coalesce(active_days, 0) AS active_days
FROM files LEFT JOIN f USING (account)
