-- Daily statement files first landed after the session following their date.
WITH r AS (SELECT DISTINCT * FROM statement_rows),
last AS (SELECT account, file_name, max(row_no) AS last_row FROM r GROUP BY account, file_name),
files AS (
  SELECT account, file_name, min(landed_at) AS landed, count_if(row_no < last_row) AS fills,
    list_filter(list_transform(regexp_extract_all(file_name, '(\d{4}-\d{2}-\d{2})', 1),
                lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)[1] AS file_date
  FROM r JOIN last USING (account, file_name) GROUP BY account, file_name
),
s AS (SELECT DISTINCT trade_date FROM session_days)
SELECT account, file_name, file_date, landed,
  (SELECT count(*) FROM s WHERE s.trade_date > f.file_date AND s.trade_date < CAST(f.landed AS DATE)) AS sessions_late,
  fills
FROM files f
WHERE file_date IS NOT NULL
  AND CAST(landed AS DATE) > (SELECT min(trade_date) FROM s WHERE s.trade_date > f.file_date)
