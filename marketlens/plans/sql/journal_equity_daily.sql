-- Per account and session: result to date in yuan, every fill valued at its contract's mark of the day.
WITH r AS (SELECT DISTINCT * FROM statement_rows),
last AS (SELECT account, file_name, max(row_no) AS last_row FROM r GROUP BY account, file_name),
body AS (SELECT r.* FROM r JOIN last USING (account, file_name) WHERE r.row_no < last.last_row),
all_fills AS (
  SELECT account, file_name, row_no, contract,
    coalesce(
      list_filter(list_transform(regexp_extract_all(file_name, '(\d{4}-\d{2}-\d{2})', 1),
                                 lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)[1],
      CASE WHEN regexp_full_match(trade_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(trade_date, '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(trade_date, '\d{8}') THEN CAST(try_strptime(trade_date, '%Y%m%d') AS DATE)
           WHEN regexp_full_match(trade_date, '\d{1,7}') AND TRY_CAST(trade_date AS INTEGER) <= 2958465
             THEN DATE '1899-12-30' + TRY_CAST(trade_date AS INTEGER) END
    ) AS trade_date,
    trade_time,
    regexp_replace(side, '[\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g') AS side,
    price,
    regexp_replace(offset_flag, '[\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g') AS offset_flag,
    lots, fee / lots AS fee_per_lot, fee, fill_no
  FROM body WHERE contains(contract, 'IM') AND lots > 0
),
per_file AS (
  SELECT account, trade_date, trade_time, contract, side, price, lots, file_name, count(*) AS n
  FROM all_fills GROUP BY ALL
),
kept AS (
  SELECT *, row_number() OVER (
    PARTITION BY account, trade_date, trade_time, contract, side, price, lots ORDER BY n DESC, encode(file_name)) AS place
  FROM per_file
),
marked AS (
  SELECT f.*, k.place FROM all_fills f JOIN kept k
    ON f.account = k.account AND f.file_name = k.file_name AND f.trade_date IS NOT DISTINCT FROM k.trade_date
   AND f.trade_time IS NOT DISTINCT FROM k.trade_time AND f.contract = k.contract AND f.side IS NOT DISTINCT FROM k.side
   AND f.price IS NOT DISTINCT FROM k.price AND f.lots = k.lots
),
fills AS (SELECT * EXCLUDE (place) FROM marked WHERE place = 1),
used AS (SELECT * FROM fills WHERE trade_date IS NOT NULL AND price IS NOT NULL AND price::VARCHAR NOT IN ('nan', '-nan') AND side IN ('买', '卖')),
s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date <= (SELECT max(trade_date) FROM used)),
average AS (SELECT contract, trade_date, sum(price * lots) / sum(lots) AS mark FROM used GROUP BY contract, trade_date),
marks AS (
  SELECT s.trade_date, a.contract, arg_max(a.mark, a.trade_date) AS mark
  FROM s JOIN average a ON a.trade_date <= s.trade_date GROUP BY s.trade_date, a.contract
),
valued AS (
  SELECT u.account, m.trade_date, 200 * CASE u.side WHEN '买' THEN m.mark - u.price ELSE u.price - m.mark END * u.lots AS gross, coalesce(u.fee, 0) AS fee
  FROM used u JOIN marks m ON m.contract = u.contract AND u.trade_date <= m.trade_date
)
SELECT account, trade_date, sum(gross) AS gross_yuan, sum(fee) AS fees_yuan, sum(gross) - sum(fee) AS net_yuan
FROM valued GROUP BY account, trade_date
