-- Per account: net result in yuan and its deepest fall from an earlier high (0 at the start).
WITH r AS (SELECT DISTINCT * FROM statement_rows),
last AS (SELECT account, file_name, max(row_no) AS last_row FROM r GROUP BY account, file_name),
body AS (SELECT r.* FROM r JOIN last USING (account, file_name) WHERE r.row_no < last.last_row),
fills AS (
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
lots AS (SELECT f.*, CAST(unnest(range(1, f.lots + 1)) AS INTEGER) AS lot_no FROM fills f),
pos AS (
  SELECT *, CASE side WHEN '买' THEN 1 WHEN '卖' THEN -1 END AS sgn,
         sum(CASE side WHEN '买' THEN 1 WHEN '卖' THEN -1 END) OVER (
           PARTITION BY account ORDER BY trade_date NULLS FIRST, file_name, row_no, lot_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM lots
),
roles AS (SELECT *, abs(p) > abs(p - sgn) AS is_open, greatest(abs(p), abs(p - sgn)) AS depth FROM pos),
nxt AS (
  SELECT *, lead(file_name) OVER w AS c_file, lead(row_no) OVER w AS c_row, lead(lot_no) OVER w AS c_lot
  FROM roles WINDOW w AS (PARTITION BY account, depth ORDER BY trade_date NULLS FIRST, file_name, row_no, lot_no)
),
pairs AS (
  SELECT o.account, o.file_name AS open_file_name, o.row_no AS open_row_no, o.lot_no AS open_lot_no,
         c.file_name AS close_file_name, c.row_no AS close_row_no, c.lot_no AS close_lot_no,
         o.contract,
         o.trade_date AS open_date, o.trade_time AS open_time, o.side AS open_side, o.price AS open_price,
         o.offset_flag AS open_flag, o.fee_per_lot AS open_fee,
         c.trade_date AS close_date, c.trade_time AS close_time, c.side AS close_side, c.price AS close_price,
         c.offset_flag AS close_flag, c.fee_per_lot AS close_fee,
         CASE WHEN o.side = '买' THEN c.price - o.price ELSE o.price - c.price END AS pnl
  FROM nxt o JOIN roles c
    ON c.account = o.account AND c.file_name = o.c_file AND c.row_no = o.c_row AND c.lot_no = o.c_lot
  WHERE o.is_open
),
daily AS (
  SELECT account, close_date, count(*) AS pairs, sum(coalesce(pnl, 0)) * 200 AS gross_yuan,
         sum(coalesce(open_fee, 0)) + sum(coalesce(close_fee, 0)) AS fees_yuan
  FROM pairs GROUP BY account, close_date
),
cum AS (
  SELECT d.account, d.close_date, sum(e.gross_yuan - e.fees_yuan) AS cum
  FROM daily d JOIN daily e ON e.account = d.account AND e.close_date <= d.close_date GROUP BY ALL
),
falls AS (
  SELECT c.account, c.close_date, c.cum, greatest(max(e.cum), 0) - c.cum AS drawdown
  FROM cum c JOIN cum e ON e.account = c.account AND e.close_date <= c.close_date GROUP BY c.account, c.close_date, c.cum
)
SELECT account, arg_max(cum, close_date) AS net_yuan, max(drawdown) AS max_drawdown,
       CASE WHEN max(drawdown) > 0 THEN arg_max(close_date, drawdown) END AS trough_date
FROM falls GROUP BY account
