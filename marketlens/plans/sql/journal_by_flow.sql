-- Per account, opening side and micro-cap flow on the session before: round trips, wins and P&L.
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
s AS (SELECT DISTINCT trade_date FROM session_days WHERE trade_date BETWEEN DATE '2024-01-02' AND DATE '2025-12-31'),
sz AS (
  SELECT trade_date, count(*) AS n,
         coalesce(sum(CASE WHEN category IN ('主板A股', '创业板A股') THEN amount END), 0) / 1e8 AS yi
  FROM (SELECT DISTINCT * FROM szse_daily) GROUP BY trade_date
),
sh AS (SELECT trade_date, arg_min(coalesce(main_a, 0) + coalesce(star, 0), row_no) AS yi FROM sse_daily WHERE metric = '成交金额' GROUP BY trade_date),
total AS (
  SELECT s.trade_date, CASE WHEN sz.n >= 14 THEN sz.yi END + sh.yi AS total_yi
  FROM s LEFT JOIN sz USING (trade_date) LEFT JOIN sh USING (trade_date)
),
csi AS (SELECT DISTINCT trade_date, hk_stock_amount / 100 AS yi FROM index_bars WHERE symbol = '62#000300'),
board AS (SELECT DISTINCT symbol, trade_date, amount / 1e8 AS yi FROM board_bars WHERE symbol IN ('880823', '880878')),
u AS (
  SELECT DISTINCT * FROM daily_bars
  WHERE (starts_with(market || symbol, 'sh60') OR starts_with(market || symbol, 'sh688')
      OR starts_with(market || symbol, 'sz000') OR starts_with(market || symbol, 'sz300'))
),
ranked AS (
  SELECT trade_date, amount, row_number() OVER (PARTITION BY trade_date ORDER BY amount DESC) AS rn
  FROM u WHERE amount IS NOT NULL AND amount::VARCHAR NOT IN ('nan', '-nan')
),
top AS (SELECT trade_date, sum(amount) / 1e8 AS yi FROM ranked WHERE rn <= 20 GROUP BY trade_date),
seg AS (
  SELECT s.trade_date, 'csi300' AS segment, csi.yi AS segment_yi FROM s LEFT JOIN csi USING (trade_date)
  UNION ALL SELECT s.trade_date, 'micro_cap', b.yi FROM s LEFT JOIN board b ON b.trade_date = s.trade_date AND b.symbol = '880823'
  UNION ALL SELECT s.trade_date, 'hundred_yuan', b.yi FROM s LEFT JOIN board b ON b.trade_date = s.trade_date AND b.symbol = '880878'
  UNION ALL SELECT s.trade_date, 'top20', coalesce(top.yi, 0) FROM s LEFT JOIN top USING (trade_date)
),
shares AS (
  SELECT seg.trade_date, segment, segment_yi, total_yi, segment_yi / nullif(total_yi, 0) * 100 AS share
  FROM seg JOIN total USING (trade_date)
),
chg AS (
  SELECT *, (share / nullif(lag(share) OVER (PARTITION BY segment ORDER BY trade_date), 0) - 1) * 100 AS change
  FROM shares
),
labels AS (
  SELECT trade_date, segment, CASE WHEN round_even(change * 100, 0) > 0 THEN 'red' WHEN round_even(change * 100, 0) < 0 THEN 'green' ELSE 'black' END AS label
  FROM chg
),
flows AS (
  SELECT p.*, coalesce((SELECT arg_max(label, trade_date) FROM labels l WHERE segment = 'micro_cap' AND l.trade_date < p.open_date), 'black') AS flow
  FROM pairs p
)
SELECT account, open_side, flow, count(*) AS pairs, count(*) FILTER (pnl > 0) AS wins, coalesce(sum(pnl), 0) AS pnl
FROM flows GROUP BY account, open_side, flow
