-- Kept IM fills of the raw rows, dated, stripped, with fee per lot; repeats kept.
WITH fills AS (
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
  FROM statement_rows WHERE contains(contract, 'IM') AND lots > 0
)
SELECT account, file_name, row_no, contract, trade_date, trade_time, side, price, offset_flag, lots, fee_per_lot FROM fills
