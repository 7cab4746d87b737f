-- Per security: bar-file defects a turnover job has to handle.
WITH s AS (SELECT DISTINCT trade_date FROM session_days),
d AS (SELECT DISTINCT * FROM daily_bars),
raw AS (SELECT market, symbol, count(*) AS rows FROM daily_bars GROUP BY market, symbol),
dd AS (SELECT market, symbol, count(*) AS distinct_rows,
              count_if(volume = 0) AS halted,
              count_if(amount IS NULL OR amount::VARCHAR IN ('nan', '-nan')) AS nan_amount
       FROM d GROUP BY market, symbol),
dates AS (SELECT market, symbol, trade_date, count(*) AS k, trade_date IN (SELECT trade_date FROM s) AS is_s
          FROM d GROUP BY market, symbol, trade_date),
ds AS (SELECT market, symbol, count_if(k > 1) AS conflicts, count_if(NOT is_s) AS off_calendar,
              min(CASE WHEN is_s THEN trade_date END) AS first_date, max(CASE WHEN is_s THEN trade_date END) AS last_date,
              count_if(is_s) AS have
       FROM dates GROUP BY market, symbol)
SELECT raw.market, raw.symbol, raw.rows, raw.rows - dd.distinct_rows AS repeats, ds.conflicts, ds.off_calendar,
       ds.first_date, ds.last_date,
       coalesce((SELECT count(*) FROM s WHERE s.trade_date BETWEEN ds.first_date AND ds.last_date), 0) - ds.have AS missing,
       dd.halted, dd.nan_amount
FROM raw JOIN dd USING (market, symbol) JOIN ds USING (market, symbol)
