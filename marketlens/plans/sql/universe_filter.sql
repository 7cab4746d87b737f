-- Daily bars whose market || symbol starts with sh60, sh688, sz000 or sz300.
SELECT * FROM daily_bars
WHERE starts_with(market || symbol, 'sh60') OR starts_with(market || symbol, 'sh688')
   OR starts_with(market || symbol, 'sz000') OR starts_with(market || symbol, 'sz300')
