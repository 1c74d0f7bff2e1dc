-- Pearson correlation of daily returns for symbol pairs requested in the same run (60 common days or more).
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH c AS (
  SELECT symbol, day, open, high, low, close, volume, dividends, stock_splits FROM (
    SELECT upper(ticker) AS symbol, left(Date, 10) AS day, Open AS open, High AS high, Low AS low,
           Close AS close, Volume AS volume, Dividends AS dividends, Stock_Splits AS stock_splits,
           row_number() OVER (PARTITION BY upper(ticker), left(Date, 10) ORDER BY landed_at DESC, ticker_pos DESC) AS rn
    FROM price_bars
  ) WHERE rn = 1
), l AS (
  SELECT symbol, day, close, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS prev_close FROM c
), r AS (
  SELECT symbol, day, close / prev_close - 1 AS ret FROM l
  WHERE close > 0 AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND prev_close > 0 AND NOT (CAST(prev_close AS VARCHAR) IN ('nan', '-nan'))
), s AS (
  SELECT DISTINCT run_id, upper(ticker_raw) AS symbol FROM watchlist
), p AS (
  SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
  FROM s a JOIN s b ON a.run_id = b.run_id AND a.symbol < b.symbol
), j AS (
  SELECT p.symbol_a, p.symbol_b, ra.ret AS x, rb.ret AS y
  FROM p JOIN r ra ON ra.symbol = p.symbol_a JOIN r rb ON rb.symbol = p.symbol_b AND rb.day = ra.day
)
SELECT symbol_a, symbol_b, count(*) AS days,
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE corr(x, y) END AS corr
FROM j
GROUP BY symbol_a, symbol_b
HAVING count(*) >= 60
