-- Close-to-close returns of consolidated bars.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH c AS (
  SELECT symbol, day, open, high, low, close, volume, dividends, stock_splits FROM (
    SELECT upper(ticker) AS symbol, left(Date, 10) AS day, Open AS open, High AS high, Low AS low,
           Close AS close, Volume AS volume, Dividends AS dividends, Stock_Splits AS stock_splits,
           row_number() OVER (PARTITION BY upper(ticker), left(Date, 10) ORDER BY landed_at DESC, ticker_pos DESC) AS rn
    FROM price_bars
  ) WHERE rn = 1
), l AS (
  SELECT symbol, day, close,
         lag(day) OVER (PARTITION BY symbol ORDER BY day) AS prev_day,
         lag(close) OVER (PARTITION BY symbol ORDER BY day) AS prev_close
  FROM c
)
SELECT symbol, day, prev_day,
       CASE WHEN close > 0 AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND prev_close > 0 AND NOT (CAST(prev_close AS VARCHAR) IN ('nan', '-nan'))
            THEN close / prev_close - 1 END AS ret,
       CASE WHEN close > 0 AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan')) AND prev_close > 0 AND NOT (CAST(prev_close AS VARCHAR) IN ('nan', '-nan'))
            THEN ln(close / prev_close) END AS log_ret
FROM l
