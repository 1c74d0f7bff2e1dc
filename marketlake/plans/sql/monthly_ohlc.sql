-- Monthly open, high, low, close and volume of consolidated bars.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH c AS (
  SELECT symbol, day, open, high, low, close, volume, dividends, stock_splits FROM (
    SELECT upper(ticker) AS symbol, left(Date, 10) AS day, Open AS open, High AS high, Low AS low,
           Close AS close, Volume AS volume, Dividends AS dividends, Stock_Splits AS stock_splits,
           row_number() OVER (PARTITION BY upper(ticker), left(Date, 10) ORDER BY landed_at DESC, ticker_pos DESC) AS rn
    FROM price_bars
  ) WHERE rn = 1
), m AS (
  SELECT *, left(day, 7) AS month FROM c
)
SELECT symbol, month,
       arg_min(open, day) FILTER (WHERE open IS NOT NULL AND NOT (CAST(open AS VARCHAR) IN ('nan', '-nan'))) AS open,
       max(high) FILTER (WHERE high IS NOT NULL AND NOT (CAST(high AS VARCHAR) IN ('nan', '-nan'))) AS high,
       min(low) FILTER (WHERE low IS NOT NULL AND NOT (CAST(low AS VARCHAR) IN ('nan', '-nan'))) AS low,
       arg_max(close, day) FILTER (WHERE close IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan'))) AS close,
       coalesce(sum(volume) FILTER (WHERE volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))), 0) AS volume,
       count(*) AS days
FROM m
GROUP BY symbol, month
