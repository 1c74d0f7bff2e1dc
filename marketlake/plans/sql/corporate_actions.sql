-- Dividend and split days of consolidated bars.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH c AS (
  SELECT symbol, day, open, high, low, close, volume, dividends, stock_splits FROM (
    SELECT upper(ticker) AS symbol, left(Date, 10) AS day, Open AS open, High AS high, Low AS low,
           Close AS close, Volume AS volume, Dividends AS dividends, Stock_Splits AS stock_splits,
           row_number() OVER (PARTITION BY upper(ticker), left(Date, 10) ORDER BY landed_at DESC, ticker_pos DESC) AS rn
    FROM price_bars
  ) WHERE rn = 1
)
SELECT symbol, day,
       CASE WHEN dividends > 0 AND NOT (CAST(dividends AS VARCHAR) IN ('nan', '-nan')) THEN dividends END AS dividend,
       CASE WHEN stock_splits > 0 AND NOT (CAST(stock_splits AS VARCHAR) IN ('nan', '-nan')) THEN stock_splits END AS split_ratio
FROM c
WHERE (dividends > 0 AND NOT (CAST(dividends AS VARCHAR) IN ('nan', '-nan'))) OR (stock_splits > 0 AND NOT (CAST(stock_splits AS VARCHAR) IN ('nan', '-nan')))
