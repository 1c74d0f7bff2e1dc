-- 20- and 50-row simple moving averages of the consolidated close.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH c AS (
  SELECT symbol, day, open, high, low, close, volume, dividends, stock_splits FROM (
    SELECT upper(ticker) AS symbol, left(Date, 10) AS day, Open AS open, High AS high, Low AS low,
           Close AS close, Volume AS volume, Dividends AS dividends, Stock_Splits AS stock_splits,
           row_number() OVER (PARTITION BY upper(ticker), left(Date, 10) ORDER BY landed_at DESC, ticker_pos DESC) AS rn
    FROM price_bars
  ) WHERE rn = 1
), w AS (
  SELECT symbol, day, close,
         avg(close) OVER w20 AS a20, count(*) OVER w20 AS n20,
         sum(CASE WHEN close IS NULL OR (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) OVER w20 AS b20,
         avg(close) OVER w50 AS a50, count(*) OVER w50 AS n50,
         sum(CASE WHEN close IS NULL OR (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) OVER w50 AS b50
  FROM c
  WINDOW w20 AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT symbol, day, close,
       CASE WHEN n20 = 20 AND b20 = 0 THEN a20 END AS sma_20,
       CASE WHEN n50 = 50 AND b50 = 0 THEN a50 END AS sma_50
FROM w
