-- Most recent consolidated daily bar per symbol.
WITH c AS (
  SELECT symbol, day, open, high, low, close, volume, dividends, stock_splits FROM (
    SELECT upper(ticker) AS symbol, left(Date, 10) AS day, Open AS open, High AS high, Low AS low,
           Close AS close, Volume AS volume, Dividends AS dividends, Stock_Splits AS stock_splits,
           row_number() OVER (PARTITION BY upper(ticker), left(Date, 10) ORDER BY landed_at DESC, ticker_pos DESC) AS rn
    FROM price_bars
  ) WHERE rn = 1
)
SELECT symbol, day, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY day DESC) AS r FROM c
) WHERE r = 1
