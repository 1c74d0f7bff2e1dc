-- Distinct bars of each landing inside the trailing year before its run's UTC date.
WITH w AS (
  SELECT ticker_pos, CAST(timezone('UTC', run_started_at) AS DATE) AS as_of FROM watchlist
)
SELECT DISTINCT b.ticker_pos, b.ticker, b.landed_at, CAST(left(b.Date, 10) AS DATE) AS day,
       b.Open AS open, b.High AS high, b.Low AS low, b.Close AS close, b.Volume AS volume,
       b.Dividends AS dividends, b.Stock_Splits AS stock_splits
FROM price_bars b JOIN w USING (ticker_pos)
WHERE CAST(left(b.Date, 10) AS DATE) > w.as_of - INTERVAL 12 MONTH
  AND CAST(left(b.Date, 10) AS DATE) <= w.as_of
