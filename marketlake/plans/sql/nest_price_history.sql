-- Each entry's latest bar landing inside its trailing-year window as one date-ordered list.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH w AS (
  SELECT ticker_pos, CAST(timezone('UTC', run_started_at) AS DATE) AS as_of FROM watchlist
), b AS (
  SELECT DISTINCT p.ticker_pos, p.landed_at, left(p.Date, 10) AS date, p.Open, p.High, p.Low, p.Close, p.Volume
  FROM price_bars p JOIN w USING (ticker_pos)
  WHERE CAST(left(p.Date, 10) AS DATE) > w.as_of - INTERVAL 12 MONTH AND CAST(left(p.Date, 10) AS DATE) <= w.as_of
), l AS (
  SELECT ticker_pos, max(landed_at) AS landed_at FROM b GROUP BY ticker_pos
)
SELECT ticker_pos,
       list({'date': date, 'open': Open, 'high': High, 'low': Low, 'close': Close,
             'volume': CASE WHEN Volume IS NULL OR CAST(Volume AS VARCHAR) IN ('nan', '-nan') THEN NULL
                            ELSE CAST(trunc(Volume) AS BIGINT) END} ORDER BY date) AS price_history
FROM b JOIN l USING (ticker_pos, landed_at)
GROUP BY ticker_pos
