-- Daily bars landed at least twice whose Close or Volume changed between landings.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH r AS (
  SELECT DISTINCT upper(ticker) AS symbol, left(Date, 10) AS day, ticker_pos, landed_at, Close, Volume
  FROM price_bars
), g AS (
  SELECT symbol, day,
         count(DISTINCT (ticker_pos, landed_at)) AS landings,
         count(DISTINCT Close) + max(CASE WHEN Close IS NULL THEN 1 ELSE 0 END) AS distinct_closes,
         count(DISTINCT Volume) + max(CASE WHEN Volume IS NULL THEN 1 ELSE 0 END) AS volumes,
         min(Close) FILTER (WHERE Close IS NOT NULL AND CAST(Close AS VARCHAR) NOT IN ('nan', '-nan')) AS min_close,
         max(Close) FILTER (WHERE Close IS NOT NULL AND CAST(Close AS VARCHAR) NOT IN ('nan', '-nan')) AS max_close,
         arg_max_null(Close, (landed_at, ticker_pos)) AS final_close
  FROM r
  GROUP BY symbol, day
)
SELECT symbol, day, landings, distinct_closes, min_close, max_close, final_close
FROM g
WHERE landings >= 2 AND (distinct_closes > 1 OR volumes > 1)
