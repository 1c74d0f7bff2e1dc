-- Price change around each listed filing and the benchmark's change on the same two days.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH c AS (
  SELECT symbol, day, CASE WHEN close > 0 AND CAST(close AS VARCHAR) NOT IN ('nan', '-nan') THEN close END AS close,
         row_number() OVER (PARTITION BY symbol ORDER BY day) AS n
  FROM (
    SELECT upper(ticker) AS symbol, left(Date, 10) AS day, Close AS close,
           row_number() OVER (PARTITION BY upper(ticker), left(Date, 10) ORDER BY landed_at DESC, ticker_pos DESC) AS rn
    FROM price_bars
  ) WHERE rn = 1
), f AS (
  SELECT DISTINCT ticker, filing_type, accession_number, CAST(listed_date AS VARCHAR) AS listed
  FROM filing_index WHERE listed_date IS NOT NULL
), k AS (
  SELECT f.ticker, filing_type, accession_number, max(n) AS n
  FROM f JOIN c ON c.symbol = f.ticker AND c.day < f.listed
  GROUP BY ALL
), r AS (
  SELECT k.ticker, filing_type, accession_number, b.day AS day_before, a.day AS day_after,
         a.close / b.close - 1 AS ret, ma.close / mb.close - 1 AS market_ret
  FROM k JOIN c b ON b.symbol = k.ticker AND b.n = k.n
         JOIN c a ON a.symbol = k.ticker AND a.n = k.n + 2
         LEFT JOIN c mb ON mb.symbol = 'IDX' AND mb.day = b.day
         LEFT JOIN c ma ON ma.symbol = 'IDX' AND ma.day = a.day
)
SELECT *, ret - market_ret AS excess FROM r
