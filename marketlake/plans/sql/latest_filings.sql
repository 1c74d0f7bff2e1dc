-- Latest listed 10-K, 10-Q and 8-K per symbol and form (n = 1).
WITH d AS (
  SELECT DISTINCT ticker, filing_type, accession_number, listed_date
  FROM filing_index WHERE filing_type IN ('10-K', '10-Q', '8-K')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, filing_type
                               ORDER BY listed_date DESC NULLS LAST, accession_number DESC) AS rk
  FROM d
)
SELECT ticker, filing_type, accession_number, listed_date, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 1
