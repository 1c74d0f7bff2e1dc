-- Largest candidate file per accession; ties by suffix order, then path.
WITH f AS (
  SELECT path, length,
         split_part(path, '/', 2) AS ticker, split_part(path, '/', 3) AS filing_type,
         split_part(path, '/', 4) AS accession_number,
         regexp_extract(split_part(path, '/', 5), '(\.html?|\.txt)$', 1) AS suffix
  FROM filing_files
  WHERE regexp_full_match(path, 'sec-edgar-filings/[^/]+/[^/]+/[^/]+/[^/]+')
), c AS (
  SELECT * FROM f WHERE filing_type IN ('10-K', '10-Q', '8-K') AND suffix <> '' AND length > 1000
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, filing_type, accession_number
    ORDER BY length DESC, CASE suffix WHEN '.htm' THEN 1 WHEN '.html' THEN 2 ELSE 3 END, path) AS rk
  FROM c
)
SELECT ticker, filing_type, accession_number, path, length FROM r WHERE rk = 1
