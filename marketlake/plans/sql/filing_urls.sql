-- Company-browse link of every accession with a primary file.
WITH f AS (
  SELECT path, length,
         split_part(path, '/', 2) AS ticker, split_part(path, '/', 3) AS filing_type,
         split_part(path, '/', 4) AS accession_number,
         regexp_extract(split_part(path, '/', 5), '(\.html?|\.txt)$', 1) AS suffix
  FROM filing_files
  WHERE regexp_full_match(path, 'sec-edgar-filings/[^/]+/[^/]+/[^/]+/[^/]+')
)
SELECT DISTINCT accession_number, ticker,
       'https://www.sec.gov/cgi-bin/browse-edgar?action=getcompany&CIK=' || ticker
         || '&type=10-K&dateb=&owner=include&count=40' AS url
FROM f
WHERE filing_type IN ('10-K', '10-Q', '8-K') AND suffix <> '' AND length > 1000
