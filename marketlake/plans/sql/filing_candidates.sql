-- Files in an accession folder of a wanted form, with a text suffix and over 1,000 bytes.
WITH f AS (
  SELECT path, length,
         split_part(path, '/', 2) AS ticker, split_part(path, '/', 3) AS filing_type,
         split_part(path, '/', 4) AS accession_number, split_part(path, '/', 5) AS file_name
  FROM filing_files
  WHERE regexp_full_match(path, 'sec-edgar-filings/[^/]+/[^/]+/[^/]+/[^/]+')
)
SELECT path, ticker, filing_type, accession_number,
       regexp_extract(file_name, '(\.html?|\.txt)$', 1) AS suffix, length
FROM f
WHERE filing_type IN ('10-K', '10-Q', '8-K')
  AND regexp_extract(file_name, '(\.html?|\.txt)$', 1) <> ''
  AND length > 1000
