-- Listed filings per symbol and form with first and latest listing dates.
SELECT ticker, filing_type,
       count(DISTINCT accession_number) AS filings,
       min(listed_date) AS first_listed,
       max(listed_date) AS last_listed,
       count(DISTINCT CASE WHEN listed_date IS NULL THEN accession_number END) AS undated
FROM filing_index
GROUP BY ticker, filing_type
