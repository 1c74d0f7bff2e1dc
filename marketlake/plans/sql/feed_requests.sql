-- Templated feeds per watchlist entry, generic feeds once per run.
SELECT w.run_id, w.ticker_pos, f.feed_pos, upper(w.ticker_raw) AS ticker,
       replace(f.url_template, '{ticker}', upper(w.ticker_raw)) AS url
FROM watchlist w JOIN feeds f ON NOT f.generic
UNION ALL
SELECT r.run_id, CAST(NULL AS BIGINT), f.feed_pos, CAST(NULL AS VARCHAR), f.url_template
FROM (SELECT DISTINCT run_id FROM watchlist) r JOIN feeds f ON f.generic
