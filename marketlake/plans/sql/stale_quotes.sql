-- Requested symbols whose last valid quote, landed by the latest landing time, is missing or over 7 days old.
WITH v AS (
  SELECT DISTINCT ticker_pos, ticker, landed_at, payload FROM quotes
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND (list_contains(json_keys(payload), 'symbol') OR list_contains(json_keys(payload), 'shortName'))
), a AS (
  SELECT max(landed_at) AS as_of FROM quotes
), lv AS (
  SELECT upper(w.ticker_raw) AS symbol, max(v.landed_at) AS last_valid
  FROM v JOIN watchlist w USING (ticker_pos)
  WHERE v.landed_at <= (SELECT as_of FROM a)
  GROUP BY 1
)
SELECT s.symbol, lv.last_valid,
       lv.last_valid IS NULL OR lv.last_valid < (SELECT as_of FROM a) - INTERVAL 7 DAY AS stale
FROM (SELECT DISTINCT upper(ticker_raw) AS symbol FROM watchlist) s LEFT JOIN lv USING (symbol)
