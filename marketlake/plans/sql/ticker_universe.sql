-- Every watchlist entry with its upper-cased symbol.
SELECT ticker_pos, run_id, ticker_raw, upper(ticker_raw) AS ticker
FROM watchlist
