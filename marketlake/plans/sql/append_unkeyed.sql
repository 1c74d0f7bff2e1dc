-- Raw quote landings stored without keys: every row of both batches, repeats included.
SELECT ticker_pos, landed_at, payload FROM quotes
