-- Quote landings more than an hour after their run started, feed downloads more than an hour after fetch.
SELECT table_name, id, CAST(max(floor(us / 1000000)) AS BIGINT) AS delay_seconds
FROM (
  SELECT 'quotes' AS table_name, q.ticker_pos AS id, epoch_us(q.landed_at) - epoch_us(w.run_started_at) AS us
  FROM quotes q JOIN watchlist w USING (ticker_pos)
  UNION ALL
  SELECT 'feed_payloads', fetch_id, epoch_us(landed_at) - epoch_us(fetched_at)
  FROM feed_payloads
) t
WHERE us > 3600000000
GROUP BY table_name, id
