-- Rows, distinct rows, repeated rows and natural keys seen more than once, per landing table.
WITH t AS (
  SELECT 'quotes' AS table_name,
         (SELECT count(*) FROM quotes) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM quotes)) AS distinct_rows,
         (SELECT count(*) FROM (SELECT ticker_pos, landed_at FROM quotes GROUP BY ALL HAVING count(*) > 1))
           AS keys_repeated
  UNION ALL
  SELECT 'price_bars',
         (SELECT count(*) FROM price_bars),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM price_bars)),
         (SELECT count(*) FROM (SELECT ticker_pos, landed_at, Date FROM price_bars GROUP BY ALL HAVING count(*) > 1))
  UNION ALL
  SELECT 'feed_payloads',
         (SELECT count(*) FROM feed_payloads),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM feed_payloads)),
         (SELECT count(*) FROM (SELECT fetch_id FROM feed_payloads GROUP BY ALL HAVING count(*) > 1))
  UNION ALL
  SELECT 'filing_index',
         (SELECT count(*) FROM filing_index),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM filing_index)),
         (SELECT count(*) FROM (SELECT accession_number FROM filing_index GROUP BY ALL HAVING count(*) > 1))
)
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated_rows, keys_repeated FROM t
