-- What was known of each symbol at every month's end, next to the return that followed.
WITH v AS (
  SELECT DISTINCT ticker_pos, upper(ticker) AS ticker, landed_at, payload FROM quotes
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND (list_contains(json_keys(payload), 'symbol') OR list_contains(json_keys(payload), 'shortName'))
), numbers AS (
  SELECT ticker_pos, ticker, landed_at, payload,
         CASE WHEN json_type(payload, '$.currentPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.currentPrice') AS DOUBLE) END AS price,
         CASE WHEN json_type(payload, '$.previousClose') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.previousClose') AS DOUBLE) END AS previous,
         CASE WHEN json_type(payload, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.marketCap') AS DOUBLE) END AS market_cap,
         CASE WHEN json_type(payload, '$.trailingPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.trailingPE') AS DOUBLE) END AS trailing_pe,
         CASE WHEN json_type(payload, '$.recommendationKey') = 'VARCHAR' THEN json_extract_string(payload, '$.recommendationKey') END AS recommendation
  FROM v
), months AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(landed_at)) FROM v), (SELECT max(landed_at) FROM v), INTERVAL 1 MONTH)) AS start
), known AS (
  SELECT n.*, m.start, m.start + INTERVAL 1 MONTH AS stop
  FROM months m JOIN numbers n ON n.landed_at < m.start + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY n.ticker, m.start ORDER BY n.landed_at DESC, n.ticker_pos DESC) = 1
), bars AS (
  SELECT DISTINCT upper(ticker) AS ticker, CAST(Date[:10] AS DATE) AS day, Close AS close, landed_at, ticker_pos FROM price_bars
), then_known AS (
  SELECT k.ticker, k.start, b.day, b.close
  FROM known k JOIN bars b ON b.ticker = k.ticker AND b.landed_at < k.stop
  QUALIFY row_number() OVER (PARTITION BY k.ticker, k.start, b.day ORDER BY b.landed_at DESC, b.ticker_pos DESC) = 1
), newest AS (
  SELECT ticker, start, max(day) AS day, arg_max(struct_pack(c := close), day).c AS close FROM then_known GROUP BY ticker, start
), earlier AS (
  SELECT t.ticker, t.start, arg_max(struct_pack(c := t.close), t.day).c AS close
  FROM then_known t JOIN newest n USING (ticker, start) WHERE t.day <= n.day - 182 GROUP BY t.ticker, t.start
), final AS (
  SELECT ticker, day, arg_max(struct_pack(c := close), (landed_at, ticker_pos)).c AS close FROM bars GROUP BY ticker, day
), closes AS (
  SELECT k.ticker, k.start, arg_max(struct_pack(c := f.close), f.day) FILTER (WHERE f.day < k.stop).c AS at_end,
         arg_max(struct_pack(c := f.close), f.day) FILTER (WHERE f.day >= k.stop).c AS following
  FROM known k JOIN final f ON f.ticker = k.ticker AND f.day < k.stop + INTERVAL 1 MONTH GROUP BY k.ticker, k.start
)
SELECT k.ticker, strftime(k.start, '%Y-%m') AS month, k.landed_at AS quote_landed_at,
       coalesce(CASE WHEN k.price <> 0 THEN k.price END, k.previous) AS current_price, k.market_cap, k.trailing_pe, k.recommendation,
       CASE WHEN n.close > 0 AND NOT isnan(n.close) AND e.close > 0 AND NOT isnan(e.close) THEN n.close / e.close - 1 END AS momentum,
       (SELECT max(listed_date) FROM filing_index i WHERE i.ticker = k.ticker AND i.filing_type IN ('10-K', '10-Q') AND i.listed_date < k.stop) AS last_report,
       CASE WHEN c.following > 0 AND NOT isnan(c.following) AND c.at_end > 0 AND NOT isnan(c.at_end) THEN c.following / c.at_end - 1 END AS next_return
FROM known k LEFT JOIN newest n USING (ticker, start) LEFT JOIN earlier e USING (ticker, start) LEFT JOIN closes c USING (ticker, start)
