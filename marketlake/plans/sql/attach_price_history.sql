-- Profile of each entry's latest valid quote with the bars of its latest landing inside the window.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH v AS (
  SELECT DISTINCT ticker_pos, ticker, landed_at, payload FROM quotes
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND (list_contains(json_keys(payload), 'symbol') OR list_contains(json_keys(payload), 'shortName'))
), lv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker_pos ORDER BY landed_at DESC) AS rn FROM v) WHERE rn = 1
), w AS (
  SELECT ticker_pos, CAST(timezone('UTC', run_started_at) AS DATE) AS as_of FROM watchlist
), b AS (
  SELECT DISTINCT p.ticker_pos, p.landed_at, left(p.Date, 10) AS date, p.Open, p.High, p.Low, p.Close, p.Volume
  FROM price_bars p JOIN w USING (ticker_pos)
  WHERE CAST(left(p.Date, 10) AS DATE) > w.as_of - INTERVAL 12 MONTH AND CAST(left(p.Date, 10) AS DATE) <= w.as_of
), l AS (
  SELECT ticker_pos, max(landed_at) AS landed_at FROM b GROUP BY ticker_pos
), n AS (
  SELECT ticker_pos,
         list({'date': date, 'open': Open, 'high': High, 'low': Low, 'close': Close,
               'volume': CASE WHEN Volume IS NULL OR CAST(Volume AS VARCHAR) IN ('nan', '-nan') THEN NULL
                              ELSE CAST(trunc(Volume) AS BIGINT) END} ORDER BY date) AS price_history,
         bool_or(Volume IS NULL OR CAST(Volume AS VARCHAR) IN ('nan', '-nan')) AS has_nan_volume
  FROM b JOIN l USING (ticker_pos, landed_at)
  GROUP BY ticker_pos
)
SELECT lv.ticker_pos, upper(lv.ticker) AS ticker,
       coalesce(nullif(CASE WHEN json_type(payload, '$.shortName') = 'VARCHAR' THEN json_extract_string(payload, '$.shortName') END, ''),
                nullif(CASE WHEN json_type(payload, '$.longName') = 'VARCHAR' THEN json_extract_string(payload, '$.longName') END, ''),
                lv.ticker) AS company_name,
       coalesce(CASE WHEN json_type(payload, '$.currentPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      AND CAST(json_extract(payload, '$.currentPrice') AS DOUBLE) <> 0
                     THEN CAST(json_extract(payload, '$.currentPrice') AS DOUBLE) END,
                CASE WHEN json_type(payload, '$.previousClose') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN CAST(json_extract(payload, '$.previousClose') AS DOUBLE) END) AS current_price,
       coalesce(n.price_history,
                CAST([] AS STRUCT(date VARCHAR, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT)[]))
         AS price_history,
       coalesce(n.has_nan_volume, false) AS has_nan_volume
FROM lv LEFT JOIN n USING (ticker_pos)
