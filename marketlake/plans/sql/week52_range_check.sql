-- Vendor 52-week high and low of each entry's latest valid quote against the bars of its window.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH v AS (
  SELECT DISTINCT ticker_pos, ticker, landed_at, payload FROM quotes
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND (list_contains(json_keys(payload), 'symbol') OR list_contains(json_keys(payload), 'shortName'))
), lv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker_pos ORDER BY landed_at DESC) AS rn FROM v) WHERE rn = 1
), e AS (
  SELECT ticker_pos, CAST(timezone('UTC', run_started_at) AS DATE) AS as_of FROM watchlist
), x AS (
  SELECT p.ticker_pos,
         max(p.High) FILTER (WHERE p.High IS NOT NULL AND CAST(p.High AS VARCHAR) NOT IN ('nan', '-nan')) AS bars_high,
         min(p.Low) FILTER (WHERE p.Low IS NOT NULL AND CAST(p.Low AS VARCHAR) NOT IN ('nan', '-nan')) AS bars_low
  FROM price_bars p JOIN e USING (ticker_pos)
  WHERE CAST(left(p.Date, 10) AS DATE) > e.as_of - INTERVAL 12 MONTH AND CAST(left(p.Date, 10) AS DATE) <= e.as_of
  GROUP BY p.ticker_pos
), j AS (
  SELECT lv.ticker_pos, upper(lv.ticker) AS ticker,
         CASE WHEN json_type(payload, '$.fiftyTwoWeekHigh') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(payload, '$.fiftyTwoWeekHigh') AS DOUBLE) END AS vendor_high,
         x.bars_high,
         CASE WHEN json_type(payload, '$.fiftyTwoWeekLow') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(payload, '$.fiftyTwoWeekLow') AS DOUBLE) END AS vendor_low,
         x.bars_low
  FROM lv JOIN x USING (ticker_pos)
)
SELECT ticker_pos, ticker, vendor_high, bars_high,
       CASE WHEN vendor_high IS NOT NULL AND bars_high IS NOT NULL AND bars_high <> 0 THEN vendor_high / bars_high - 1 END
         AS high_gap,
       vendor_low, bars_low,
       CASE WHEN vendor_low IS NOT NULL AND bars_low IS NOT NULL AND bars_low <> 0 THEN vendor_low / bars_low - 1 END
         AS low_gap
FROM j
