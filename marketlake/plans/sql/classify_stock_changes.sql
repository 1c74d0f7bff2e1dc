-- Accepted stock records of the runs from the middle run's start on, labelled insert or replace
-- against the records of earlier runs and earlier records of the batch.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH lq AS (
  SELECT ticker_pos, ticker, landed_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker_pos ORDER BY landed_at DESC) AS rn FROM quotes
  ) WHERE rn = 1
), e AS (
  SELECT ticker_pos, run_started_at, upper(ticker_raw) AS entry_ticker,
         CAST(timezone('UTC', run_started_at) AS DATE) AS as_of
  FROM watchlist
), q AS (
  SELECT lq.*, e.run_started_at, e.entry_ticker,
         coalesce(json_valid(lq.payload) AND json_type(lq.payload) = 'OBJECT', false) AS parsed
  FROM lq JOIN e USING (ticker_pos)
), b AS (
  SELECT DISTINCT p.ticker_pos, p.landed_at, left(p.Date, 10) AS date, p.Open, p.High, p.Low, p.Close, p.Volume
  FROM price_bars p JOIN e USING (ticker_pos)
  WHERE CAST(left(p.Date, 10) AS DATE) > e.as_of - INTERVAL 12 MONTH AND CAST(left(p.Date, 10) AS DATE) <= e.as_of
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
), r AS (
  SELECT q.ticker_pos, q.run_started_at, q.entry_ticker, q.parsed,
         q.parsed AND (list_contains(json_keys(pj), 'symbol') OR list_contains(json_keys(pj), 'shortName')) AS has_keys,
         coalesce(n.has_nan_volume, false) AS has_nan_volume,
         coalesce(n.price_history,
                  CAST([] AS STRUCT(date VARCHAR, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT)[]))
           AS price_history,
         upper(q.ticker) AS ticker,
         coalesce(nullif(CASE WHEN json_type(pj, '$.shortName') = 'VARCHAR' THEN json_extract_string(pj, '$.shortName') END, ''), nullif(CASE WHEN json_type(pj, '$.longName') = 'VARCHAR' THEN json_extract_string(pj, '$.longName') END, ''), q.ticker) AS company_name,
         CASE WHEN json_type(pj, '$.sector') = 'VARCHAR' THEN json_extract_string(pj, '$.sector') END AS sector,
         CASE WHEN json_type(pj, '$.industry') = 'VARCHAR' THEN json_extract_string(pj, '$.industry') END AS industry,
         CASE WHEN json_type(pj, '$.longBusinessSummary') = 'VARCHAR' THEN json_extract_string(pj, '$.longBusinessSummary') END AS business_summary,
         coalesce(CASE WHEN CASE WHEN json_type(pj, '$.currentPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.currentPrice') AS DOUBLE) END <> 0 THEN CASE WHEN json_type(pj, '$.currentPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.currentPrice') AS DOUBLE) END END, CASE WHEN json_type(pj, '$.previousClose') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.previousClose') AS DOUBLE) END) AS current_price,
         CASE WHEN json_type(pj, '$.fiftyTwoWeekHigh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.fiftyTwoWeekHigh') AS DOUBLE) END AS fifty_two_week_high,
         CASE WHEN json_type(pj, '$.fiftyTwoWeekLow') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.fiftyTwoWeekLow') AS DOUBLE) END AS fifty_two_week_low,
         CASE WHEN json_type(pj, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.marketCap') AS DOUBLE) END AS market_cap,
         CASE WHEN json_type(pj, '$.trailingPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.trailingPE') AS DOUBLE) END AS trailing_pe,
         CASE WHEN json_type(pj, '$.forwardPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.forwardPE') AS DOUBLE) END AS forward_pe,
         CASE WHEN json_type(pj, '$.revenueGrowth') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.revenueGrowth') AS DOUBLE) END AS revenue_growth,
         CASE WHEN json_type(pj, '$.earningsGrowth') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.earningsGrowth') AS DOUBLE) END AS earnings_growth,
         CASE WHEN json_type(pj, '$.profitMargins') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.profitMargins') AS DOUBLE) END AS profit_margins,
         CASE WHEN json_type(pj, '$.returnOnEquity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.returnOnEquity') AS DOUBLE) END AS return_on_equity,
         CASE WHEN json_type(pj, '$.debtToEquity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.debtToEquity') AS DOUBLE) END AS debt_to_equity,
         CASE WHEN json_type(pj, '$.freeCashflow') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.freeCashflow') AS DOUBLE) END AS free_cashflow,
         CASE WHEN json_type(pj, '$.totalRevenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.totalRevenue') AS DOUBLE) END AS total_revenue,
         CASE WHEN json_type(pj, '$.beta') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.beta') AS DOUBLE) END AS beta,
         CASE WHEN json_type(pj, '$.dividendYield') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.dividendYield') AS DOUBLE) END AS dividend_yield,
         CASE WHEN json_type(pj, '$.recommendationKey') = 'VARCHAR' THEN json_extract_string(pj, '$.recommendationKey') END AS recommendation,
         CASE WHEN json_type(pj, '$.targetMeanPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(pj, '$.targetMeanPrice') AS DOUBLE) END AS target_mean_price,
         CASE WHEN json_type(pj, '$.numberOfAnalystOpinions') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(pj, '$.numberOfAnalystOpinions') AS BIGINT) END AS analyst_count
  FROM (SELECT *, CASE WHEN parsed THEN payload END AS pj FROM q) q LEFT JOIN n USING (ticker_pos)
), c AS (
  SELECT *,
         CASE WHEN NOT parsed THEN 'bad_payload'
              WHEN NOT has_keys THEN 'no_symbol_key'
              WHEN has_nan_volume THEN 'nan_volume'
              WHEN ticker IS NULL OR ticker = '' OR company_name IS NULL OR company_name = '' THEN 'missing_required'
         END AS reason
  FROM r
), acc AS (
  SELECT * FROM c WHERE reason IS NULL
), cut AS (
  SELECT quantile_disc(run_started_at, 0.5) AS t FROM (SELECT DISTINCT run_started_at FROM watchlist)
), batch AS (
  SELECT acc.*, row_number() OVER (PARTITION BY ticker ORDER BY run_started_at, ticker_pos) AS k
  FROM acc, cut WHERE acc.run_started_at >= cut.t
), stored AS (
  SELECT DISTINCT ticker FROM acc, cut WHERE acc.run_started_at < cut.t
)
SELECT ticker_pos, ticker,
       CASE WHEN k > 1 OR ticker IN (SELECT ticker FROM stored) THEN 'replace' ELSE 'insert' END AS action
FROM batch
