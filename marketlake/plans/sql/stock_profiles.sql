-- Stock profile columns of every valid quote landing, with the name and price fallbacks.
WITH v AS (
  SELECT DISTINCT ticker_pos, ticker, landed_at, payload FROM quotes
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND (list_contains(json_keys(payload), 'symbol') OR list_contains(json_keys(payload), 'shortName'))
)
SELECT ticker_pos, landed_at,
       upper(ticker) AS ticker,
       coalesce(nullif(CASE WHEN json_type(payload, '$.shortName') = 'VARCHAR' THEN json_extract_string(payload, '$.shortName') END, ''), nullif(CASE WHEN json_type(payload, '$.longName') = 'VARCHAR' THEN json_extract_string(payload, '$.longName') END, ''), ticker) AS company_name,
       CASE WHEN json_type(payload, '$.sector') = 'VARCHAR' THEN json_extract_string(payload, '$.sector') END AS sector,
       CASE WHEN json_type(payload, '$.industry') = 'VARCHAR' THEN json_extract_string(payload, '$.industry') END AS industry,
       CASE WHEN json_type(payload, '$.longBusinessSummary') = 'VARCHAR' THEN json_extract_string(payload, '$.longBusinessSummary') END AS business_summary,
       coalesce(CASE WHEN CASE WHEN json_type(payload, '$.currentPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.currentPrice') AS DOUBLE) END <> 0 THEN CASE WHEN json_type(payload, '$.currentPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.currentPrice') AS DOUBLE) END END, CASE WHEN json_type(payload, '$.previousClose') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.previousClose') AS DOUBLE) END) AS current_price,
       CASE WHEN json_type(payload, '$.fiftyTwoWeekHigh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.fiftyTwoWeekHigh') AS DOUBLE) END AS fifty_two_week_high,
       CASE WHEN json_type(payload, '$.fiftyTwoWeekLow') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.fiftyTwoWeekLow') AS DOUBLE) END AS fifty_two_week_low,
       CASE WHEN json_type(payload, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.marketCap') AS DOUBLE) END AS market_cap,
       CASE WHEN json_type(payload, '$.trailingPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.trailingPE') AS DOUBLE) END AS trailing_pe,
       CASE WHEN json_type(payload, '$.forwardPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.forwardPE') AS DOUBLE) END AS forward_pe,
       CASE WHEN json_type(payload, '$.revenueGrowth') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.revenueGrowth') AS DOUBLE) END AS revenue_growth,
       CASE WHEN json_type(payload, '$.earningsGrowth') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.earningsGrowth') AS DOUBLE) END AS earnings_growth,
       CASE WHEN json_type(payload, '$.profitMargins') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.profitMargins') AS DOUBLE) END AS profit_margins,
       CASE WHEN json_type(payload, '$.returnOnEquity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.returnOnEquity') AS DOUBLE) END AS return_on_equity,
       CASE WHEN json_type(payload, '$.debtToEquity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.debtToEquity') AS DOUBLE) END AS debt_to_equity,
       CASE WHEN json_type(payload, '$.freeCashflow') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.freeCashflow') AS DOUBLE) END AS free_cashflow,
       CASE WHEN json_type(payload, '$.totalRevenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.totalRevenue') AS DOUBLE) END AS total_revenue,
       CASE WHEN json_type(payload, '$.beta') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.beta') AS DOUBLE) END AS beta,
       CASE WHEN json_type(payload, '$.dividendYield') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.dividendYield') AS DOUBLE) END AS dividend_yield,
       CASE WHEN json_type(payload, '$.recommendationKey') = 'VARCHAR' THEN json_extract_string(payload, '$.recommendationKey') END AS recommendation,
       CASE WHEN json_type(payload, '$.targetMeanPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.targetMeanPrice') AS DOUBLE) END AS target_mean_price,
       CASE WHEN json_type(payload, '$.numberOfAnalystOpinions') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.numberOfAnalystOpinions') AS BIGINT) END AS analyst_count
FROM v
