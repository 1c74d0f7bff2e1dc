-- Per read quote key: how often it is present, JSON null, empty text or numeric zero.
WITH q AS (SELECT DISTINCT ticker_pos, landed_at, payload FROM quotes),
p AS (SELECT payload FROM q WHERE coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false)),
k AS (
  SELECT 'symbol' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'symbol')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.symbol') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.symbol') = 'VARCHAR' AND json_extract_string(payload, '$.symbol') = '') AS empty_count,
         0 AS zero_count
  FROM p
  UNION ALL
  SELECT 'shortName' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'shortName')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.shortName') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.shortName') = 'VARCHAR' AND json_extract_string(payload, '$.shortName') = '') AS empty_count,
         0 AS zero_count
  FROM p
  UNION ALL
  SELECT 'longName' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'longName')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.longName') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.longName') = 'VARCHAR' AND json_extract_string(payload, '$.longName') = '') AS empty_count,
         0 AS zero_count
  FROM p
  UNION ALL
  SELECT 'sector' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'sector')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.sector') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.sector') = 'VARCHAR' AND json_extract_string(payload, '$.sector') = '') AS empty_count,
         0 AS zero_count
  FROM p
  UNION ALL
  SELECT 'industry' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'industry')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.industry') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.industry') = 'VARCHAR' AND json_extract_string(payload, '$.industry') = '') AS empty_count,
         0 AS zero_count
  FROM p
  UNION ALL
  SELECT 'longBusinessSummary' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'longBusinessSummary')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.longBusinessSummary') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.longBusinessSummary') = 'VARCHAR' AND json_extract_string(payload, '$.longBusinessSummary') = '') AS empty_count,
         0 AS zero_count
  FROM p
  UNION ALL
  SELECT 'recommendationKey' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'recommendationKey')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.recommendationKey') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.recommendationKey') = 'VARCHAR' AND json_extract_string(payload, '$.recommendationKey') = '') AS empty_count,
         0 AS zero_count
  FROM p
  UNION ALL
  SELECT 'currentPrice' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'currentPrice')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.currentPrice') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.currentPrice') = 'VARCHAR' AND json_extract_string(payload, '$.currentPrice') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.currentPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.currentPrice') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'previousClose' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'previousClose')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.previousClose') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.previousClose') = 'VARCHAR' AND json_extract_string(payload, '$.previousClose') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.previousClose') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.previousClose') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'fiftyTwoWeekHigh' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'fiftyTwoWeekHigh')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.fiftyTwoWeekHigh') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.fiftyTwoWeekHigh') = 'VARCHAR' AND json_extract_string(payload, '$.fiftyTwoWeekHigh') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.fiftyTwoWeekHigh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.fiftyTwoWeekHigh') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'fiftyTwoWeekLow' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'fiftyTwoWeekLow')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.fiftyTwoWeekLow') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.fiftyTwoWeekLow') = 'VARCHAR' AND json_extract_string(payload, '$.fiftyTwoWeekLow') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.fiftyTwoWeekLow') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.fiftyTwoWeekLow') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'marketCap' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'marketCap')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.marketCap') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.marketCap') = 'VARCHAR' AND json_extract_string(payload, '$.marketCap') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.marketCap') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.marketCap') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'trailingPE' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'trailingPE')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.trailingPE') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.trailingPE') = 'VARCHAR' AND json_extract_string(payload, '$.trailingPE') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.trailingPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.trailingPE') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'forwardPE' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'forwardPE')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.forwardPE') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.forwardPE') = 'VARCHAR' AND json_extract_string(payload, '$.forwardPE') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.forwardPE') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.forwardPE') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'revenueGrowth' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'revenueGrowth')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.revenueGrowth') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.revenueGrowth') = 'VARCHAR' AND json_extract_string(payload, '$.revenueGrowth') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.revenueGrowth') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.revenueGrowth') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'earningsGrowth' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'earningsGrowth')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.earningsGrowth') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.earningsGrowth') = 'VARCHAR' AND json_extract_string(payload, '$.earningsGrowth') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.earningsGrowth') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.earningsGrowth') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'profitMargins' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'profitMargins')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.profitMargins') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.profitMargins') = 'VARCHAR' AND json_extract_string(payload, '$.profitMargins') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.profitMargins') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.profitMargins') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'returnOnEquity' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'returnOnEquity')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.returnOnEquity') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.returnOnEquity') = 'VARCHAR' AND json_extract_string(payload, '$.returnOnEquity') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.returnOnEquity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.returnOnEquity') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'debtToEquity' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'debtToEquity')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.debtToEquity') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.debtToEquity') = 'VARCHAR' AND json_extract_string(payload, '$.debtToEquity') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.debtToEquity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.debtToEquity') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'freeCashflow' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'freeCashflow')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.freeCashflow') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.freeCashflow') = 'VARCHAR' AND json_extract_string(payload, '$.freeCashflow') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.freeCashflow') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.freeCashflow') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'totalRevenue' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'totalRevenue')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.totalRevenue') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.totalRevenue') = 'VARCHAR' AND json_extract_string(payload, '$.totalRevenue') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.totalRevenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.totalRevenue') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'beta' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'beta')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.beta') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.beta') = 'VARCHAR' AND json_extract_string(payload, '$.beta') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.beta') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.beta') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'dividendYield' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'dividendYield')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.dividendYield') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.dividendYield') = 'VARCHAR' AND json_extract_string(payload, '$.dividendYield') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.dividendYield') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.dividendYield') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'targetMeanPrice' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'targetMeanPrice')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.targetMeanPrice') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.targetMeanPrice') = 'VARCHAR' AND json_extract_string(payload, '$.targetMeanPrice') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.targetMeanPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.targetMeanPrice') AS DOUBLE) = 0) AS zero_count
  FROM p
  UNION ALL
  SELECT 'numberOfAnalystOpinions' AS key_name,
         count(*) FILTER (WHERE list_contains(json_keys(payload), 'numberOfAnalystOpinions')) AS present,
         count(*) FILTER (WHERE json_type(payload, '$.numberOfAnalystOpinions') = 'NULL') AS null_count,
         count(*) FILTER (WHERE json_type(payload, '$.numberOfAnalystOpinions') = 'VARCHAR' AND json_extract_string(payload, '$.numberOfAnalystOpinions') = '') AS empty_count,
         count(*) FILTER (WHERE json_type(payload, '$.numberOfAnalystOpinions') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract(payload, '$.numberOfAnalystOpinions') AS DOUBLE) = 0) AS zero_count
  FROM p
)
SELECT key_name, (SELECT count(*) FROM p) AS parsed_total, present, null_count, empty_count, zero_count,
       (SELECT count(*) FROM q) - (SELECT count(*) FROM p) AS unparsed
FROM k
