-- Distinct landed bars with at least one issue, issues in a fixed order.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
WITH d AS (SELECT DISTINCT * FROM price_bars), f AS (
  SELECT ticker_pos, landed_at, Date,
    (Open IS NULL OR (CAST(Open AS VARCHAR) IN ('nan', '-nan')) OR High IS NULL OR (CAST(High AS VARCHAR) IN ('nan', '-nan')) OR Low IS NULL OR (CAST(Low AS VARCHAR) IN ('nan', '-nan'))
      OR Close IS NULL OR (CAST(Close AS VARCHAR) IN ('nan', '-nan'))) AS nan_price,
    (Volume IS NULL OR (CAST(Volume AS VARCHAR) IN ('nan', '-nan'))) AS nan_volume,
    (Volume IS NOT NULL AND (CAST(Volume AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND Volume <> floor(Volume)) AS fractional_volume,
    (((CAST(Open AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND Open < 0) OR ((CAST(High AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND High < 0) OR ((CAST(Low AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND Low < 0)
      OR ((CAST(Close AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND Close < 0) OR ((CAST(Volume AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND Volume < 0)) AS negative,
    ((CAST(Open AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND (CAST(High AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND (CAST(Low AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND (CAST(Close AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf'))
      AND (High < greatest(Open, Close) OR Low > least(Open, Close))) AS bad_range
  FROM d
), l AS (
  SELECT ticker_pos, landed_at, Date,
    list_filter([CASE WHEN nan_price THEN 'nan_price' END,
                 CASE WHEN nan_volume THEN 'nan_volume' END,
                 CASE WHEN coalesce(fractional_volume, false) THEN 'fractional_volume' END,
                 CASE WHEN coalesce(negative, false) THEN 'negative' END,
                 CASE WHEN coalesce(bad_range, false) THEN 'range' END], lambda x: x IS NOT NULL) AS issues
  FROM f
)
SELECT ticker_pos, landed_at, Date, issues FROM l WHERE len(issues) > 0
