-- Distinct landed bars in stored form.
-- NaN is tested on the text form: DuckDB may fold isnan() away using Parquet statistics.
SELECT DISTINCT ticker_pos, landed_at, left(Date, 10) AS date, Open AS open, High AS high, Low AS low, Close AS close,
       CASE WHEN Volume IS NULL OR (CAST(Volume AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(trunc(Volume) AS BIGINT) END AS volume,
       NOT (Volume IS NULL OR (CAST(Volume AS VARCHAR) IN ('nan', '-nan'))) AS volume_ok
FROM price_bars
