SELECT *, if(fut_ret > 0, 1, 0) AS y, timezone('UTC', ts)::DATE AS date
FROM (
    SELECT * FROM predictions
    QUALIFY row_number() OVER (PARTITION BY model_name, symbol, ts ORDER BY pred_id DESC) = 1
)
-- Parquet statistics leave NaN out, and DuckDB skips a range test that they seem to settle.
WHERE proba BETWEEN 0 AND 1 AND NOT isnan(proba) AND isfinite(fut_ret)
