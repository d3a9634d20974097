-- uses: scored
SELECT model_name, threshold,
       count(*) FILTER (y = 0 AND NOT long) AS tn, count(*) FILTER (y = 0 AND long) AS fp,
       count(*) FILTER (y = 1 AND NOT long) AS fn, count(*) FILTER (y = 1 AND long) AS tp,
       (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT *, proba >= threshold AS long FROM (SELECT *, unnest([0.5, 0.55]::DOUBLE[]) AS threshold FROM scored))
GROUP BY model_name, threshold
