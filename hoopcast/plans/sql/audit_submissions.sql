SELECT forecaster, count(*) AS total_rows, count(*) FILTER (contains(f.id, '_1')) AS m_rows,
    count(*) FILTER (contains(f.id, '_3')) AS w_rows,
    count(*) FILTER (pred IS NULL OR isnan(pred) OR pred < 0 OR pred > 1) AS bad_pred_rows,
    count(*) FILTER (t.id IS NULL) AS unknown_id_rows,
    count(f.id) - count(DISTINCT f.id) AS repeated_rows,
    (SELECT count(*) FROM submission_template) - count(DISTINCT t.id) AS missing_ids
FROM forecasts f LEFT JOIN submission_template t ON t.id = f.id
GROUP BY forecaster
