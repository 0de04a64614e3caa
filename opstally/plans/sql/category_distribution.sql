WITH p AS (
  SELECT CAST(age AS INTEGER) AS age, CAST(sex AS INTEGER) AS sex, CAST(cp AS INTEGER) AS cp, CAST(trestbps AS INTEGER) AS trestbps, CAST(chol AS INTEGER) AS chol, CAST(fbs AS INTEGER) AS fbs, CAST(restecg AS INTEGER) AS restecg, CAST(thalach AS INTEGER) AS thalach, CAST(exang AS INTEGER) AS exang, CAST(oldpeak AS DOUBLE) AS oldpeak, CAST(slope AS INTEGER) AS slope, CAST(ca AS INTEGER) AS ca, CAST(thal AS INTEGER) AS thal, CAST(target AS INTEGER) AS target,
         COALESCE(CASE CAST(sex AS INTEGER) WHEN 0 THEN 'Female' WHEN 1 THEN 'Male' END, CAST(CAST(sex AS INTEGER) AS VARCHAR), '<NA>') AS sex_label,
         COALESCE(CASE CAST(cp AS INTEGER) WHEN 0 THEN 'Typical Angina' WHEN 1 THEN 'Atypical Angina' WHEN 2 THEN 'Non-anginal Pain' WHEN 3 THEN 'Asymptomatic' END, CAST(CAST(cp AS INTEGER) AS VARCHAR), '<NA>') AS cp_label,
         COALESCE(CASE CAST(fbs AS INTEGER) WHEN 0 THEN 'Normal' WHEN 1 THEN 'High (> 120 mg/dl)' END, CAST(CAST(fbs AS INTEGER) AS VARCHAR), '<NA>') AS fbs_label,
         COALESCE(CASE CAST(restecg AS INTEGER) WHEN 0 THEN 'Normal' WHEN 1 THEN 'ST-T Abnormality' WHEN 2 THEN 'LV Hypertrophy' END, CAST(CAST(restecg AS INTEGER) AS VARCHAR), '<NA>') AS restecg_label,
         COALESCE(CASE CAST(exang AS INTEGER) WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END, CAST(CAST(exang AS INTEGER) AS VARCHAR), '<NA>') AS exang_label,
         COALESCE(CASE CAST(slope AS INTEGER) WHEN 0 THEN 'Upsloping' WHEN 1 THEN 'Flat' WHEN 2 THEN 'Downsloping' END, CAST(CAST(slope AS INTEGER) AS VARCHAR), '<NA>') AS slope_label,
         COALESCE(NULL, CAST(CAST(ca AS INTEGER) AS VARCHAR), '<NA>') AS ca_label,
         COALESCE(CASE CAST(thal AS INTEGER) WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Fixed Defect' WHEN 2 THEN 'Normal' WHEN 3 THEN 'Reversible Defect' END, CAST(CAST(thal AS INTEGER) AS VARCHAR), '<NA>') AS thal_label,
         COALESCE(CASE CAST(target AS INTEGER) WHEN 0 THEN 'No Disease' WHEN 1 THEN 'Disease' END, CAST(CAST(target AS INTEGER) AS VARCHAR), '<NA>') AS target_label
  FROM heart_patients),
c AS (SELECT cp_label AS category_label, COUNT(cp) AS patient_count FROM p GROUP BY cp_label)
SELECT category_label, patient_count,
       COALESCE(100.0 * patient_count / NULLIF(SUM(patient_count) OVER (), 0), 0.0) AS share_pct
FROM c
