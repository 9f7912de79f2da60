SELECT sk_id_curr, target, app_date, score_id, model_name, scored_at,
       if(isfinite(y_score), y_score, NULL) AS y_score
FROM application_train
LEFT JOIN score_log ON sk_id_curr = applicant_id
