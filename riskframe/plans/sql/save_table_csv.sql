SELECT sk_id_curr, target, app_date,
       if(isfinite(COLUMNS('^(amt|cnt|days|ext|car|has)_')), COLUMNS('^(amt|cnt|days|ext|car|has)_'), NULL),
       nullif(COLUMNS('_type$|^education|^occupation|^employer_name'), '')
FROM application_train
