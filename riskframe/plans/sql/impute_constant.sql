SELECT sk_id_prev, sk_id_curr,
       if(isfinite(COLUMNS('^(amt|hour|days|cnt|extra)_')), COLUMNS('^(amt|hour|days|cnt|extra)_'), 0),
       coalesce(COLUMNS(['name_contract_status', 'product_type', 'sales_channel']), 'Unknown')
FROM previous_application
