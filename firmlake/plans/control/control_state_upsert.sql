SELECT ref_date || ':' || activity AS state_key, status, load_timestamp AS registered_at, file_name
FROM control_log
WHERE status = 'SUCCESS'
QUALIFY row_number() OVER (PARTITION BY state_key ORDER BY load_timestamp DESC, file_name DESC) = 1
