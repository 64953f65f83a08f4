SELECT upload_id, file_name, company_name, file_type, ref_date, feed,
    CASE
        WHEN NOT ends_with(file_name, '.json') THEN 'not_json'
        WHEN len(pieces) < 4 THEN 'too_few_pieces'
        WHEN file_type NOT IN ('data_blocks', 'family_tree') THEN 'unknown_feed'
        WHEN NOT regexp_full_match(ref_date, '[0-9]{8}') OR starts_with(ref_date, '0000')
            OR try_strptime(ref_date, '%Y%m%d') IS NULL THEN 'bad_date'
        WHEN len(pieces) > 4 THEN 'extra_pieces'
    END AS problem
FROM uploads
