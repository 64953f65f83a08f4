SELECT * EXCLUDE (staged_id, ref_date, codes, stocks) FROM valid_companies
