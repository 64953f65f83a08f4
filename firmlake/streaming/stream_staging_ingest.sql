SELECT upload_id, file_name, feed, ref_date, len(docs) AS documents FROM files_to_stage
