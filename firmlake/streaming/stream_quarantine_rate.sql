SELECT feed, time_bucket(INTERVAL 15 MINUTE, load_timestamp) AS window_start, count(*) AS documents,
    count(*) FILTER (NOT is_valid) AS quarantined, quarantined / documents AS quarantine_rate
FROM staged_documents
GROUP BY feed, window_start
