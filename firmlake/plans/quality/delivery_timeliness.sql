WITH deliveries AS (
    SELECT feed, company_name, ref_date, try_strptime(ref_date, '%Y%m%d')::DATE AS ref_day,
        min(load_timestamp)::DATE AS load_day
    FROM staged_documents
    WHERE regexp_full_match(ref_date, '[0-9]{8}') AND ref_date >= '0001' AND ref_day IS NOT NULL
    GROUP BY ALL
)
SELECT feed, company_name, count(*) AS deliveries, count(*) FILTER (load_day - ref_day > 1) AS late_deliveries,
    max(load_day - ref_day)::INT AS max_lag_days, max(ref_date) AS last_ref_date, max(gap)::INT AS longest_gap_days
FROM (SELECT *, ref_day - lag(ref_day) OVER (PARTITION BY feed, company_name ORDER BY ref_day) AS gap FROM deliveries)
GROUP BY ALL
