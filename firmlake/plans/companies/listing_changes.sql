WITH steps AS (
    SELECT later.duns, later.ref_date, later.previous_ref_date,
        later.staged_id AS later_id, earlier.staged_id AS earlier_id
    FROM daily_companies later
    JOIN daily_companies earlier ON earlier.duns = later.duns AND earlier.ref_date = later.previous_ref_date
),
sides AS (
    SELECT *, unnest([later_id, earlier_id]) AS staged_id, unnest(['listed', 'delisted']) AS side FROM steps
)
SELECT sides.duns, sides.ref_date, previous_ref_date, min(side) AS change, stock_name, country, exchange_name
FROM sides JOIN company_listings USING (staged_id)
WHERE NOT is_null_element
GROUP BY ALL
HAVING count(DISTINCT side) = 1
