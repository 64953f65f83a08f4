WITH claims AS (
    SELECT COLUMNS(* EXCLUDE (staged_id, load_timestamp, codes, stocks))::VARCHAR
    FROM valid_companies JOIN (SELECT staged_id, company_name FROM ods_datablocks_raw) USING (staged_id)
    QUALIFY row_number() OVER (PARTITION BY duns, ref_date, company_name ORDER BY load_timestamp DESC, staged_id DESC) = 1
),
votes AS (
    SELECT *, count(*) OVER (PARTITION BY duns, ref_date, column_name, value) AS own_votes
    FROM claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (duns, ref_date, company_name))))
),
decided AS (
    SELECT *, max(own_votes) OVER cell AS most_votes
    FROM votes
    WINDOW cell AS (PARTITION BY duns, ref_date, column_name)
    QUALIFY count(*) OVER cell > 1 AND 2 * most_votes > count(*) OVER cell
)
SELECT company_name, column_name, count(*) AS compared,
    count(*) FILTER (own_votes < most_votes) AS outvoted, outvoted / compared AS outvoted_share
FROM decided
GROUP BY company_name, column_name
