WITH RECURSIVE names AS (
    SELECT duns, primary_address_country, postal_code,
        translate(primary_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ .,', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM current_companies
    WHERE name <> ''
),
pairs AS (
    SELECT a.duns, b.duns AS other, a.name, b.name AS other_name,
        list_distinct(string_split(a.name || b.name, '')) AS letters
    FROM names a JOIN names b USING (primary_address_country, postal_code)
    WHERE a.duns <> b.duns AND abs(length(a.name) - length(b.name)) <= 2
),
links AS (
    -- DuckDB measures bytes, so each pair's characters are first replaced by one-byte ones.
    SELECT duns, other FROM pairs
    WHERE levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(name, '')], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN string_split(other_name, '')], '')
    ) <= 2
),
reach(duns, other) AS (
    FROM links
    UNION
    SELECT reach.duns, links.other FROM reach JOIN links ON links.duns = reach.other
)
SELECT duns, min(other) AS cluster_duns, count(*) AS cluster_companies FROM reach GROUP BY duns
