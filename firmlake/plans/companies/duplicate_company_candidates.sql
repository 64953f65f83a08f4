WITH names AS (
    SELECT duns, primary_address_country AS country, postal_code,
        translate(primary_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ .,', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM current_companies
    WHERE plain <> ''
),
-- levenshtein counts bytes here, so the characters of a pair are first renamed to single bytes.
pairs AS (
    SELECT a.duns AS duns_a, b.duns AS duns_b, country, postal_code, a.plain AS plain_a, b.plain AS plain_b,
        array_to_string(list_distinct(string_split(a.plain || b.plain, '')), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda i: chr(i::INT)), '') AS bytes
    FROM names a JOIN names b USING (country, postal_code)
    WHERE a.duns < b.duns
)
SELECT duns_a, duns_b, country, postal_code,
    levenshtein(translate(plain_a, alphabet, bytes), translate(plain_b, alphabet, bytes))::INT AS edits
FROM pairs
WHERE edits <= 2
