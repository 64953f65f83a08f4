WITH typed AS (
    SELECT *,
        list_transform(
            json_extract(doc, ['$.duns', '$.primaryName', '$.primaryAddress.addressCountry.name', '$.primaryAddress.postalCode']),
            lambda v: if(json_type(v) = 'VARCHAR' OR regexp_full_match(v, '-?[0-9]+'), v ->> '$', NULL)
        ) AS texts,
        list_transform(
            json_extract(doc, ['$.businessEntityType.dnbCode', '$.industryCodes[0].priority']),
            lambda v: if(regexp_full_match(v, '-?[0-9]+|"[0-9]+"'), try_cast(v ->> '$' AS BIGINT), NULL)
        ) AS numbers,
        list_transform(
            json_extract(doc, ['$.industryCodes', '$.stockExchanges']),
            lambda v: if(json_type(v) = 'ARRAY', json_array_length(v)::INT, NULL)
        ) AS lengths
    FROM upload_objects
    WHERE contains(file_name, 'data_blocks')
)
SELECT upload_id, doc_no, texts[1] AS duns, texts[2] AS primary_name, texts[3] AS country,
    texts[4] AS postal_code, numbers[1] AS business_dnb_code, numbers[2] AS first_priority,
    lengths[1] AS industry_codes, lengths[2] AS listings
FROM typed
