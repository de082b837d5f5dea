WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_preference AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       row_number() OVER by_preference = 1 AS kept, sha256(squeezed) AS text_sha256
FROM keyed
WINDOW by_preference AS (PARTITION BY squeezed ORDER BY n_code_points DESC, doc_id NULLS LAST)
