WITH RECURSIVE
lowered AS (
    SELECT
        doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            .regexp_extract_all('[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingled AS (
    SELECT
        doc_id,
        generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
            .list_transform(lambda place: array_to_string(words[place:place + 4], ' '))
            .list_distinct() AS shingles
    FROM lowered
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
similar_pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN similar_pairs USING (one)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled JOIN (SELECT doc_id, min(one) AS component_id FROM reached GROUP BY 1) USING (doc_id)
