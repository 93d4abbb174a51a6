WITH
spelt AS (SELECT doc_id, hex(coalesce(text, '')) AS digits FROM documents),
places AS (
    SELECT doc_id, place, substring(digits, 2 * place + 1, 400) AS ahead
    FROM (SELECT *, unnest(range(strlen(digits) // 2)) AS place FROM spelt)
),
repeats AS (
    SELECT
        doc_id, place, ahead[1:2] AS byte,
        strlen(ahead) = 400 AND count(*) OVER (PARTITION BY md5_number(ahead)) > 1 AS repeated
    FROM places
),
covered AS (
    SELECT
        doc_id, place, byte,
        bool_or(repeated) OVER (own ROWS 199 PRECEDING) AS gone,
        bool_or(repeated) OVER (own ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS last_gone
    FROM repeats
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (gone AND last_gone IS NOT true) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
