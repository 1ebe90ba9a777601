"""Brute-force DuckDB reference SQL for the corpus queries that have a unique correct result."""

_COMPLETE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

# Connected components. Expects ``items (id)`` and ``links (a, b)`` with edges in both directions.
_CLASSES = """
reach (id, other) AS (
    SELECT id, id FROM items UNION SELECT id, b FROM reach JOIN links ON other = a
),
classes AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reach GROUP BY id
)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_COMPLETE} AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.98
),
{_CLASSES}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

SHINGLE_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
),
numbered AS (SELECT id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words),
shingles AS (
    SELECT DISTINCT id,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM numbered WINDOW text AS (PARTITION BY id ORDER BY i) QUALIFY i <= greatest(n - 2, 1)
),
items AS (SELECT id, count(shingle) AS size FROM words LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT x.id AS a, y.id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.id != y.id GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN items x ON x.id = a JOIN items y ON y.id = b
    WHERE 100 * common >= 90 * (x.size + y.size - common)
),
{_CLASSES}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM items JOIN classes USING (id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * i + 1, 5))::INT]
    ), '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM payloads
"""

NEAREST_VECTORS = f"""
WITH quantised AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings WHERE {_COMPLETE}
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""
