"""Brute-force DuckDB reference queries that the tests use to validate the corpus jobs."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents)
"""

# Connected components: the minimum id reachable from each linked id. Requires edges (a, b) in both
# directions.
_COMPONENTS_CTE = """
reach AS (
    SELECT a AS id, a AS origin FROM links GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reach JOIN links ON a = id),
components AS (SELECT id, min(origin) AS component FROM reach GROUP BY id)
"""

SHINGLE_GROUPS = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 3, 2)), lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

_FINITE_VECTORS_CTE = """
finite AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
"""

TOP_INNER_PRODUCTS = f"""
WITH {_FINITE_VECTORS_CTE},
whole AS (SELECT vec_id, list_transform(v, lambda x: floor(64 * x)) AS v FROM finite),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""

COSINE_GROUPS = f"""
WITH RECURSIVE {_FINITE_VECTORS_CTE},
normed AS (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM finite WHERE norm > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM normed x JOIN normed y USING (label)
    WHERE x.vec_id <> y.vec_id AND list_dot_product(x.v, y.v) / (x.norm * y.norm) >= 0.93),
degrees AS (SELECT a, count(*) AS degree FROM links GROUP BY a),
{_COMPONENTS_CTE}
SELECT vec_id, coalesce(degree, 0) AS n_links, coalesce(component, vec_id) AS component_id,
       vec_id = component_id AS kept
FROM embeddings LEFT JOIN degrees ON a = vec_id LEFT JOIN components ON id = vec_id
"""

# All columns of ``language_model_scores`` except the hidden Markov model's score.
UNIGRAM_SCORES = f"""
WITH {_WORDS_CTE},
tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(w || ['']) AS token
    FROM words),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT coalesce(sum(uses), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10(coalesce(uses, 0) + 1))
           - count(*) * (SELECT log10(coalesce(sum(uses + 1), 0) + 1) FROM counts) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

RECORD_TYPES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
pointed AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM pointed
"""
