"""DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""
# Bitwise CRC-32 of the id as a decimal string; 3988292384 is the CRC polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    range(8 * length(CAST(doc_id AS VARCHAR))),
    lambda crc, bit: xor(
        crc >> 1, 3988292384 * (xor(crc, ascii(CAST(doc_id AS VARCHAR)[bit // 8 + 1]) >> (bit % 8)) & 1)),
    4294967295))"""
_USABLE_VECTORS = """
SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""


def _build_top_ten_sql(vectors_sql: str, score_expr: str, direction: str) -> str:
    return f"""
WITH vectors AS MATERIALIZED ({vectors_sql}),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, {score_expr} AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score {direction}, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10"""


BEST_MATCHING_EMBEDDINGS = _build_top_ten_sql(
    f"SELECT vec_id, list_transform(vector, lambda x: floor(1024 * x)) AS vector FROM ({_USABLE_VECTORS})",
    "CAST(list_dot_product(q.vector, c.vector) AS BIGINT)",
    "DESC",
)
# Exact nearest neighbours: the ground truth for ``nearest_embeddings``.
TRUE_NEAREST_EMBEDDINGS = _build_top_ten_sql(
    f"SELECT * FROM ({_USABLE_VECTORS}) WHERE list_max(vector) > 0 OR list_min(vector) < 0",
    "list_distance(q.vector, c.vector)",
    "ASC",
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda start: array_to_string(words[start:start + 4], ' '))) AS shingles
    FROM worded),
held AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner FROM held one JOIN held other USING (shingle)
    WHERE one.doc_id <> other.doc_id GROUP BY 1, 2, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reach.doc_id, partner FROM reach JOIN links ON reached = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets"""

# The columns of ``language_model_scores`` that do not depend on the Bloom filter.
SINGLE_WORD_SCORES = f"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out, unnest({_WORDS} || ['']) AS token
    FROM (SELECT *, {_ID_CRC32} % 10 = 0 AS held_out FROM documents)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT CAST(sum(seen) AS BIGINT) AS train_tokens, count(*) AS distinct_tokens FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (distinct_tokens + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens"""
