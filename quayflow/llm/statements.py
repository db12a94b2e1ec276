"""Brute-force DuckDB SQL reference queries that give tests the expected corpus query results.

The queries read the ``documents`` and ``embeddings`` views and assume their ids are unique.
"""

_WORD = r"'[^\x20\x09-\x0D]+'"
_IS_FINITE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), passages AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM passages
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

LANGUAGE_MODEL_SCORES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), {_WORD}) AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), grams AS (
    SELECT *, lag(word) OVER reading || ' ' || word AS bigram,
        lag(word, 2) OVER reading || ' ' || lag(word) OVER reading || ' ' || word AS trigram
    FROM words WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place, count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(bigram) OVER (PARTITION BY bigram)
            - count(bigram) OVER (PARTITION BY bigram, doc_id) AS c2,
        count(trigram) OVER (PARTITION BY trigram)
            - count(trigram) OVER (PARTITION BY trigram, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, sign(c1) + sign(c2) + sign(c3) AS matched,
        pow(0.4, least(place, 3) - greatest(matched, 1)) * CASE matched
            WHEN 3 THEN c3 / lag(c2) OVER reading
            WHEN 2 THEN c2 / lag(c1) OVER reading
            ELSE (c1 + 1) / (c0 + 1)
        END AS score
    FROM elsewhere WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(fsum(ln(score)), 0) AS log_score,
    exp(-favg(ln(score))) AS perplexity,
    count(*) FILTER (matched = 0) AS n_unknown, count(*) FILTER (matched = 1) AS n_unigrams,
    count(*) FILTER (matched = 2) AS n_bigrams, count(*) FILTER (matched = 3) AS n_trigrams
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

_PADDED_EMBEDDING = (
    "list_resize(embedding::DOUBLE[], (SELECT max(len(embedding)) FROM embeddings), 0)"
)

BEST_MATCHES = f"""
WITH quantized AS (
    SELECT vec_id, list_transform({_PADDED_EMBEDDING}, lambda x: floor(1024 * x)) AS vector
    FROM embeddings WHERE {_IS_FINITE}
), products AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
        list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM quantized asked JOIN quantized found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER best_first::INTEGER AS rank, vec_id, score
FROM products WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 10
"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE directed AS (
    SELECT vec_id, {_PADDED_EMBEDDING} AS vector
    FROM embeddings WHERE {_IS_FINITE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM directed one JOIN directed other ON one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reachable.vec_id, partner FROM reachable JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable GROUP BY vec_id
"""
