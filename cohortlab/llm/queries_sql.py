"""Brute-force DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS position FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM numbered
    QUALIFY position <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, n AS n_shingles, min(node) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

TOP_BM25_SCORES = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf)::BIGINT AS n_terms FROM postings
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * length * n_documents // n_terms))))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""

CONVERSATION_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS lines,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256,
       length(lines) + n_turns * (length('<turn><text></turn>') - 2)
       + len(regexp_extract_all(lines, '\\|<turn>|<text>|</turn>|<\|endoftext\|>')) AS formatted_chars
FROM joined
"""
