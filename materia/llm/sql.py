"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '{word}')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Requires `nodes (id)` and `links (a, b)`, with each edge listed in both directions.
_COMPONENTS_CTE = """
reached AS (
    SELECT id, id AS other FROM nodes
    UNION
    SELECT id, b FROM reached JOIN links ON a = other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT l.vec_id AS a, r.vec_id AS b FROM usable l JOIN usable r USING (label)
    WHERE a <> b AND CASE WHEN len(l.vector) = len(r.vector)
        THEN list_cosine_similarity(l.vector, r.vector) >= 0.98 END
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
    id = component_id AS kept
FROM components
"""

DOCUMENT_DUPLICATES = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL, word=_WHITESPACE_WORD_PATTERN)} AS w FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[i:i + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 3, 2))) AS i FROM words WHERE len(w) > 0)
),
nodes AS (
    SELECT doc_id AS id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY id
),
shared AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS n
    FROM shingles l JOIN shingles r USING (shingle) GROUP BY a, b
),
links AS (
    SELECT a, b FROM shared JOIN nodes l ON l.id = a JOIN nodes r ON r.id = b
    WHERE 100 * shared.n >= 85 * (l.n + r.n - shared.n)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL.format(text="text", word=_WHITESPACE_WORD_PATTERN)} AS w FROM documents
),
words AS (
    SELECT doc_id, i, w[i] AS word,
        CASE WHEN i + 12 <= len(w) THEN array_to_string(w[i:i + 12], ' ') END AS run
    FROM (SELECT *, unnest(range(1, len(w) + 1)) AS i FROM texts)
),
repeats AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM words
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 12 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(i) AS n_words, count(i) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL, word=_ALNUM_WORD_PATTERN)} AS w FROM documents
),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL, word=_ALNUM_WORD_PATTERN)} AS w
    FROM benchmark
),
windows AS (
    SELECT item_id, least(len(w), 13) AS n, array_to_string(w[i:i + 12], ' ') AS run
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 11, 2))) AS i FROM items WHERE len(w) > 0)
),
runs AS (
    SELECT doc_id, i, n, array_to_string(w[i:i + n - 1], ' ') AS run
    FROM (SELECT *, unnest(range(1, len(w) + 1)) AS i FROM texts), (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(i, i + n)) AS place FROM runs JOIN windows USING (n, run)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

# Formatting adds the role plus 10 markup characters per message, 13 per merged turn and 1 per escape.
CONVERSATION_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
        row_number() OVER ordered AS place, lag(coalesce(role, '')) OVER ordered AS previous
    FROM conversations
    WINDOW ordered AS (
        PARTITION BY conv_id ORDER BY turn NULLS FIRST, coalesce(role, ''), coalesce(text, '')
    )
),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place) AS everything,
        coalesce(string_agg(said, '' ORDER BY place) FILTER (speaker = 'assistant'), '') AS loss,
        sum(
            length(said) + if(speaker = previous, 13, length(speaker) + 10)
            + len(regexp_extract_all(said, '<\\*(\||/?s>|</?SYS>>)|\[\\*/?INST\]'))
        )::BIGINT AS formatted_chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256, formatted_chars
FROM joined
"""
