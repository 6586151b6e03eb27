"""Brute-force DuckDB reference queries that compute the expected results for tests."""

MAXIMAL_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY conv_id ORDER BY turn, md5(concat_ws(':', length(role), role, text))
    ) AS place, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendered
    FROM turns
), chats AS (
    SELECT conv_id, list([role, text] ORDER BY place) AS said FROM ordered GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id FROM chats AS own
    WHERE NOT EXISTS (
        FROM chats WHERE len(said) > len(own.said) AND said[:len(own.said)] = own.said
    )
    GROUP BY said
), parted AS (
    SELECT *, (place - 1) // 1024 AS part,
        (sum(length(rendered)) OVER (PARTITION BY conv_id, part ORDER BY place) - 1)::INT AS stop
    FROM ordered JOIN maximal USING (conv_id)
)
SELECT conv_id, part, count(*) AS n_turns, string_agg(rendered, '' ORDER BY place) AS text,
    coalesce(
        list({'start': stop - length(text || '<|im_end|>'), 'end': stop} ORDER BY place)
        FILTER (role = 'assistant'), []
    ) AS trained_spans
FROM parted GROUP BY conv_id, part
"""

_LOWER_TEXT = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(words[2:]) AS following
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle
    FROM placed WHERE following IS NOT NULL OR n = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[first:first + 4])::INT + 1]
        FOR first IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([
        words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)
    ]) AS phrase
    FROM items WHERE size > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest([
        words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)
    ]) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
