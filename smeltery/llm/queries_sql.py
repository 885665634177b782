"""DuckDB reference SQL for the `queries` results that can be reproduced exactly. Written for clarity, not speed."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeats AS (
    SELECT doc_id, place, true AS repeats FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
judged AS (
    SELECT *, count(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS is_removed
    FROM places LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# DuckDB has no CRC-32 function, so this baseline is trained on all documents, with no holdout split.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append({_WORDS}, '')) AS token FROM (SELECT doc_id, {_LOWER_CASE} AS text FROM documents)
),
counts AS (SELECT token, count(*) AS seen FROM tokens GROUP BY token)
SELECT doc_id, count(*) AS n_tokens,
    sum(log10((seen + 0.1) / (SELECT sum(seen) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens JOIN counts USING (token) GROUP BY doc_id
"""

# Each Base32 character encodes five bits of the digest.
WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, bit, 5))::INT + 1] FOR bit IN range(1, 161, 5)], ''
    ) AS payload_digest,
    CASE WHEN page_id < original THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN page_id < original THEN original END AS refers_to
FROM records
"""
