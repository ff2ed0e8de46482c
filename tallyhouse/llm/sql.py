"""Brute-force DuckDB SQL reference implementations of the corpus queries, used in tests."""

_WORDS = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_DOCUMENTS = f"""
    numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body FROM documents),
    split AS (SELECT *, {_WORDS.format(text="body")} AS words, len(words) AS n_words FROM numbered)
"""
_LOWERED = "translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SHINGLE_CLASSES_SQL = f"""
WITH RECURSIVE {_DOCUMENTS},
lowered AS (SELECT doc, n_words, {_WORDS.format(text=_LOWERED)} AS words FROM split),
shingles AS MATERIALIZED (
    SELECT doc, unnest(list_distinct(
        [array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(n_words - 3, 1) + 1)]
    )) AS shingle
    FROM lowered WHERE n_words > 0),
sizes AS (SELECT doc, count(*) AS size FROM shingles GROUP BY doc),
shared AS (
    SELECT a.doc AS one, b.doc AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)),
reached(doc, id) AS (
    SELECT doc, doc_id FROM numbered
    UNION SELECT other, id FROM reached JOIN links ON one = doc)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(id) AS component_id
FROM numbered JOIN reached USING (doc) LEFT JOIN sizes USING (doc) GROUP BY doc, doc_id, size
"""

QUALITY_VERDICTS_SQL = rf"""
WITH {_DOCUMENTS},
windows AS (
    SELECT doc, unnest(range(1, n_words - 6)) AS start,
        unnest([array_to_string(words[i : i + 7], ' ') FOR i IN range(1, n_words - 6)]) AS run
    FROM split),
repeated AS (SELECT doc, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc, run) > 1),
covered AS (
    SELECT doc, count(DISTINCT word) AS size
    FROM (SELECT doc, unnest(range(start, start + 8)) AS word FROM repeated) GROUP BY doc),
lined AS (
    SELECT *,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM split)
SELECT doc_id, n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(size, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= len(lines)
        AND 10 * len([i FOR i IN range(1, n_words) IF words[i] = words[i + 1]]) <= 3 * n_words
        AND 10 * n_symbols <= 3 * n_words
        AND 2 * len(regexp_extract_all(body, '[\pL\pM]')) >= word_chars
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM lined LEFT JOIN covered USING (doc)
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_DOCUMENTS},
windows AS (
    SELECT doc, doc_id, unnest(range(1, n_words - 48)) AS start,
        unnest([array_to_string(words[i : i + 49], ' ') FOR i IN range(1, n_words - 48)]) AS run
    FROM split),
repeated AS (SELECT doc, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT doc, unnest(range(start, start + 50)) AS place FROM repeated),
placed AS (SELECT doc, unnest(words) AS word, unnest(range(1, n_words + 1)) AS place FROM split),
kept AS (
    SELECT doc, count(*) AS size, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc, place) GROUP BY doc)
SELECT doc_id, n_words, n_words - coalesce(size, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc)
"""

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i : i + 4])::INT + 1]
        FOR i IN range(1, 161, 5)], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
