"""Reference implementations of the exact corpus queries in DuckDB SQL.

The statements use no sketches, signatures or masks and are not meant to scale, so they serve as
independent test oracles. They read the corpus tables as views. Texts are keyed by ``version``, a
content hash, because ids may be null or duplicated.
"""

DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT DISTINCT doc_id, md5(text) AS version, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS parts
    FROM documents
), words AS (
    SELECT doc_id, version, len(parts) AS n_words,
           unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, version, concat_ws(' ', word,
        lead(word, 1) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along) AS shingle
    FROM words
    WINDOW along AS (PARTITION BY doc_id, version ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS MATERIALIZED (
    SELECT version, count(DISTINCT shingle) AS size FROM shingles GROUP BY version
), members AS MATERIALIZED (
    FROM shingles JOIN sizes USING (version)
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM members one JOIN members other ON one.shingle = other.shingle
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, one.version, one.size, other.doc_id, other.version, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reach AS (
    SELECT doc_id, neighbour AS lesser FROM links WHERE neighbour < doc_id
    UNION
    SELECT neighbour, lesser FROM reach JOIN links USING (doc_id) WHERE lesser < neighbour
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id,
       root IS NULL AS kept
FROM documents
LEFT JOIN sizes ON version = md5(text)
LEFT JOIN (SELECT doc_id, min(lesser) AS root FROM reach GROUP BY doc_id) USING (doc_id)
"""

STRIPPED_DOCUMENTS_SQL = r"""
WITH RECURSIVE lines AS (
    SELECT md5(text) AS version, source, string_split(text, chr(10)) AS parts FROM documents
), sightings AS MATERIALIZED (
    SELECT *, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS content
    FROM (
        SELECT version, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM lines
    )
), widespread AS (
    SELECT content FROM sightings WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT source) >= 3
), suspects AS MATERIALIZED (
    SELECT DISTINCT version, content FROM sightings JOIN widespread USING (content)
    WHERE source IS NOT NULL
), texts AS (
    SELECT DISTINCT md5(text) AS version, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS parts
    FROM documents WHERE md5(text) IN (SELECT version FROM suspects)
), words AS (
    SELECT version, len(parts) AS n_words,
           unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT version, concat_ws(' ', word,
        lead(word, 1) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along) AS shingle
    FROM words
    WINDOW along AS (PARTITION BY version ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY version) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.version, other.version AS neighbour
    FROM members one JOIN members other ON one.shingle = other.shingle
    WHERE one.version <> other.version
    GROUP BY one.version, one.size, other.version, other.size
    HAVING 100 * count(*) >= 50 * (one.size + other.size - count(*))
), reach AS (
    SELECT version, neighbour AS lesser FROM links WHERE neighbour < version
    UNION
    SELECT neighbour, lesser FROM reach JOIN links USING (version) WHERE lesser < neighbour
), boilerplate AS (
    SELECT content FROM suspects
    LEFT JOIN (SELECT version, min(lesser) AS root FROM reach GROUP BY version) USING (version)
    GROUP BY content HAVING count(DISTINCT coalesce(root, version)) >= 3
), judged AS (
    SELECT DISTINCT version, number, line, content IN (FROM boilerplate) AS removed FROM sightings
), cleaned AS (
    SELECT version, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS remaining
    FROM judged GROUP BY version
)
SELECT doc_id, remaining AS text, coalesce(n_lines, 0)::INTEGER AS n_lines,
       coalesce(n_removed, 0)::INTEGER AS n_removed
FROM documents LEFT JOIN cleaned ON version = md5(documents.text)
"""

# If 11 of 13 words match, at least four are consecutive, so a 4-gram join finds every alignment.
CONTAMINATED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT md5(text) AS version, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS parts
    FROM (SELECT text FROM documents UNION SELECT text FROM benchmark)
), words AS MATERIALIZED (
    SELECT *, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along
                   || ' ' || lead(word, 3) OVER along AS run
    FROM (
        SELECT version, len(parts) AS n_words,
               unnest(parts) AS word, generate_subscripts(parts, 1) AS place
        FROM texts
    )
    WINDOW along AS (PARTITION BY version ORDER BY place)
), asked AS MATERIALIZED (
    FROM words WHERE n_words >= 8 AND version IN (SELECT md5(text) FROM benchmark)
), alignments AS (
    SELECT DISTINCT words.version, asked.version AS item, words.place - asked.place AS shift
    FROM words JOIN asked USING (run)
), expected AS MATERIALIZED (
    SELECT alignments.*, place + shift AS place, word, least(n_words, 11) AS required
    FROM alignments JOIN asked ON asked.version = item
), leaks AS (
    SELECT DISTINCT version, item FROM expected JOIN words USING (version, place, word)
    QUALIFY required <= count(*) OVER (
        PARTITION BY version, item, shift ORDER BY place RANGE 12 PRECEDING)
), passages AS (
    SELECT md5(text) AS version, unnest(list_append(string_split(text, chr(10)), text)) AS passage
    FROM documents
), found AS (
    FROM leaks
    UNION
    SELECT passages.version, texts.version
    FROM passages JOIN texts ON parts = regexp_extract_all(lower(passage), '[\pL\pM\pN]+')
    WHERE len(parts) BETWEEN 1 AND 7
), totals AS (
    SELECT version, count(*) AS n_items, min(item_id) AS first_item
    FROM (SELECT DISTINCT version, item_id FROM found JOIN benchmark ON item = md5(text))
    GROUP BY version
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items, first_item
FROM documents LEFT JOIN totals ON version = md5(text)
"""
