"""DuckDB equivalents of the queries expressible in SQL, run on views named after the tables."""

EXACT_DEDUP_SQL = r"""
WITH digested AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       text_sha256
FROM digested
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY n_code_points DESC, doc_id NULLS LAST)
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), starts AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS start
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS (
    SELECT lang, words[start : start + size - 1] AS words, count(*) AS f
    FROM starts, range(0, 5) AS sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 30
), swallowed AS (
    SELECT part.lang, part.words
    FROM counts AS longer, (VALUES (1, 2), (2, 3), (3, 4), (1, 3), (2, 4)) AS spans(i, j),
         counts AS part
    WHERE part.lang = longer.lang AND part.words = longer.words[i:j]
      AND len(part.words) < len(longer.words) AND 100 * longer.f >= 80 * part.f
), scored AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l,
           tail.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (FROM counts ANTI JOIN swallowed USING (lang, words)) AS whole, range(1, 4) AS cuts(k),
         counts AS head, counts AS tail
    WHERE k < len(whole.words) AND head.lang = whole.lang AND head.words = whole.words[:k]
      AND tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, f AS n FROM counts WHERE len(words) = 0) USING (lang)
QUALIFY rank <= 2000
"""
