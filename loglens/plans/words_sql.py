"""Reference SQL (DuckDB dialect) for the word-frequency jobs.

DuckDB's ``lower`` uses simple case mappings, while tokens are lower-cased with
the full Unicode mapping; the two mappings that differ (capital I with dot
above, and a capital sigma that ends a word) are spelled out before ``lower``.
"""

TOKENS_CTE = r"""
WITH lowered AS (
    SELECT file_name, line_no,
        lower(regexp_replace(replace(value, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS text
    FROM corpus_lines
), split AS (
    SELECT file_name, line_no,
        list_filter(string_split_regex(text, '[ \r\n]'),
                    lambda x: NOT regexp_full_match(x, '[\t\n\x{0B}\f\r\x{85}\p{Z}]*')) AS toks
    FROM lowered
), tokens AS (
    SELECT file_name, line_no, generate_subscripts(toks, 1)::INTEGER AS position, unnest(toks) AS word
    FROM split
), counts AS (
    SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word
), content AS (
    SELECT * FROM counts WHERE word NOT IN (SELECT lower(value) FROM stop_words WHERE value IS NOT NULL)
), long_words AS (
    SELECT * FROM counts
    WHERE regexp_matches(word, '(^|[^\p{L}\p{Nd}_])[A-Za-z0-9_]{6,}([^\p{L}\p{Nd}_]|$)')
)
"""

TOKENIZE_WORDS_SQL = TOKENS_CTE + "SELECT file_name, line_no, position, word FROM tokens"

WORD_COUNTS_SQL = TOKENS_CTE + "SELECT word, count FROM counts"

CONTENT_WORD_COUNTS_SQL = TOKENS_CTE + "SELECT word, count FROM content"

LONG_WORD_COUNTS_SQL = TOKENS_CTE + "SELECT word, count FROM long_words"

TOP_WORDS_SQL = TOKENS_CTE + """
SELECT rank, word, count FROM (
    SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank, word, count FROM content
) WHERE rank <= 100
"""

TOP_LONG_WORDS_SQL = TOKENS_CTE + """
SELECT rank, word, count FROM (
    SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank, word, count FROM long_words
) WHERE rank <= 100
"""

BOOK_KEYWORDS_SQL = TOKENS_CTE + """
, per_book AS (
    SELECT file_name, word, count(*)::BIGINT AS count FROM tokens
    WHERE word IN (SELECT word FROM content) GROUP BY file_name, word
), spread AS (
    SELECT word, count(*)::BIGINT AS books FROM per_book GROUP BY word
), scored AS (
    SELECT file_name, word, count, books,
        round(count * ln((SELECT count(DISTINCT file_name) FROM per_book) / books), 6) AS score
    FROM per_book JOIN spread USING (word) WHERE books < (SELECT count(DISTINCT file_name) FROM per_book)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word)::INTEGER AS rank FROM scored
)
SELECT file_name, rank, word, count, books, score FROM ranked WHERE rank <= 10
"""

WORD_PAIRS_SQL = TOKENS_CTE + """
, pairs AS (
    SELECT a.word AS first_word, b.word AS second_word, count(*)::DOUBLE AS o FROM tokens a
    JOIN tokens b ON a.file_name = b.file_name AND a.line_no = b.line_no AND b.position = a.position + 1
    GROUP BY first_word, second_word
), counted AS (
    SELECT *, sum(o) OVER (PARTITION BY first_word) AS a, sum(o) OVER (PARTITION BY second_word) AS b, sum(o) OVER () AS n
    FROM pairs
), cases AS (
    SELECT *, unnest([o, a - o, b - o, n - a - b + o]) AS seen,
        unnest([a * b / n, a * (n - b) / n, (n - a) * b / n, (n - a) * (n - b) / n]) AS chance
    FROM counted WHERE o > 1 AND o > a * b / n
), scored AS (
    SELECT first_word, second_word, o::BIGINT AS count,
        round(2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / chance) ELSE 0 END), 3) AS score
    FROM cases WHERE first_word IN (SELECT word FROM content) AND second_word IN (SELECT word FROM content)
    GROUP BY first_word, second_word, o
)
SELECT (row_number() OVER (ORDER BY score DESC, first_word, second_word))::INTEGER AS rank, * FROM scored
ORDER BY rank LIMIT 100
"""

WORD_INDEX_SQL = TOKENS_CTE + """
SELECT word, file_name, count(*)::BIGINT AS count, list_sort(list(DISTINCT line_no)) AS line_nos
FROM tokens WHERE word IN (SELECT word FROM content) GROUP BY word, file_name
"""
