"""The text queries stated in DuckDB SQL, over views named like the tables.

These use windows and joins where the queries use arrays, so the two share no logic.
"""

_WHITESPACE = r" \t\n\x0B\f\r"


def letters_sql(lines: str) -> str:
    """A subquery with one `letter` row per occurrence in the `value` column of `lines`."""
    return f"(SELECT unnest(regexp_extract_all(lower(value), '[a-z]')) AS letter FROM {lines})"


def tokens_sql(lines: str, text: str = "lower(value)") -> str:
    """A subquery with the other columns of `lines` plus `line_key`, `pos`, `word`, `next_word`."""
    return f"""(
        SELECT *, lead(word) OVER (PARTITION BY line_key ORDER BY pos) AS next_word
        FROM (
            SELECT * EXCLUDE (pieces, value), unnest(pieces) AS word,
                   CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS pos
            FROM (
                SELECT *, row_number() OVER () AS line_key,
                       string_split(regexp_replace({text}, '[^A-Za-z{_WHITESPACE}]', '', 'g'), ' ')
                           AS pieces
                FROM {lines}))
        WHERE word <> '')"""


def lines_sql(table: str, column: str) -> str:
    """A subquery with one `value` row per stretch of `column` between line breaks."""
    return rf"(SELECT unnest(regexp_split_to_array({column}, '[\r\n]')) AS value FROM {table})"


def top_k_terms_sql(counts: str, term: str, k: int, per: str = "") -> str:
    """The `k` most frequent terms of a statement with a `count` column, with their `rank`."""
    partition = f"PARTITION BY {per}" if per else ""
    return f"""
        SELECT *, CAST(row_number() OVER ({partition} ORDER BY count DESC, {term}) AS INTEGER)
                      AS rank
        FROM ({counts}) QUALIFY rank <= {k}"""


def letter_counts_sql(lines: str) -> str:
    return f"SELECT letter, count(*) AS count FROM {letters_sql(lines)} GROUP BY ALL"


def word_counts_sql(lines: str, condition: str = "true") -> str:
    return f"SELECT word, count(*) AS count FROM {tokens_sql(lines)} WHERE {condition} GROUP BY ALL"


def bigram_counts_sql(lines: str) -> str:
    return f"""
        SELECT word || ' ' || next_word AS bigram, count(*) AS count
        FROM {tokens_sql(lines)} WHERE next_word IS NOT NULL GROUP BY ALL"""


_ENGLISH_STOP_WORDS = (
    "(SELECT word FROM stop_words WHERE lang = 'en' AND word IS NOT NULL)"
)
IS_CONTENT_WORD = f"word NOT IN {_ENGLISH_STOP_WORDS}"
_IS_CONTENT_PAIR = (
    f"word NOT IN {_ENGLISH_STOP_WORDS} AND next_word NOT IN {_ENGLISH_STOP_WORDS}"
)

_POST_TOKENS = tokens_sql("post_lines")
_UPLOADED_LINES = lines_sql("post_files", "content")
_DOCUMENT_LINES = lines_sql("documents", "text")
_PAIRS = f"""(
    SELECT word, next_word, count(*) AS count
    FROM {_POST_TOKENS} WHERE next_word IS NOT NULL GROUP BY ALL)"""

NUMBERED_DOCUMENT_LINES = r"""
    SELECT doc_id, line_no, row_number() OVER (ORDER BY doc_id, line_no) AS line_id, value
    FROM (
        SELECT doc_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS value,
               len(lines) - 1 AS last_no
        FROM (
            SELECT doc_id, regexp_split_to_array(
                regexp_replace(text, '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines
            FROM documents))
    WHERE line_no < last_no OR value <> ''"""

# DuckDB drops the dot of U+0130 when it lower-cases; Unicode's full rules keep it as U+0307.
_LOWERCASED = "lower(replace(value, chr(304), 'i' || chr(775)))"

NORMALIZED_LINES = f"""
    SELECT line_id, {_LOWERCASED} AS folded,
           regexp_replace(folded, '[^a-z{_WHITESPACE}]', '', 'g') AS stripped
    FROM post_lines"""

CHARACTER_COUNTS = f"""
    SELECT "char", count(*) AS count
    FROM (SELECT unnest(regexp_extract_all({_LOWERCASED}, '(?s).')) AS "char" FROM post_lines)
    GROUP BY ALL"""

LETTER_COUNTS = letter_counts_sql(_DOCUMENT_LINES)

WORD_COUNTS = word_counts_sql(_DOCUMENT_LINES)

TOKEN_SUCCESSORS = f"""
    SELECT line_id, pos, word, next_word, word || ' ' || next_word AS bigram
    FROM {tokens_sql("(SELECT DISTINCT line_id, value FROM post_lines)")}"""

WORD_COUNTS_RANKED = f"""
    SELECT word, count, row_number() OVER by_count AS rank,
           sum(count) OVER by_count / sum(count) OVER () AS cumulative_share
    FROM ({word_counts_sql("post_lines")})
    WINDOW by_count AS (ORDER BY count DESC, word)"""

BIGRAM_COUNTS = bigram_counts_sql("post_lines")

TRIGRAM_COUNTS = f"""
    SELECT trigram, count(*) AS count
    FROM (
        SELECT word || ' ' || next_word || ' '
               || lead(next_word) OVER (PARTITION BY line_key ORDER BY pos) AS trigram
        FROM {tokens_sql(_DOCUMENT_LINES)})
    WHERE trigram IS NOT NULL GROUP BY ALL"""

CONTENT_WORD_COUNTS = word_counts_sql("post_lines", IS_CONTENT_WORD)

EXPANDED_STOP_WORDS = """
    SELECT lang, word FROM stop_words WHERE word <> ''
    UNION
    SELECT lang, upper(word[1]) || word[2:] FROM stop_words WHERE word <> ''"""

CASED_CONTENT_WORD_COUNTS = f"""
    SELECT word, count(*) AS count FROM {tokens_sql("post_lines", text="value")}
    WHERE word NOT IN (SELECT word FROM ({EXPANDED_STOP_WORDS}) WHERE lang = 'en')
    GROUP BY ALL"""

TEXT_FILES_REPORT = f"""
    SELECT 'letters' AS report, letter AS term, count, rank
    FROM ({top_k_terms_sql(letter_counts_sql(_UPLOADED_LINES), "letter", 30)})
    UNION ALL SELECT 'words', * FROM ({top_k_terms_sql(word_counts_sql(_UPLOADED_LINES), "word", 30)})
    UNION ALL SELECT 'bigrams', * FROM ({top_k_terms_sql(bigram_counts_sql(_UPLOADED_LINES), "bigram", 30)})
    UNION ALL SELECT 'content_words', *
    FROM ({top_k_terms_sql(word_counts_sql(_UPLOADED_LINES, IS_CONTENT_WORD), "word", 20)})"""

TOP_WORDS_PER_ACCOUNT = top_k_terms_sql(
    f"""SELECT account_id, word, count(*) AS count
        FROM {_POST_TOKENS} WHERE {IS_CONTENT_WORD} GROUP BY ALL""",
    "word",
    20,
    per="account_id",
)

_ACCOUNT_WORDS = f"""(
    SELECT account_id, word, count(*) AS count, count(*) OVER (PARTITION BY word) AS n_groups,
           count(DISTINCT [account_id]) OVER () AS all_groups
    FROM {_POST_TOKENS} GROUP BY account_id, word)"""

DISTINCTIVE_WORDS_PER_ACCOUNT = f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY tf_idf DESC, word)
                   AS INTEGER) AS rank
    FROM (
        SELECT * EXCLUDE (all_groups), round(count * ln(all_groups / n_groups), 6) AS tf_idf
        FROM {_ACCOUNT_WORDS})
    QUALIFY rank <= 10"""

STOP_WORD_CANDIDATES = f"""
    SELECT word, CAST(sum(count) AS BIGINT) AS count, n_groups, n_groups / all_groups AS group_share
    FROM {_ACCOUNT_WORDS} WHERE 2 * n_groups >= all_groups AND {IS_CONTENT_WORD} GROUP BY ALL"""

TOP_WORDS_PER_LANGUAGE = top_k_terms_sql(
    rf"""SELECT lang, word, count(*) AS count
         FROM (
             SELECT lang, unnest(regexp_extract_all(
                 regexp_replace(lower(text), '[^\pL{_WHITESPACE}]', '', 'g'), '\pL+')) AS word
             FROM documents)
         ANTI JOIN stop_words USING (lang, word)
         GROUP BY ALL""",
    "word",
    20,
    per="lang",
)

ACCOUNT_TEXT_PROFILE = f"""
    SELECT a.account_id, a.n_lines,
           CAST(coalesce(sum(length(regexp_replace(word, '[^a-z]', '', 'g'))), 0) AS BIGINT)
               AS n_letters,
           count(word) AS n_words,
           count(DISTINCT word) AS n_distinct_words,
           count(word) FILTER ({IS_CONTENT_WORD}) AS n_content_words,
           count(next_word) AS n_bigrams
    FROM (SELECT account_id, count(*) AS n_lines FROM post_lines GROUP BY ALL) AS a
    LEFT JOIN {_POST_TOKENS} AS t ON a.account_id IS NOT DISTINCT FROM t.account_id
    GROUP BY a.account_id, a.n_lines"""

NEXT_WORD_TABLE = top_k_terms_sql(
    f"SELECT *, count / sum(count) OVER (PARTITION BY word) AS probability FROM {_PAIRS}",
    "next_word",
    3,
    per="word",
)

BIGRAM_COLLOCATIONS = f"""
    SELECT word, next_word, count, first_count, second_count,
           (count * total) / (first_count * second_count) AS lift
    FROM (
        SELECT *, sum(count) OVER () AS total,
               CAST(sum(count) OVER (PARTITION BY word) AS BIGINT) AS first_count,
               CAST(sum(count) OVER (PARTITION BY next_word) AS BIGINT) AS second_count
        FROM {_PAIRS})
    WHERE count >= 5 AND {_IS_CONTENT_PAIR}"""

WEEKLY_RISING_WORDS = f"""
    WITH weekly AS (
        SELECT CAST(date_trunc('week', posted_at) AS DATE) AS week_start, word, count(*) AS count
        FROM {_POST_TOKENS} WHERE posted_at IS NOT NULL AND {IS_CONTENT_WORD} GROUP BY ALL)
    SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, word) AS INTEGER)
                  AS rank
    FROM (
        SELECT now.*, coalesce(earlier.count, 0) AS previous_count,
               now.count - previous_count AS rise
        FROM weekly AS now
        LEFT JOIN weekly AS earlier
            ON earlier.word = now.word AND earlier.week_start = now.week_start - 7)
    WHERE rise > 0 QUALIFY rank <= 20"""

KEYWORD_GRAPH_RANK = f"""
    WITH RECURSIVE
    links AS (SELECT * FROM {_PAIRS} WHERE word <> next_word AND {_IS_CONTENT_PAIR}),
    edges AS MATERIALIZED (
        SELECT *, CAST(sum(count) OVER (PARTITION BY word) AS BIGINT) AS strength
        FROM (SELECT * FROM links UNION ALL SELECT next_word, word, count FROM links)),
    scores(step, word, score) AS (
        SELECT DISTINCT 0, word, CAST(1 AS DOUBLE) FROM edges
        UNION ALL
        SELECT step + 1, next_word, 0.15 + 0.85 * sum(score * count / strength)
        FROM scores JOIN edges USING (word) WHERE step < 20 GROUP BY step, next_word)
    SELECT word, strength, score
    FROM scores JOIN (SELECT DISTINCT word, strength FROM edges) USING (word) WHERE step = 20"""

# The exact values that the sketch queries estimate.
EXACT_TERM_COUNTS = f"""
    SELECT *, CAST(sum(count) OVER (PARTITION BY kind) AS BIGINT) AS total
    FROM (
        SELECT 'word' AS kind, word AS term, count FROM ({word_counts_sql("post_lines")})
        UNION ALL SELECT 'bigram', * FROM ({BIGRAM_COUNTS}))"""

EXACT_VOCABULARY_BY_WEEK = f"""
    WITH tokens AS (
        SELECT CAST(date_trunc('week', posted_at) AS DATE) AS week_start, word, next_word
        FROM {_POST_TOKENS} WHERE posted_at IS NOT NULL)
    SELECT week_start, count(*) AS n_words, count(DISTINCT word) AS distinct_words,
           count(DISTINCT word || ' ' || next_word) AS distinct_bigrams,
           (SELECT count(DISTINCT word) FROM tokens WHERE week_start <= t.week_start)
               AS words_so_far
    FROM tokens AS t GROUP BY week_start"""
