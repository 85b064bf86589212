"""Reference SQL (DuckDB dialect) stating what the corpus jobs return.

Each constant is an independent statement of a job's result over the input
tables registered as views under their own names. The tests run it in DuckDB
and compare the rows with the Spark job. DuckDB's ``lower`` maps a final
capital sigma and the dotted capital I differently from Java and Python, so
the statements rewrite those two letters first.
"""

from __future__ import annotations

# White-space runs as Python's str.split() sees them (RE2 syntax).
WS_SQL = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+"
NON_WORD_SQL = r"[^\p{L}\p{N}_]+"
NON_ASCII_WORD_SQL = r"[^a-z0-9_\t-\r ]"


def lower_sql(x: str) -> str:
    """Full Unicode lower-casing as Java and Python do it."""
    dotted = f"replace({x}, chr(304), 'i' || chr(775))"
    final_sigma = (
        f"regexp_replace({dotted}, '([\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}])Σ([^\\p{{L}}]|$)', "
        "'\\1ς\\2', 'g')"
    )
    return f"lower({final_sigma})"


def unicode_clean_sql(x: str) -> str:
    return f"trim(regexp_replace({lower_sql(x)}, '{NON_WORD_SQL}', ' ', 'g'), ' ')"


def ascii_clean_sql(x: str) -> str:
    return f"trim(regexp_replace({lower_sql(x)}, '{NON_ASCII_WORD_SQL}', '', 'g'), ' ')"


CURRENT_LINES = """
cur AS (
  SELECT file_id, line_no, value, ingested_at
  FROM corpus_lines
  QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY ingested_at DESC) = 1
)"""

_WS_PIECES = f"""
ws_pieces AS (
  SELECT file_id, line_no, ingested_at, piece
  FROM (SELECT file_id, line_no, ingested_at,
               unnest(regexp_split_to_array(value, '{WS_SQL}')) AS piece
        FROM cur WHERE value IS NOT NULL)
  WHERE piece <> ''
)"""

_SPACE_PIECES = """
space_pieces AS (
  SELECT file_id, line_no, ingested_at, unnest(string_split(value, ' ')) AS piece
  FROM cur WHERE value IS NOT NULL
)"""

UNICODE_TOKENS = f"""WITH {CURRENT_LINES}, {_WS_PIECES},
tokens AS (
  SELECT file_id, line_no, ingested_at, {unicode_clean_sql('piece')} AS word FROM ws_pieces
)"""

ASCII_TOKENS = f"""WITH {CURRENT_LINES}, {_SPACE_PIECES},
tokens AS (
  SELECT file_id, line_no, ingested_at, {ascii_clean_sql('piece')} AS word FROM space_pieces
)"""

WORD_COUNT_UNICODE_SQL = f"""{UNICODE_TOKENS}
SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word"""

WORD_COUNT_ASCII_SQL = f"""{ASCII_TOKENS}
SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word"""

WORD_COUNT_SQL_SQL = WORD_COUNT_ASCII_SQL

WORD_COUNT_LOWER_SQL = f"""WITH {CURRENT_LINES}, {_WS_PIECES}
SELECT {lower_sql('piece')} AS word, count(*) AS count FROM ws_pieces GROUP BY 1"""

WORD_COUNT_VERBATIM_SQL = f"""WITH {CURRENT_LINES}, {_WS_PIECES}
SELECT piece AS word, count(*) AS count FROM ws_pieces GROUP BY 1"""

WORD_COUNT_SPACE_SQL = f"""WITH {CURRENT_LINES}, {_SPACE_PIECES}
SELECT piece AS word, count(*) AS count FROM space_pieces GROUP BY 1"""

TOP_WORDS_SQL = f"""{UNICODE_TOKENS},
counts AS (SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 10"""

FIRST_TOKEN_COUNT_SQL = f"""WITH {CURRENT_LINES},
firsts AS (
  SELECT list_filter(regexp_split_to_array(value, '{WS_SQL}'), lambda p: p <> '')[1] AS word
  FROM cur WHERE value IS NOT NULL
)
SELECT word, count(*) AS count FROM firsts WHERE word IS NOT NULL GROUP BY word"""

NORMALIZE_TEXT_SQL = f"""WITH {CURRENT_LINES}
SELECT file_id, line_no, {unicode_clean_sql('value')} AS text,
       CAST(length({unicode_clean_sql('value')}) AS INTEGER) AS n_chars
FROM cur"""


def _stage_counts(pieces_cte: str, pieces: str, clean_sql: str) -> str:
    return f"""WITH {CURRENT_LINES}, {pieces_cte},
toks AS (SELECT {clean_sql} AS word FROM {pieces})
SELECT
  (SELECT count(*) FROM cur WHERE value IS NOT NULL) AS lines,
  (SELECT count(*) FROM {pieces}) AS raw_tokens,
  (SELECT count(*) FROM toks WHERE word <> '') AS clean_tokens,
  (SELECT count(DISTINCT word) FROM toks WHERE word <> '') AS distinct_words"""


STAGE_COUNTS_UNICODE_SQL = _stage_counts(_WS_PIECES, "ws_pieces", unicode_clean_sql("piece"))
STAGE_COUNTS_ASCII_SQL = _stage_counts(_SPACE_PIECES, "space_pieces", ascii_clean_sql("piece"))

FILE_STAGE_COUNTS_SQL = f"""{UNICODE_TOKENS},
l AS (SELECT file_id, count(*) AS lines FROM cur WHERE value IS NOT NULL GROUP BY file_id),
r AS (SELECT file_id, count(*) AS raw_tokens FROM ws_pieces GROUP BY file_id),
c AS (SELECT file_id, count(*) AS clean_tokens, count(DISTINCT word) AS distinct_words
      FROM tokens WHERE word <> '' GROUP BY file_id)
SELECT l.file_id, l.lines, coalesce(r.raw_tokens, 0) AS raw_tokens,
       coalesce(c.clean_tokens, 0) AS clean_tokens,
       coalesce(c.distinct_words, 0) AS distinct_words
FROM l LEFT JOIN r USING (file_id) LEFT JOIN c USING (file_id)"""

def _token_table(split_sql: str, clean) -> str:
    return f"""WITH {CURRENT_LINES},
toks AS (
  SELECT file_id, line_no,
         list_filter(list_transform({split_sql}, lambda p: {clean('p')}), lambda w: w <> '') AS ws
  FROM cur WHERE value IS NOT NULL
)
SELECT file_id, line_no, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos,
       unnest(ws) AS word
FROM toks"""


TOKENS_UNICODE_SQL = _token_table(f"regexp_split_to_array(value, '{WS_SQL}')", unicode_clean_sql)
TOKENS_ASCII_SQL = _token_table("string_split(value, ' ')", ascii_clean_sql)


def _summary(tokens_cte: str, name: str) -> str:
    return f"""SELECT '{name}' AS profile, count(*) AS distinct_words,
       arg_min(word, (-count, word)) AS top_word, max(count) AS top_count
FROM (SELECT word, count(*) AS count FROM {tokens_cte} WHERE word <> '' GROUP BY word)"""


CORPUS_SUMMARY_SQL = f"""WITH {CURRENT_LINES}, {_WS_PIECES}, {_SPACE_PIECES},
u AS (SELECT {unicode_clean_sql('piece')} AS word FROM ws_pieces),
a AS (SELECT {ascii_clean_sql('piece')} AS word FROM space_pieces)
{_summary('u', 'unicode')}
UNION ALL
{_summary('a', 'ascii')}"""

PROFILE_DIFF_SQL = f"""WITH {CURRENT_LINES}, {_WS_PIECES}, {_SPACE_PIECES},
u AS (SELECT {unicode_clean_sql('piece')} AS word, count(*) AS n FROM ws_pieces GROUP BY 1),
a AS (SELECT {ascii_clean_sql('piece')} AS word, count(*) AS n FROM space_pieces GROUP BY 1)
SELECT word, coalesce(u.n, 0) AS left_count, coalesce(a.n, 0) AS right_count,
       coalesce(u.n, 0) - coalesce(a.n, 0) AS delta
FROM (SELECT * FROM u WHERE word <> '') u
FULL JOIN (SELECT * FROM a WHERE word <> '') a USING (word)
WHERE coalesce(u.n, 0) <> coalesce(a.n, 0)"""

CORPUS_SIZE_SQL = f"""WITH {CURRENT_LINES}
SELECT file_id, count(*) AS lines, CAST(sum(octet_length(encode(value)) + 1) AS BIGINT) AS bytes,
       sum(octet_length(encode(value)) + 1) / 1048576.0 AS mib
FROM cur WHERE value IS NOT NULL GROUP BY file_id"""

WORD_COUNT_BY_FILE_SQL = f"""{UNICODE_TOKENS}
SELECT file_id, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY file_id, word"""

WORD_COUNT_BY_DAY_SQL = f"""{UNICODE_TOKENS}
SELECT CAST(ingested_at AS DATE) AS day, word, count(*) AS count
FROM tokens WHERE word <> '' GROUP BY 1, 2"""

TOP_WORDS_PER_FILE_SQL = f"""{UNICODE_TOKENS},
counts AS (SELECT file_id, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY 1, 2)
SELECT file_id, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT file_id, word, count,
         row_number() OVER (PARTITION BY file_id ORDER BY count DESC, word) AS rank
  FROM counts)
WHERE rank <= 10"""
