"""DuckDB reference SQL for the corpus queries, written for clarity and sharing no logic with the Spark code."""

# Rules for steps 2, 3 and 4 of the Porter stemming algorithm, formatted as suffix>replacement.
_PORTER_STEP_2_RULES = """ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e ousli>ous ization>ize
    ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble logi>log"""
_PORTER_STEP_3_RULES = "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>"
_PORTER_STEP_4_RULES = "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> ive> ize>"

_WHITESPACE = r"\s\x{0B}\x{85}\p{Z}"
# DuckDB regexes do not support backreferences, so split runs of symbols wherever the character changes.
_SYMBOL_RUNS = """
    string_split(array_to_string(list_transform(range(1, length(chunk) + 1),
        lambda i: CASE WHEN i > 1 AND chunk[i] != chunk[i - 1] THEN ' ' ELSE '' END || chunk[i]), ''), ' ')"""


def _lower(text: str) -> str:
    """Build SQL that lowercases ``text`` with Unicode's special casing for the final sigma and the dotted I.

    DuckDB's ``lower`` maps each character independently, so it misses both rules.
    """
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def _tokens(table: str, id_col: str = "file_name", text_col: str = "body") -> str:
    return rf"""(
        SELECT {id_col}, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS place
        FROM (
            SELECT {id_col}, flatten(list_transform(
                regexp_extract_all({text_col}, '\p{{L}}+|\p{{Nd}}+|[^{_WHITESPACE}\p{{L}}\p{{Nd}}]+'),
                lambda chunk: CASE WHEN regexp_matches(chunk, '^[\p{{L}}\p{{Nd}}]') THEN [chunk] ELSE {_SYMBOL_RUNS} END
            )) AS tokens FROM {table}))"""


def _consonant_vowel_pattern(word: str) -> str:
    letter_classes = f"regexp_replace(regexp_replace({word}, '[^aeiouy]', 'c', 'g'), '[aeiou]', 'v', 'g')"
    return f"replace(replace(replace(regexp_replace({letter_classes}, '^y', 'c'), 'vy', 'vc'), 'yy', 'vc'), 'y', 'v')"


def _porter_measure(word: str) -> str:
    return f"len(regexp_extract_all({_consonant_vowel_pattern(word)}, 'vc'))"


def _ends_cvc(word: str) -> str:
    return f"({_consonant_vowel_pattern(word)} LIKE '%cvc' AND NOT regexp_matches({word}, '[wxy]$'))"


def _suffix_step(source: str, rules: str, min_measure: int) -> str:
    replacements = dict(rule.split(">") for rule in rules.split())
    cases = " ".join(
        f"WHEN '{suffix}' THEN '{replacement}'"
        for suffix, replacement in replacements.items()
    )
    return f"""(
        SELECT token, CASE WHEN tail != '' AND {_porter_measure("head")} >= {min_measure}
                            AND (tail != 'ion' OR regexp_matches(head, '[st]$'))
                           THEN head || CASE tail {cases} END ELSE w END AS w
        FROM (SELECT *, left(w, length(w) - length(tail)) AS head
              FROM (SELECT *, regexp_extract(w, '({"|".join(replacements)})$') AS tail FROM {source})))"""


def _build_stemming_sql(lowercase_tokens_sql: str) -> str:
    return rf"""(
        WITH vocabulary AS MATERIALIZED (SELECT DISTINCT token FROM ({lowercase_tokens_sql}) AS given(token)),
        plural AS MATERIALIZED (
            SELECT token, CASE WHEN regexp_matches(token, '(sses|ies)$') THEN token[:-3]
                               WHEN regexp_matches(token, '[^s]s$') THEN token[:-2] ELSE token END AS w
            FROM vocabulary WHERE length(token) > 2),
        participle AS MATERIALIZED (
            SELECT token, CASE
                WHEN w LIKE '%eed' THEN CASE WHEN {_porter_measure("w[:-4]")} > 0 THEN w[:-2] ELSE w END
                WHEN head = w OR {_consonant_vowel_pattern("head")} NOT LIKE '%v%' THEN w
                WHEN regexp_matches(head, '(at|bl|iz)$') THEN head || 'e'
                WHEN head[-1] = head[-2] AND {_consonant_vowel_pattern("head")} LIKE '%c'
                    THEN CASE WHEN head[-1] IN ('l', 's', 'z') THEN head ELSE head[:-2] END
                WHEN {_porter_measure("head")} = 1 AND {_ends_cvc("head")} THEN head || 'e'
                ELSE head END AS w
            FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS head FROM plural)),
        final_y AS MATERIALIZED (
            SELECT token, CASE WHEN w LIKE '%y' AND {_consonant_vowel_pattern("w[:-2]")} LIKE '%v%' THEN w[:-2] || 'i' ELSE w END AS w
            FROM participle),
        doubled AS MATERIALIZED {_suffix_step("final_y", _PORTER_STEP_2_RULES, 1)},
        derived AS MATERIALIZED {_suffix_step("doubled", _PORTER_STEP_3_RULES, 1)},
        bare AS MATERIALIZED {_suffix_step("derived", _PORTER_STEP_4_RULES, 2)},
        final_e AS MATERIALIZED (
            SELECT token, CASE WHEN w LIKE '%e' AND ({_porter_measure("w[:-2]")} > 1
                                    OR {_porter_measure("w[:-2]")} = 1 AND NOT {_ends_cvc("w[:-2]")})
                               THEN w[:-2] ELSE w END AS w
            FROM bare)
        SELECT token, CASE WHEN w LIKE '%ll' AND {_porter_measure("w")} > 1 THEN w[:-2] ELSE w END AS stem FROM final_e
        UNION ALL SELECT token, token FROM vocabulary WHERE length(token) <= 2)"""


_DOC_ID = r"TRY_CAST(nullif(regexp_extract(file_name, '^([0-9]{1,18})(\.|$)', 1), '') AS BIGINT)"
_WORD = r"'[^ \t\n\r\f]+'"

_WITH_WORDS = rf"""
WITH lines AS (
    SELECT file_name, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
    FROM (SELECT file_name, regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
          FROM articles WHERE body != '')),
words AS MATERIALIZED (
    SELECT *, {_lower("word")} AS low
    FROM (SELECT file_name, line_no, generate_subscripts(parts, 1) - 1 AS pos, unnest(parts) AS word
          FROM (SELECT *, regexp_extract_all(line, {_WORD}) AS parts FROM lines))),
pairs AS (
    SELECT a.gap, a.low AS w1, b.low AS w2
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS gap FROM words) a
    JOIN words b ON a.file_name = b.file_name AND a.line_no = b.line_no AND a.pos + a.gap = b.pos),
matrix AS (
    SELECT word, neighbor, count(*) AS n
    FROM (SELECT w1 AS word, w2 AS neighbor FROM pairs WHERE gap <= 2 UNION ALL SELECT w2, w1 FROM pairs WHERE gap <= 2)
    GROUP BY ALL)"""

_ALL_LOWERCASE_TOKENS = f"""
    SELECT {_lower("token")} FROM tokens UNION SELECT {_lower("token")} FROM focus_tokens
    UNION SELECT {_lower("token")} FROM phrase_tokens UNION SELECT low FROM words"""

_WITH_TERMS = rf"""{_WITH_WORDS},
stop AS (
    SELECT * FROM (SELECT regexp_replace(line, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g') AS word FROM stop_lines)
    WHERE word != ''),
tokens AS MATERIALIZED {_tokens("articles")},
focus_tokens AS MATERIALIZED {_tokens("focus_articles")},
phrase_tokens AS MATERIALIZED {_tokens("search_phrases", "phrase_id", "phrase")},
stems AS MATERIALIZED (SELECT token AS low, stem AS term FROM {_build_stemming_sql(_ALL_LOWERCASE_TOKENS)}),
terms AS (SELECT * FROM tokens JOIN stems ON {_lower("token")} = low WHERE token NOT IN (FROM stop)),
counts AS (SELECT term, count(*) AS n FROM terms GROUP BY term),
top AS (SELECT * FROM counts ORDER BY n DESC, term LIMIT 50),
tfs AS (SELECT file_name, term, count(*) AS tf FROM terms GROUP BY ALL),
focus_tfs AS (
    SELECT file_name, term, count(*) AS tf FROM focus_tokens JOIN stems ON {_lower("token")} = low
    WHERE token NOT IN (FROM stop) GROUP BY ALL),
dfs AS (
    SELECT term, count(*) AS df, log10((SELECT count(*) FROM articles) / (count(*) + 1)) AS idf
    FROM tfs GROUP BY term)"""

ARTICLE_LINES = f"{_WITH_WORDS} SELECT file_name, line_no::INT AS line_no, {_DOC_ID} AS doc_id, line FROM lines"

POSITIONAL_INDEX = f"{_WITH_WORDS} SELECT pos::INT AS pos, split_part(file_name, '.', 1) AS doc, word FROM words"

LATEST_WORD_BY_POSITION = f"""{_WITH_WORDS}
SELECT * FROM (SELECT pos::INT AS pos, {_DOC_ID} AS doc_id, regexp_replace(word, '[()]', '', 'g') AS word FROM words)
WHERE doc_id IS NOT NULL AND word != ''
QUALIFY row_number() OVER (PARTITION BY pos ORDER BY doc_id DESC, word) = 1"""

LATEST_WORD_BY_DOCUMENT_POSITION = f"""{_WITH_WORDS}
SELECT * FROM (
    SELECT (row_number() OVER (PARTITION BY file_name ORDER BY line_no, words.pos) - 1)::INT AS pos,
           {_DOC_ID} AS doc_id, word
    FROM words)
WHERE doc_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pos ORDER BY doc_id DESC, word) = 1"""

WORD_COUNTS = f"{_WITH_TERMS} SELECT * FROM counts"

WORD_AND_DOCUMENT_COUNTS = (
    f"{_WITH_TERMS} SELECT term, n, df FROM counts JOIN dfs USING (term)"
)

TOP_WORDS = f"{_WITH_TERMS} SELECT * FROM top"

TOP_WORDS_PER_COUNT = f"{_WITH_TERMS} SELECT n, min(term) AS term FROM counts GROUP BY n ORDER BY n DESC LIMIT 50"

TOP_WORDS_CASELESS_STOP = f"""{_WITH_TERMS}
SELECT term, count(*) AS n FROM tokens JOIN stems ON {_lower("token")} = low
WHERE low NOT IN (SELECT {_lower("word")} FROM stop)
GROUP BY term ORDER BY n DESC, term LIMIT 50"""

STOP_WORD_HITS = f"""{_WITH_TERMS}
SELECT word, listed,
       (SELECT count(*) FROM tokens WHERE token = word) AS dropped,
       (SELECT count(*) FROM tokens WHERE token != word AND {_lower("token")} = word) AS missed
FROM (SELECT word, count(*) AS listed FROM stop GROUP BY word)"""

STEM_DICTIONARY = f"""{_WITH_TERMS}
SELECT low AS token, term AS stem, count(*) AS n
FROM tokens JOIN stems ON {_lower("tokens.token")} = low GROUP BY low, term"""

TERM_FREQUENCY = f"{_WITH_TERMS} SELECT * FROM tfs"

DOCUMENT_FREQUENCY = f"{_WITH_TERMS} SELECT term, df FROM dfs"

DOCUMENT_FREQUENCY_CHANGES = f"""{_WITH_TERMS},
revised AS (
    SELECT term, count(*) AS df
    FROM (FROM tfs WHERE file_name NOT IN (SELECT file_name FROM focus_articles) UNION ALL FROM focus_tfs)
    GROUP BY term)
SELECT term, coalesce(dfs.df, 0) AS old_df, coalesce(revised.df, 0) AS new_df
FROM dfs FULL JOIN revised USING (term) WHERE dfs.df IS DISTINCT FROM revised.df"""

COOCCURRENCE_PAIRS = f"""{_WITH_TERMS}
SELECT w1, w2, count(*) AS n FROM pairs
WHERE gap = 1 AND w1 IN (SELECT term FROM top) AND w2 IN (SELECT term FROM top) GROUP BY ALL"""

COOCCURRENCE_PAIRS_STEMMED = f"""{_WITH_TERMS}
SELECT a.term AS w1, b.term AS w2, count(*) AS n
FROM pairs JOIN stems a ON pairs.w1 = a.low JOIN stems b ON pairs.w2 = b.low
WHERE gap = 1 AND a.term IN (SELECT term FROM top) AND b.term IN (SELECT term FROM top) GROUP BY a.term, b.term"""

COOCCURRENCE_WINDOW_SWEEP = f"""{_WITH_TERMS}
SELECT d, w1, w2, count(*) AS n FROM (SELECT *, unnest([1, 2, 3, 4]) AS d FROM pairs)
WHERE gap <= d AND w1 IN (SELECT term FROM top) AND w2 IN (SELECT term FROM top) GROUP BY ALL"""

ADJACENT_PAIRS = (
    f"{_WITH_WORDS} SELECT w1, w2, count(*) AS n FROM pairs WHERE gap = 1 GROUP BY ALL"
)

NEIGHBOR_COUNTS = f"{_WITH_WORDS} SELECT * FROM matrix"

COOCCURRENCE_STRIPES = f"""{_WITH_WORDS}
SELECT word, map_from_entries(coalesce(list((neighbor, n) ORDER BY neighbor) FILTER (n IS NOT NULL), [])) AS neighbors
FROM (SELECT DISTINCT low AS word FROM words) LEFT JOIN matrix USING (word) GROUP BY word"""

WORD_ASSOCIATIONS = f"""{_WITH_WORDS},
totals AS (SELECT word, sum(n)::DOUBLE AS total FROM matrix GROUP BY word),
scored AS (
    SELECT m.*, log10(n * (SELECT sum(total) FROM totals) / (a.total * b.total)) AS pmi
    FROM matrix m JOIN totals a ON m.word = a.word JOIN totals b ON m.neighbor = b.word
    WHERE n >= 5 AND m.word != m.neighbor)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY round(pmi, 9) DESC, neighbor)::INT AS place, neighbor, n, pmi
FROM scored QUALIFY place <= 5"""

TFIDF_RAREST_TERMS = f"""{_WITH_TERMS}
SELECT file_name, term, tf * log10(10000 / (df + 1)) AS score
FROM focus_tfs JOIN (FROM dfs ORDER BY df, term LIMIT 100) USING (term)"""

TFIDF_COMMONEST_TERMS = f"""{_WITH_TERMS}
SELECT file_name, term, tf, tf * idf AS score
FROM focus_tfs JOIN (FROM dfs ORDER BY df DESC, term LIMIT 100) USING (term)"""

TFIDF_ALL_TERMS = f"{_WITH_TERMS} SELECT file_name, term, tf, df, tf * idf AS score FROM tfs JOIN dfs USING (term)"

FOCUS_TFIDF = f"{_WITH_TERMS} SELECT file_name, term, tf * idf AS score FROM focus_tfs JOIN dfs USING (term)"

ARTICLE_KEYWORDS = rf"""{_WITH_TERMS}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY round(tf * idf, 9) DESC, term)::INT AS place,
       term, tf * idf AS score
FROM tfs JOIN dfs USING (term) WHERE idf > 0 AND regexp_full_match(term, '\p{{L}}+') QUALIFY place <= 10"""

INVERTED_INDEX = f"""{_WITH_TERMS}
SELECT term, file_name, df, list(place::INT ORDER BY place) AS positions
FROM terms JOIN dfs USING (term) GROUP BY ALL"""

PHRASE_SEARCH = f"""{_WITH_WORDS},
phrase_words AS (
    SELECT phrase_id, len(parts) AS size, generate_subscripts(parts, 1) AS nth, unnest(parts) AS low
    FROM (SELECT phrase_id, regexp_extract_all({_lower("phrase")}, {_WORD}) AS parts FROM search_phrases))
SELECT phrase_id, file_name, count(*) AS hits
FROM (SELECT phrase_id, file_name FROM phrase_words JOIN words USING (low)
      GROUP BY phrase_id, size, file_name, line_no, pos - nth HAVING count(*) = size)
GROUP BY ALL"""

RANKED_SEARCH = f"""{_WITH_TERMS},
wanted AS (
    SELECT DISTINCT phrase_id, term FROM phrase_tokens JOIN stems ON {_lower("token")} = low
    WHERE token NOT IN (FROM stop)),
scores AS (
    SELECT phrase_id, file_name, sum(tf * idf) AS score
    FROM wanted JOIN tfs USING (term) JOIN dfs USING (term) GROUP BY ALL)
SELECT phrase_id, row_number() OVER (PARTITION BY phrase_id ORDER BY round(score, 9) DESC, file_name)::INT AS place,
       file_name, score
FROM scores QUALIFY place <= 10"""
