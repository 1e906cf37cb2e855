"""DuckDB reference queries that the tests compare with the output of the text jobs.

The stemmers follow the published algorithms step by step, without reversing the words.
"""

from collections.abc import Mapping

from reelsync.functions import stemming
from reelsync.plans.changelog.expected_sql import tables_after_changes_sql
from reelsync.plans.sync.expected_sql import FILM_DOCUMENTS


def _measure_sql(stem: str) -> str:
    return f"len(regexp_extract_all({stem}, '[aeiouy][^aeiouy]'))"


def _is_short_sql(stem: str) -> str:
    return f"({_measure_sql(stem)} = 1 AND regexp_matches({stem}, '[^aeiouy][aeiouy][^aeiouywxY]$'))"


def _longest_suffix_rule_sql(rules: Mapping[str, str], min_measure: int) -> str:
    cases = [
        f"""WHEN ends_with(w, '{suffix}')
            THEN if({_measure_sql(f"left(w, -{len(suffix)})")} >= {min_measure},
                    left(w, -{len(suffix)}) || '{rules[suffix]}', w)"""
        for suffix in sorted(rules, key=len, reverse=True)
    ]
    return f"CASE {' '.join(cases)} ELSE w END"


def _build_suffix_pattern(suffixes: str, suffixes_after_a: str = "") -> str:
    """Build a regex for the longest suffix, capturing any required а or я to preserve it."""
    conditional = (
        f"([ая])(?:{suffixes_after_a.replace(' ', '|')})|" if suffixes_after_a else "()"
    )
    return f"(?:{conditional}(?:{suffixes.replace(' ', '|')}))$"


def _strip_first_match_sql(*patterns: str) -> str:
    cases = [
        rf"WHEN regexp_matches(w, '{pattern}') THEN regexp_replace(w, '{pattern}', '\1')"
        for pattern in patterns
    ]
    return f"CASE {' '.join(cases)} ELSE w END"


# Each step computes the next ``w`` from ``w`` and from ``before``, its value one step earlier.
_ENGLISH_STEPS = [
    r"regexp_replace(w, '(^|[aeiouy])y', '\1Y', 'g')",
    _longest_suffix_rule_sql(stemming.PLURALS, 0),
    rf"""if(ends_with(w, 'eed'), if({_measure_sql("left(w, -3)")} > 0, left(w, -1), w),
            regexp_replace(w, '([aeiouy].*)(ed|ing)$', '\1'))""",
    f"""CASE WHEN w = before OR ends_with(before, 'eed') THEN w
             WHEN regexp_matches(w, '(at|bl|iz)$') THEN w || 'e'
             WHEN w[-1] = w[-2] AND NOT contains('aeiouylsz', w[-1]) THEN left(w, -1)
             WHEN {_is_short_sql("w")} THEN w || 'e' ELSE w END""",
    r"regexp_replace(w, '([aeiouy].*)[yY]$', '\1i')",
    _longest_suffix_rule_sql(stemming.DOUBLE_SUFFIXES, 1),
    _longest_suffix_rule_sql(stemming.DERIVING_SUFFIXES, 1),
    f"""if(regexp_matches(w, '[st]ion$'), {_longest_suffix_rule_sql({"ion": ""}, 2)},
           {_longest_suffix_rule_sql(stemming.FINAL_SUFFIXES, 2)})""",
    f"""if(ends_with(w, 'e') AND {_measure_sql("w")} > 0 AND NOT {_is_short_sql("left(w, -1)")},
           left(w, -1), w)""",
    f"if(ends_with(w, 'll') AND {_measure_sql('w')} > 1, left(w, -1), w)",
    "regexp_replace(if(length(word) > 2, replace(w, 'Y', 'y'), word), '[''’]s$', '')",
]
_VOWEL = "[аеиоуыэюя]"
_NON_VOWEL = "[^аеиоуыэюя]"
_RV_PREFIX_SQL = f"regexp_extract(replace(word, 'ё', 'е'), '^{_NON_VOWEL}*{_VOWEL}?')"
_GERUND_PATTERN = _build_suffix_pattern(stemming.GERUND, stemming.GERUND_AFTER_A)
_HAS_GERUND = f"regexp_matches(substr(replace(word, 'ё', 'е'), length({_RV_PREFIX_SQL}) + 1), '{_GERUND_PATTERN}')"
_ADJECTIVE_PATTERN = _build_suffix_pattern(stemming.ADJECTIVE)
_VERB_PATTERN = _build_suffix_pattern(stemming.VERB, stemming.VERB_AFTER_A)
_RUSSIAN_STEPS = [
    f"substr(replace(w, 'ё', 'е'), length({_RV_PREFIX_SQL}) + 1)",
    _strip_first_match_sql(_GERUND_PATTERN, _build_suffix_pattern(stemming.REFLEXIVE)),
    f"if({_HAS_GERUND}, w, {_strip_first_match_sql(_ADJECTIVE_PATTERN, _VERB_PATTERN, _build_suffix_pattern(stemming.NOUN))})",
    f"""if(regexp_matches(before, '{_ADJECTIVE_PATTERN}') AND NOT {_HAS_GERUND},
           {_strip_first_match_sql(_build_suffix_pattern(stemming.PARTICIPLE, stemming.PARTICIPLE_AFTER_A))}, w)""",
    "regexp_replace(w, 'и$', '')",
    f"""if(regexp_matches({_RV_PREFIX_SQL} || w, '{_VOWEL}{_NON_VOWEL}.*{_VOWEL}{_NON_VOWEL}.*ость?$'),
           regexp_replace(w, 'ость?$', ''), w)""",
    """if(ends_with(w, 'ь'), left(w, -1),
          regexp_replace(regexp_replace(w, 'ейше?$', ''), 'нн$', 'н'))""",
    f"{_RV_PREFIX_SQL} || w",
]


def _stems_cte(name: str, words_sql: str, steps: list[str]) -> str:
    """Build a CTE ``name(word, stem)`` for the distinct values of a single-column query."""
    ctes = [
        f"{name}_0 AS (SELECT DISTINCT word, word AS w FROM ({words_sql}) AS t(word))"
    ]
    ctes += [
        f"""{name}_{i + 1} AS MATERIALIZED (
            SELECT word, {step} AS w, t.w AS before FROM {name}_{i} t)"""
        for i, step in enumerate(steps)
    ]
    return ", ".join(
        [*ctes, f"{name} AS (SELECT word, w AS stem FROM {name}_{len(steps)})"]
    )


def tokens_cte(name: str, texts_sql: str) -> str:
    """Build a CTE ``name`` that explodes the query's ``text`` column into ``pos`` and ``token``."""
    return rf"""{name} AS MATERIALIZED (
        SELECT * EXCLUDE (text, words), generate_subscripts(words, 1)::INT - 1 AS pos,
               lower(unnest(words)) AS token
        FROM (SELECT *, regexp_extract_all(
                  text, '[\p{{L}}\p{{N}}_]+(?:[''’.][\p{{L}}\p{{N}}_]+)*') AS words
              FROM ({texts_sql})))"""


def _not_stop_word_sql(column: str, lang: str) -> str:
    return f"{column} NOT IN (SELECT word FROM stop_words WHERE lang = '{lang}')"


def terms_cte(name: str, texts_sql: str) -> str:
    """Build a CTE like :func:`tokens_cte`, dropping stop words and adding the stemmed ``term``."""
    return f"""{tokens_cte(f"{name}_tokens", texts_sql)},
    {_stems_cte(f"{name}_en", f"SELECT token FROM {name}_tokens", _ENGLISH_STEPS)},
    {_stems_cte(f"{name}_ru", f"SELECT stem FROM {name}_en", _RUSSIAN_STEPS)},
    {name} AS MATERIALIZED (
        SELECT t.*, ru.stem AS term
        FROM {name}_tokens t JOIN {name}_en en ON en.word = token
        JOIN {name}_ru ru ON ru.word = en.stem
        WHERE {_not_stop_word_sql("token", "en")} AND {_not_stop_word_sql("en.stem", "ru")})"""


def film_texts_sql(film_table: str = "film_work") -> str:
    """Build a query that unpivots film titles and descriptions into ``(id, field, text)``."""
    return f"""SELECT id, 'title' AS field, title AS text FROM {film_table}
               UNION ALL SELECT id, 'description', description FROM {film_table}"""


FILM_TOKENS = tokens_cte("tokens", film_texts_sql())
FILM_TERMS = terms_cte("terms", film_texts_sql())

TOKENIZE_TEXT = f"""
WITH {FILM_TOKENS} SELECT *, token IN (SELECT word FROM stop_words) AS is_stop FROM tokens
"""

DROP_ENGLISH_STOPWORDS = (
    f"WITH {FILM_TOKENS} FROM tokens WHERE {_not_stop_word_sql('token', 'en')}"
)
DROP_RUSSIAN_STOPWORDS = (
    f"WITH {FILM_TOKENS} FROM tokens WHERE {_not_stop_word_sql('token', 'ru')}"
)

STRIP_POSSESSIVES = f"""
WITH {FILM_TOKENS}
SELECT *, left(token, -2) AS base FROM tokens WHERE right(token, 2) IN ('''s', '’s')
"""


def _stem_counts_sql(lang: str, letter_pattern: str, steps: list[str]) -> str:
    return f"""
    WITH {FILM_TOKENS}, {_stems_cte("stems", "SELECT token FROM tokens", steps)}
    SELECT token, stem, count(*) AS occurrences FROM tokens JOIN stems ON word = token
    WHERE regexp_matches(token, '{letter_pattern}') AND {_not_stop_word_sql("token", lang)} GROUP BY ALL"""


STEM_ENGLISH_TERMS = _stem_counts_sql("en", "[a-z]", _ENGLISH_STEPS)
STEM_RUSSIAN_TERMS = _stem_counts_sql("ru", "[а-яё]", _RUSSIAN_STEPS)

ANALYZE_RU_EN = f"WITH {FILM_TERMS} SELECT id, field, pos, term FROM terms"
POSITIONAL_TERM_TABLE = ANALYZE_RU_EN

TERM_STATISTICS = f"""
WITH {FILM_TERMS}, counted AS (SELECT *, count(*) OVER (PARTITION BY field, token) AS n FROM terms)
SELECT field, term, count(DISTINCT id) AS doc_freq, count(*) AS total_freq,
       count(DISTINCT token) AS n_forms, first(token ORDER BY n DESC, token) AS display_form
FROM counted GROUP BY ALL
"""

_DOCUMENT_TEXTS = """
SELECT 'movies' AS index_name, 'title' AS field, id AS doc_id, title AS text FROM movies
UNION ALL SELECT 'movies', 'description', id, description FROM movies
UNION ALL SELECT 'movies', 'director', id, unnest(director) FROM movies
UNION ALL SELECT 'movies', 'actors_names', id, unnest(actors_names) FROM movies
UNION ALL SELECT 'movies', 'actors.name', id, unnest(actors_names) FROM movies
UNION ALL SELECT 'movies', 'writers_names', id, unnest(writers_names) FROM movies
UNION ALL SELECT 'movies', 'writers.name', id, unnest(writers_names) FROM movies
UNION ALL SELECT 'genres', 'name', id, name FROM genre
UNION ALL SELECT 'genres', 'description', id, description FROM genre
UNION ALL SELECT 'persons', 'full_name', id, full_name FROM person"""

TEXT_TERM_TABLE = f"""
WITH movies AS ({FILM_DOCUMENTS}), {terms_cte("terms", _DOCUMENT_TEXTS)}
SELECT index_name, field, term, doc_id, count(*) AS tf FROM terms GROUP BY ALL
"""

KEYWORD_TERM_TABLE = f"""
WITH movies AS ({FILM_DOCUMENTS})
SELECT 'movies' AS index_name, 'id' AS field, id AS term, id AS doc_id FROM movies
UNION SELECT 'movies', 'title.raw', title, id FROM movies
UNION SELECT 'movies', 'genre', unnest(genre), id FROM movies
UNION SELECT 'movies', 'actors.id', unnest(actors).id, id FROM movies
UNION SELECT 'movies', 'writers.id', unnest(writers).id, id FROM movies
UNION SELECT 'genres', 'id', id, id FROM genre
UNION SELECT 'persons', 'id', id, id FROM person
"""

NESTED_PEOPLE = f"""
lists AS (
    SELECT id AS doc_id, 'actors' AS path, actors AS people FROM indexed_movies
    UNION ALL SELECT id, 'writers', writers FROM indexed_movies),
people AS (
    SELECT doc_id, path, generate_subscripts(people, 1)::INT - 1 AS element,
           unnest(people).id AS id, unnest(people).name AS text
    FROM lists),
{terms_cte("name_terms", "FROM people")}"""

NESTED_TERM_TABLE = f"""
WITH {NESTED_PEOPLE}
SELECT doc_id, path, element, 'name' AS field, term, count(*) AS tf FROM name_terms GROUP BY ALL
UNION ALL SELECT doc_id, path, element, 'id', id, 1 FROM people WHERE id IS NOT NULL
"""

REFRESH_TERM_TABLE = f"""
WITH {tables_after_changes_sql("true")}, {FILM_TERMS}, {terms_cte("new_terms", film_texts_sql("new_film_work"))}
SELECT id, field, term, count(*) FILTER (is_old) AS old_tf, count(*) FILTER (NOT is_old) AS new_tf
FROM (SELECT *, true AS is_old FROM terms UNION ALL SELECT *, false FROM new_terms)
GROUP BY ALL HAVING old_tf <> new_tf
"""

FREQUENT_TOKENS = f"""
WITH {FILM_TOKENS}
SELECT token, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total
FROM tokens WHERE token NOT IN (SELECT word FROM stop_words)
GROUP BY token QUALIFY occurrences >= 0.002 * total
"""
