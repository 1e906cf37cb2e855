"""Analyse English and Russian text, and build term tables from it."""

from reelsync.plans.text.term_tables import (
    keyword_term_table,
    nested_term_table,
    positional_term_table,
    refresh_term_table,
    text_term_table,
)
from reelsync.plans.text.tokens import (
    analyze_ru_en,
    drop_english_stopwords,
    drop_russian_stopwords,
    strip_possessives,
    tokenize_text,
    tokenize_word_boundaries,
)
from reelsync.plans.text.vocabulary import (
    approx_field_cardinality,
    frequent_tokens,
    stem_english_terms,
    stem_russian_terms,
    term_statistics,
)

__all__ = [
    "analyze_ru_en",
    "approx_field_cardinality",
    "drop_english_stopwords",
    "drop_russian_stopwords",
    "frequent_tokens",
    "keyword_term_table",
    "nested_term_table",
    "positional_term_table",
    "refresh_term_table",
    "stem_english_terms",
    "stem_russian_terms",
    "strip_possessives",
    "term_statistics",
    "text_term_table",
    "tokenize_text",
    "tokenize_word_boundaries",
]
