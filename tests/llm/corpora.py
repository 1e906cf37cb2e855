"""Synthetic documents for the corpus tests."""

import random

from reelsync.session import create_literal_df

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouäé"
]

# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score Fingerprint ids decoded matches spans kept bundle row doc pos line key rank host"
    " pattern blocked digest size first component_id _hash _0 cell block dotted.name"
).split()


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, n_words):
    return " ".join(words(seed, n_words))


def with_conflicting_columns(df):
    existing = {name.lower() for name in df.columns}
    extras = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in existing
    ]
    return df.selectExpr("*", *extras)


def documents(spark, rows):
    """Create a multi-partition ``(doc_id, text)`` DataFrame with extra conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )
