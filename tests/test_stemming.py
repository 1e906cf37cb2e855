"""Tests comparing the stemmers with published examples and the step-by-step reference SQL."""

from random import Random

import pytest
from pyspark.sql import functions as F

from reelsync.functions import stemming
from reelsync.plans import text
from reelsync.plans.text import expected_sql
from reelsync.session import create_literal_df
from tests.support import assert_same_rows, run_sql, write_dataset

# Example words from Porter's paper, each paired with its stem after all five steps.
ENGLISH_STEM_CASES = """
caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre
plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl sized:size
hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail filing:file happy:happi
sky:sky relational:relat conditional:condit rational:ration valenci:valenc hesitanci:hesit
digitizer:digit conformabli:conform radicalli:radic differentli:differ vileli:vile
analogousli:analog vietnamization:vietnam predication:predic operator:oper feudalism:feudal
decisiveness:decis hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit
sensibiliti:sensibl triplicate:triplic formative:form formalize:formal electriciti:electr
electrical:electr hopeful:hope goodness:good revival:reviv allowance:allow inference:infer
airliner:airlin gyroscopic:gyroscop adjustable:adjust defensible:defens irritant:irrit
replacement:replac adjustment:adjust dependent:depend adoption:adopt homologou:homolog
communism:commun activate:activ angulariti:angular homologous:homolog effective:effect
bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control roll:roll
generalizations:gener oscillators:oscil
"""
ENGLISH_EDGE_CASES = (
    "is:is as:as illusion:illus opinion:opinion agreement:agreement yes:ye saying:sai"
)
RUSSIAN_STEM_CASES = """
книги:книг фильмы:фильм тёмный:темн вагоне:вагон вагонов:вагон важная:важн важнейшие:важн
важнейшими:важн важничал:важнича важности:важност важностью:важност валялась:валя валяются:валя
павшего:павш падают:пада падающего:пада падение:паден пакостей:пакост пальцами:пальц
прочитавшись:прочита длинный:длин возможность:возможн в:в я:я вась:ва plain:plain
"""


@pytest.mark.parametrize(
    ("stemmer", "examples"),
    [
        (stemming.porter_stem, ENGLISH_STEM_CASES + ENGLISH_EDGE_CASES),
        (stemming.russian_stem, RUSSIAN_STEM_CASES),
    ],
    ids=["english", "russian"],
)
def test_stems_known_words(spark, stemmer, examples):
    expected = dict(pair.split(":") for pair in examples.split())
    words = create_literal_df(spark, [(word,) for word in expected], "word string")
    assert dict(words.select("word", stemmer(F.col("word"))).collect()) == expected


def _generate_suffixed_words(letters, suffixes, count):
    """Generate synthetic words from a random prefix followed by one to three suffixes."""
    rng = Random(5)
    return [
        "".join(rng.choices(letters, k=rng.randrange(7)))
        + "".join(rng.choices(suffixes, k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def test_synthetic_word_stems_match_reference_sql(spark, tmp_path):
    english_suffixes = [
        *stemming.PLURALS,
        *stemming.DOUBLE_SUFFIXES,
        *stemming.DERIVING_SUFFIXES,
        *stemming.FINAL_SUFFIXES,
        *"ed ed ing ing eed y y e e ll ion sion tion at bl iz 's ’s".split(),
    ]
    russian_suffixes = [
        suffix
        for name in "GERUND GERUND_AFTER_A REFLEXIVE ADJECTIVE PARTICIPLE PARTICIPLE_AFTER_A "
        "VERB VERB_AFTER_A NOUN".split()
        for suffix in getattr(stemming, name).split()
    ] + "ост ость ейш ейше нн ь ся сь а я".split() * 5
    words = _generate_suffixed_words("aeiouyyybllstwxzé1", english_suffixes, 30_000)
    words += _generate_suffixed_words("аеёиоуыянвлстшz", russian_suffixes, 30_000)
    film = {"id": "f", "title": "", "description": " ".join(words)}
    data_dir = write_dataset(tmp_path, film_work=[film])
    expected = run_sql(expected_sql.ANALYZE_RU_EN, data_dir)
    assert_same_rows(text.analyze_ru_en(spark, data_dir), expected)
