"""English and Russian stemmers implemented as chains of ``regexp_replace``.

Both work on the reversed token. A suffix then becomes a prefix, so every pattern is anchored and
tried at one position only, and a condition on the stem becomes a plain lookahead. The suffix
tables are written in reading order; only the conditions are reversed.

The rules follow M. F. Porter, "An algorithm for suffix stripping" (1980), and the published
Snowball algorithm for Russian. Tokens must be lower case.
"""

from collections import defaultdict
from collections.abc import Mapping
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix-to-replacement mappings for Porter steps 1a, 2, 3 and 4.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVING_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split(),
    "",
)

# Russian Snowball suffixes. The *_AFTER_A groups match only after а or я.
GERUND_AFTER_A = "в вши вшись"
GERUND = "ив ивши ившись ыв ывши ывшись"
REFLEXIVE = "ся сь"
ADJECTIVE = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
PARTICIPLE_AFTER_A = "ем нн вш ющ щ"
PARTICIPLE = "ивш ывш ующ"
VERB_AFTER_A = "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно"
VERB = (
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены "
    "ить ыть ишь ую ю"
)
NOUN = (
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь "
    "ию ью ю ия ья я"
)
DERIVATIONAL = "ост ость"
SUPERLATIVE = "ейш ейше"

# A y that acts as a consonant is marked as Y during stemming.
_ENGLISH_VOWELS = "aeiouy"
_RUSSIAN_VOWELS = "аеиоуыэюя"


def _has_vowel_pattern(vowels: str) -> str:
    return f"[^{vowels}]*+[{vowels}]"


def _min_measure_pattern(min_measure: int, vowels: str) -> str:
    """Build a regex for a reversed stem with at least ``min_measure`` vowel-consonant sequences."""
    return f"[{vowels}]*+" + f"[^{vowels}]++[{vowels}]++" * min_measure


def _build_rule_patterns(
    rules: Mapping[str, str], condition: str = ""
) -> dict[str, str]:
    """Build the suffix-stripping patterns for one step, keyed by replacement text.

    Only the rule with the longest matching suffix applies, if its stem meets ``condition``.
    """
    patterns = defaultdict(list)
    for suffix, replacement in rules.items():
        common_prefix = commonprefix([suffix, replacement])
        longer_suffixes = [
            other for other in rules if other != suffix and other.endswith(suffix)
        ]
        negative_lookaheads = "".join(f"(?!{other[::-1]})" for other in longer_suffixes)
        to_strip = suffix.removeprefix(common_prefix)
        patterns[replacement.removeprefix(common_prefix)].append(
            f"{negative_lookaheads}{to_strip[::-1]}(?={common_prefix[::-1]}{condition})"
        )
    return {ending: f"(?:{'|'.join(options)})" for ending, options in patterns.items()}


def _build_porter_rewrites() -> list[tuple[str, str]]:
    """Build the full Porter algorithm as ordered (pattern, replacement) pairs."""
    vowel = f"[{_ENGLISH_VOWELS}]"
    consonant = f"[^{_ENGLISH_VOWELS}]"
    has_vowel = _has_vowel_pattern(_ENGLISH_VOWELS)
    measure_1, measure_2 = (
        _min_measure_pattern(count, _ENGLISH_VOWELS) for count in (1, 2)
    )
    short_word = rf"[^{_ENGLISH_VOWELS}wxY]{vowel}{consonant}++\z"
    step_2 = _build_rule_patterns(DOUBLE_SUFFIXES, measure_1)
    deletion_patterns = [
        step_2[""],
        _build_rule_patterns(DERIVING_SUFFIXES, measure_1)[""],
        # Step 4 also strips -ion after s or t.
        f"{_build_rule_patterns(FINAL_SUFFIXES, measure_2)['']}|noi(?=[st])(?={measure_2})",
        # Step 5: strip a final e unless the stem is short, then reduce a final ll to l.
        f"e(?={measure_1})(?!{short_word})",
        f"l(?=l)(?={measure_2})",
    ]
    # Within a step, replacements run before deletions: they leave a final e, which no later
    # pattern in that step matches.
    return [
        (_build_rule_patterns(PLURALS)[""], ""),
        # Step 1b: -eed becomes -ee; -ed and -ing become e after at, iz, bl and short words.
        (f"(?:de(?=e{measure_1})|(?:de|gni)(?=ta|zi|lb{has_vowel}|{short_word}))", "e"),
        # Otherwise strip them and undouble any final consonant other than l, s and z.
        (rf"(?:de(?!e)|gni)(?={has_vowel})(?:([^{_ENGLISH_VOWELS}lsz])(?=\1))?", ""),
        (f"[yY](?={has_vowel})", "i"),
        (step_2["le"], "le"),
        (step_2["e"], "e"),
        ("".join(f"(?:{pattern})?+" for pattern in deletion_patterns), ""),
    ]


def porter_stem(token: Column) -> Column:
    """Return the Porter stem of ``token``. Tokens of one or two characters are unchanged.

    Characters outside a to z count as consonants.
    """
    reversed_token = F.reverse(
        F.regexp_replace(token, f"(^|[{_ENGLISH_VOWELS}])y", "$1Y")
    )
    for pattern, replacement in _build_porter_rewrites():
        reversed_token = F.regexp_replace(
            reversed_token, f"^{pattern}", replacement[::-1]
        )
    stem = F.replace(F.reverse(reversed_token), F.lit("Y"), F.lit("y"))
    may_have_suffix = (F.length(token) > 2) & F.substring(token, -1, 1).between(
        "a", "z"
    )
    return F.when(may_have_suffix, stem).otherwise(token)


def russian_stem(token: Column) -> Column:
    """Return the Snowball stem of ``token``, normalising ё to е.

    Characters outside the Russian alphabet count as non-vowels.
    """
    has_vowel = _has_vowel_pattern(_RUSSIAN_VOWELS)

    def suffix_pattern(suffixes: str, after_a: str = "", stem: str = has_vowel) -> str:
        """Build a regex for the longest suffix whose remaining stem matches ``stem``."""
        options = [(suffix, "") for suffix in suffixes.split()]
        options += [(suffix, "[ая]") for suffix in after_a.split()]
        options.sort(key=lambda option: -len(option[0]))
        return (
            "(?:"
            + "|".join(
                f"{suffix[::-1]}(?={preceding}{stem})" for suffix, preceding in options
            )
            + ")"
        )

    adjectival = (
        f"{suffix_pattern(ADJECTIVE)}{suffix_pattern(PARTICIPLE, PARTICIPLE_AFTER_A)}?"
    )
    inflection = (
        f"(?:{suffix_pattern(GERUND, GERUND_AFTER_A)}"
        f"|{suffix_pattern(REFLEXIVE)}?(?:{adjectival}|{suffix_pattern(VERB, VERB_AFTER_A)}|{suffix_pattern(NOUN)})?)"
    )
    derivational = suffix_pattern(
        DERIVATIONAL, stem=_min_measure_pattern(2, _RUSSIAN_VOWELS)
    )
    doubled_n = suffix_pattern("н", stem=f"н{has_vowel}")
    cleanup = f"(?:{suffix_pattern(SUPERLATIVE)}{doubled_n}?|{doubled_n}|{suffix_pattern('ь')})"
    pattern = f"^{inflection}{suffix_pattern('и')}?{derivational}?{cleanup}?"

    reversed_token = F.reverse(F.replace(token, F.lit("ё"), F.lit("е")))
    stem = F.reverse(F.regexp_replace(reversed_token, pattern, ""))
    return F.when(F.octet_length(token) == F.length(token), token).otherwise(stem)
