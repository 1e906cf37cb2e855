"""Unicode word segmentation (UAX #29), implemented as a single regular expression.

As in search engines, only segments containing a letter, a digit or an emoji are words. Ideographs
and hiragana produce one word per character, while runs of katakana, hangul and scripts written
without spaces (Thai, Lao, Myanmar, Khmer) are not split. There is no maximum word length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# UAX #29 word-break classes, written as the bodies of Java regex character classes.
_EXTEND = r"\p{M}\x{1F3FB}-\x{1F3FF}\x{FF9E}\x{FF9F}[\p{Cf}&&[^\x{200B}]]"
_IDEOGRAPH = r"\p{IsHan}\p{IsIdeographic}"
_HIRAGANA = r"\p{IsHiragana}"
_KATAKANA = r"\p{IsKatakana}\x{3031}-\x{3035}\x{309B}\x{309C}\x{30A0}\x{30FC}\x{FF70}"
_UNSPACED = r"[\p{L}&&[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}]]"
_HEBREW = r"[\p{L}&&\p{IsHebrew}]"
_LETTER = rf"a-zA-Zа-яА-Я[\p{{IsAlphabetic}}&&[^{_EXTEND}{_IDEOGRAPH}{_HIRAGANA}{_KATAKANA}{_UNSPACED}]]"
_DIGIT = r"\p{Nd}\x{66B}"
_CONNECTOR = r"\p{Pc}\x{202F}"
_MID_BOTH = r".'\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}"
_MID_LETTER = r":\x{B7}\x{387}\x{55F}\x{5F4}\x{2027}\x{FE13}\x{FE55}\x{FF1A}"
_MID_NUMBER = r",;\x{37E}\x{589}\x{60C}\x{60D}\x{66C}\x{7F8}\x{2044}\x{FE50}\x{FE54}\x{FF0C}\x{FF1B}"
_PICTOGRAPH = (
    r"\x{A9}\x{AE}\x{203C}\x{2049}\x{2122}\x{2194}-\x{2199}\x{21A9}\x{21AA}\x{231A}\x{231B}"
    r"\x{2328}\x{23CF}\x{23E9}-\x{23F3}\x{23F8}-\x{23FA}\x{25AA}\x{25AB}\x{25B6}\x{25C0}"
    r"\x{25FB}-\x{25FE}\x{2600}-\x{2767}\x{2795}-\x{2797}\x{27A1}\x{27B0}\x{27BF}\x{2934}\x{2935}"
    r"\x{2B05}-\x{2B07}\x{2B1B}\x{2B1C}\x{2B50}\x{2B55}\x{3030}\x{303D}\x{3297}\x{3299}"
    r"\x{1F000}-\x{1F1E5}\x{1F201}-\x{1F3FA}\x{1F400}-\x{1FAFF}"
)
_REGIONAL_INDICATOR = r"\x{1F1E6}-\x{1F1FF}"


def _char_pattern(char_class: str) -> str:
    """Build a regex for one character plus any trailing combining marks and joiners."""
    return f"[{char_class}][{_EXTEND}]*+"


def _run_pattern(char_class: str) -> str:
    return f"[{char_class}][{char_class}{_EXTEND}]*+"


_HEBREW_QUOTE = f'(?<={_HEBREW})"(?={_HEBREW})'
_LETTERS = f"{_run_pattern(_LETTER)}(?:(?:{_char_pattern(_MID_LETTER + _MID_BOTH)}|{_HEBREW_QUOTE}){_run_pattern(_LETTER)})*+"
_NUMBER = f"{_run_pattern(_DIGIT)}(?:{_char_pattern(_MID_NUMBER + _MID_BOTH)}{_run_pattern(_DIGIT)})*+"
_WORD_PART = f"(?:(?:{_LETTERS}|{_NUMBER})++|{_run_pattern(_KATAKANA)})"
_CONNECTOR_RUN = f"(?<![{_CONNECTOR}]){_run_pattern(_CONNECTOR)}"
_WORD = f"(?:{_CONNECTOR_RUN})?{_WORD_PART}(?:{_CONNECTOR_RUN}{_WORD_PART}?)*+(?:(?<={_HEBREW})')?"
_EMOJI = (
    rf"{_char_pattern(_PICTOGRAPH)}(?:(?<=\x{{200D}}){_char_pattern(_PICTOGRAPH)})*+"
    rf"|[{_REGIONAL_INDICATOR}]{_char_pattern(_REGIONAL_INDICATOR)}|[0-9#*]\x{{FE0F}}?\x{{20E3}}"
)
# Fast path for the common case of plain letters followed by a space. Does not affect results.
_PLAIN_WORD = "[a-zA-Zа-яА-Я]++(?= )"
_SEGMENT = f"{_EMOJI}|{_WORD}|{_char_pattern(_IDEOGRAPH + _HIRAGANA)}|{_run_pattern(_UNSPACED)}"

_WORD_TYPE_PATTERNS = {
    "alphanumeric": "[a-zа-я]++",
    "emoji": _EMOJI,
    "number": f"[{_DIGIT}{_MID_NUMBER}{_MID_BOTH}{_CONNECTOR}{_EXTEND}]++",
    "ideograph": _char_pattern(_IDEOGRAPH),
    "hiragana": _char_pattern(_HIRAGANA),
    "katakana": _run_pattern(_KATAKANA),
    "hangul": _run_pattern(r"\p{IsHangul}"),
    "southeast_asian": _run_pattern(_UNSPACED),
}


def unicode_words(text: Column | str) -> Column:
    """Extract words, numbers and emoji from ``text``, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(f"{_PLAIN_WORD}|(?! )(?:{_SEGMENT})"), 0)


def classify_word(word: Column) -> Column:
    """Classify a token from :func:`unicode_words`; ordinary words are ``alphanumeric``."""
    cases = [
        F.when(word.rlike(rf"^(?:{pattern})\z"), word_type)
        for word_type, pattern in _WORD_TYPE_PATTERNS.items()
    ]
    return F.coalesce(*cases, F.lit("alphanumeric"))
