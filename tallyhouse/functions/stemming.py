"""Martin Porter's Porter2 English stemming algorithm, implemented as Spark expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

# Porter2 character classes. A y that acts as a consonant is marked as Y during stemming.
_VOWEL, _CONSONANT = "[aeiouy]", "[^aeiouy]"
_SHORT_SYLLABLE = f"(?:{_CONSONANT}{_VOWEL}[^aeiouywxY]|^{_VOWEL}{_CONSONANT})"
_UP_TO_REGION = f".*?(?:{_VOWEL}{_CONSONANT}|$)"
_UP_TO_R1 = f"^(?>gener|commun|arsen|{_UP_TO_REGION})"

# Porter2 exceptions: irregular forms, invariant words and words that only lose a plural suffix.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
_INVARIANT_AFTER_PLURAL = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)

# Suffix replacements for Porter2 steps 2, 3 and 4.
_STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)

# Suffixes that match only when preceded by one of the given letters.
_REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}


def with_stems(vocabulary: DataFrame, word_col: str) -> DataFrame:
    """Add a `stem` column for lowercase words. Each word takes about 20 regex matches, so deduplicate first."""
    original = col(word_col)
    stem = col("stem")
    r1 = col("_r1")
    r2 = col("_r2")
    stemmed = (
        vocabulary.withColumn("stem", regexp_replace(original, f"(^|{_VOWEL})y", "$1Y"))
        .withColumns(
            {
                "_r1": F.length(regexp_extract(stem, _UP_TO_R1, 0)),
                "_r2": F.length(regexp_extract(stem, _UP_TO_R1 + _UP_TO_REGION, 0)),
                "_singular": _strip_plural(stem),
            }
        )
        .withColumn("stem", _strip_participle(col("_singular"), r1))
        .withColumn("stem", regexp_replace(stem, f"(?<=.{_CONSONANT})[yY]$", "i"))
        .withColumn("stem", _replace_suffix(stem, _STEP_2_SUFFIXES, r1))
        .withColumn(
            "stem",
            _replace_suffix(
                stem, _STEP_3_SUFFIXES, when(stem.endswith("ative"), r2).otherwise(r1)
            ),
        )
        .withColumn("stem", _replace_suffix(stem, _STEP_4_SUFFIXES, r2))
        .withColumn("stem", translate(_strip_final_e_or_l(stem, r1, r2), "Y", "y"))
    )
    final_stem = coalesce(
        _look_up(_IRREGULAR, original),
        when((F.length(original) <= 2) | original.isin(*_INVARIANT), original),
        when(col("_singular").isin(*_INVARIANT_AFTER_PLURAL), col("_singular")),
        stem,
    )
    return stemmed.select(*vocabulary.columns, final_stem.alias("stem"))


def _strip_plural(word: Column) -> Column:
    return (
        when(word.rlike("(?:sses|..ie[ds])$"), _drop_last_chars(word, 2))
        .when(word.rlike(f"(?:ie[ds]|{_VOWEL}.*[^us]s)$"), _drop_last_chars(word, 1))
        .otherwise(word)
    )


def _strip_participle(word: Column, r1: Column) -> Column:
    suffix = _longest_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    stem = _drop_last_chars(word, F.length(suffix))
    is_short = (F.length(stem) <= r1) & stem.rlike(f"{_SHORT_SYLLABLE}$")
    return (
        when(
            suffix.startswith("eed"),
            when(F.length(stem) >= r1, concat(stem, lit("ee"))).otherwise(word),
        )
        .when((suffix == "") | ~stem.rlike(_VOWEL), word)
        .when(stem.rlike(r"([bdfgmnprt])\1$"), _drop_last_chars(stem, 1))
        .when(stem.rlike("(?:at|bl|iz)$") | is_short, concat(stem, lit("e")))
        .otherwise(stem)
    )


def _replace_suffix(
    word: Column, replacements: Mapping[str, str], region_start: Column
) -> Column:
    """Replace the longest matching suffix if it starts at or after `region_start`."""
    suffix = _longest_suffix(word, replacements)
    stem = _drop_last_chars(word, F.length(suffix))
    return coalesce(
        when(
            F.length(stem) >= region_start, concat(stem, _look_up(replacements, suffix))
        ),
        word,
    )


def _strip_final_e_or_l(word: Column, r1: Column, r2: Column) -> Column:
    length = F.length(word)
    silent_e = word.endswith("e") & (
        (length > r2) | ((length > r1) & ~word.rlike(f"{_SHORT_SYLLABLE}e$"))
    )
    double_l = word.endswith("ll") & (length > r2)
    return when(silent_e | double_l, _drop_last_chars(word, 1)).otherwise(word)


def _longest_suffix(word: Column, suffixes: Iterable[str]) -> Column:
    patterns = [
        (
            f"(?<=[{_REQUIRED_PRECEDING_LETTERS[suffix]}]){suffix}"
            if suffix in _REQUIRED_PRECEDING_LETTERS
            else suffix
        )
        for suffix in suffixes
    ]
    return regexp_extract(word, f"(?:{'|'.join(patterns)})$", 0)


def _drop_last_chars(word: Column, num_chars: Column | int) -> Column:
    return left(word, F.length(word) - num_chars)


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    entries = ", ".join(f"'{name}', '{value}'" for name, value in mapping.items())
    return try_element_at(expr(f"map({entries})"), key)
