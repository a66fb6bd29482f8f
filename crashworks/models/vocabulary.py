"""Map word variants in charge descriptions to canonical terms using word frequencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashworks.operators.aggregates import union_by_name, sum_by
from crashworks.operators.ranking import top_per_group
from crashworks.operators.spelling import build_spelling_corrections
from crashworks.storage.scratch import ScratchTable

# Words that do not help identify the offence.
STOP_WORDS = [
    "A",
    "AN",
    "AND",
    "AT",
    "BY",
    "DID",
    "FOR",
    "IN",
    "NO",
    "NOT",
    "OF",
    "ON",
    "OR",
    "THE",
    "TO",
    "WITH",
]

# Shorter words that differ by one letter are usually distinct words, not typos.
_TYPO_MIN_LETTERS = 5
_TYPO_RATIO = 5
_ABBREVIATION_LETTERS = range(3, 7)


def extract_distinct_words(text: Column | str) -> Column:
    """Tokenize text into sorted, distinct uppercase words. ``D.W.I.`` becomes ``DWI``; ``INS.`` keeps its period."""
    normalized = F.regexp_replace(F.upper(text), r"(?<=(?<!\p{L})\p{L})\.", "")
    return F.sort_array(
        F.array_except(
            F.regexp_extract_all(normalized, F.lit(r"\p{L}+\.?"), 0), F.lit(STOP_WORDS)
        )
    )


def learn_terms(words: DataFrame) -> DataFrame:
    """Map each distinct ``word`` to its canonical ``term``, using ``weight`` as its frequency.

    A rare word one letter away from a common one is corrected as a typo. Words are then stemmed, and an
    abbreviation is replaced by its most frequent expansion if that is more frequent than the abbreviation.
    """
    stripped = words.withColumn("form", F.rtrim("word", F.lit(".")))
    long_forms = sum_by(
        stripped.filter(F.length("form") >= _TYPO_MIN_LETTERS),
        "form",
        measures=["weight"],
    )
    corrected = stripped.join(
        build_spelling_corrections(long_forms, _TYPO_RATIO), "form", "left"
    )
    stem = F.regexp_replace(
        F.coalesce("usual", "form"), r"(?<=\p{L}{4})(ING|ED|ES|E|(?<!S)S)\z", ""
    )
    stems = ScratchTable(
        corrected.select("word", "weight", stem.alias("stem")), "stems"
    ).frame

    expansions = top_per_group(
        _abbreviations(sum_by(stems, "stem", measures=["weight"])),
        "word",
        "uses",
        "meaning",
    )
    term = F.when(F.col("uses") > F.col("weight"), F.col("meaning")).otherwise(
        F.col("stem")
    )
    return stems.join(expansions, "word", "left").select("word", term.alias("term"))


def _abbreviations(stems: DataFrame) -> DataFrame:
    """Generate candidate abbreviations for each stem by removing its vowels or truncating it with a period."""
    expansions = stems.select(
        F.col("stem").alias("meaning"), F.col("weight").alias("uses")
    )
    consonants = F.translate("meaning", "AEIOU", "")
    with_enough_consonants = expansions.filter(
        F.length(consonants) >= _ABBREVIATION_LETTERS[0]
    )
    prefixes = [
        F.when(
            F.length("meaning") > length + 1,
            F.concat(F.substring("meaning", 1, length), F.lit(".")),
        )
        for length in _ABBREVIATION_LETTERS
    ]
    return union_by_name(
        with_enough_consonants.withColumn(
            "word", F.explode(F.array(consonants, F.concat(consonants, F.lit("."))))
        ),
        expansions.withColumn("word", F.explode(F.array_compact(F.array(*prefixes)))),
    )
