"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"


def random_text(seed, num_words, alphabet="abcdefghilmnoprstué"):
    """Generate a sequence of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_documents():
    """Return records with null and duplicate ids, duplicate rows, blank text, unusual characters and very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "nul\x00byte, non\xa0breaking, İstanbul, 数据 and 🙂 " * 3),
        (6, random_text("twice", 40)),
        (6, random_text("twice", 40)),
        (7, random_text("one id", 40)),
        (7, random_text("two texts", 40)),
        (None, random_text("twice", 40)),
        (None, random_text("no id", 40)),
        (None, None),
        (-(2**63), random_text("least", 30)),
        (2**62, random_text("long", 60_000) + " " + random_text("least", 30)),
    ]


def documents(spark, records):
    """Create a DataFrame from ``(doc_id, text)`` records."""
    return frame(spark, DOCS_SCHEMA, records)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal names, plus a map column whose name needs escaping."""
    return df.withColumns(
        {
            **{name: F.lit("clash") for name in names},
            "a.b`c": F.create_map(F.lit(1), F.lit(2)),
        }
    )


def to_multiset(result):
    """Return the rows of a DataFrame or list as a multiset, with nested values converted to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, result if isinstance(result, list) else result.collect())
    )
