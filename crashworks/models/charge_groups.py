"""Cluster free-text charges that describe the same offence.

1. Normalise each charge text to a set of terms, resolving typos, suffixes and abbreviations.
2. Find the minimal frequent itemsets (those with no frequent proper subset). Each is the "core" of an offence.
3. Assign each text to the most frequent core it contains, regardless of its other terms.
4. Merge offences strongly associated with the same extra term, such as speeding charges with "... in a 45 zone".

Texts are never compared pairwise, only against the cores, whose number is bounded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.conditions import CHARGE_KEYWORDS
from crashworks.functions.labels import is_true
from crashworks.functions.text import normalize_text
from crashworks.models.vocabulary import learn_terms, extract_distinct_words
from crashworks.operators.aggregates import count_by, sum_by
from crashworks.operators.ranking import top_per_group
from crashworks.operators.salted_joins import lookup
from crashworks.sources.tables import Source, read_table
from crashworks.storage.scratch import ScratchTable

# Thresholds for associating an extra term with an offence: the number of its charges that contain the term,
# their share of its charges, and the lift over the term's frequency among all charges.
_MIN_ASSOCIATION_ROWS = 20
_MIN_ASSOCIATION_SHARE = 0.1
_MIN_ASSOCIATION_LIFT = 3


def charge_wording_groups(
    spark: SparkSession, source: Source, *, min_share: float = 0.001
) -> DataFrame:
    """Return one row per charge text with its ``charge_rows`` and its ``offence``, named by a representative text.

    ``speeding`` flags every variant of that offence, and ``keyword_match`` flags those found by the keyword
    search used in the analyses. ``min_share`` is a core's minimum support as a fraction of all charges.
    A text that contains no core is grouped with the texts that have the same terms.
    """
    charges = read_table(spark, source, "charges").filter(F.col("charge").isNotNull())
    charge_counts = count_by(charges, "charge").withColumn(
        "phrase", F.array_join(extract_distinct_words("charge"), " ")
    )
    texts = ScratchTable(charge_counts, "wordings", charges=F.sum("n"))
    total_charges = texts.metrics["charges"] or 0

    phrases = _phrase_terms(texts.frame)
    cores = _minimal_frequent_itemsets(phrases, min_share * total_charges)
    best_matches = top_per_group(
        _join_contained_itemsets(phrases, cores), "phrase", "core_rows", "core_name"
    )
    members = ScratchTable(best_matches, "core-members").frame
    merged = members.join(
        F.broadcast(_find_merge_targets(members, total_charges)), "core_name", "left"
    ).select(
        "phrase",
        F.coalesce("leader.core_name", "core_name").alias("name"),
        F.col("leader.core").alias("leading_terms"),
    )

    keywords = F.lit(list(CHARGE_KEYWORDS["speeding"]))
    offences = phrases.join(merged, "phrase", "left").select(
        "phrase",
        F.coalesce("name", "typical.wording").alias("offence"),
        is_true(
            F.arrays_overlap("terms", keywords)
            | F.arrays_overlap("leading_terms", keywords)
        ).alias("speeding"),
    )
    return lookup(texts.frame, offences, ["phrase"]).select(
        "charge",
        F.col("n").alias("charge_rows"),
        "offence",
        "speeding",
        conditions.is_speeding_charge().alias("keyword_match"),
    )


def _phrase_terms(texts: DataFrame) -> DataFrame:
    """Return each distinct word set with its row count, ``terms`` and the most frequent (``typical``) text for those terms."""
    sort_key = F.struct(
        (-F.col("n")).alias("rarity"), normalize_text("charge").alias("wording")
    )
    phrase_counts = texts.groupBy("phrase").agg(
        F.sum("n").alias("n"), F.min(sort_key).alias("typical")
    )
    # Use a digest as the join key, so a long phrase is not duplicated for every exploded word.
    phrases = ScratchTable(
        phrase_counts.withColumn("digest", F.md5("phrase")), "phrases"
    ).frame
    tokens = phrases.select(
        "digest",
        F.explode(F.split("phrase", " ")).alias("word"),
        F.col("n").alias("weight"),
    )
    terms = learn_terms(
        sum_by(tokens.filter(F.col("word") != ""), "word", measures=["weight"])
    )
    token_terms = lookup(tokens.drop("weight"), terms, ["word"], "left")
    term_sets = token_terms.groupBy("digest").agg(
        F.sort_array(F.collect_set("term")).alias("terms")
    )
    with ScratchTable(
        phrases.join(term_sets, "digest").drop("digest"), "phrase-sets"
    ) as with_terms:
        representatives = with_terms.frame.groupBy("terms").agg(
            F.min("typical").alias("typical")
        )
        return ScratchTable(
            lookup(with_terms.frame.drop("typical"), representatives, ["terms"]),
            "phrase-terms",
        ).frame


def _minimal_frequent_itemsets(phrases: DataFrame, min_rows: float) -> DataFrame:
    """Return the frequent term sets with no frequent proper subset. The minimum support bounds their number."""
    itemsets = phrases.groupBy(F.col("terms").alias("core")).agg(
        F.sum("n").alias("core_rows"), F.min("typical.wording").alias("core_name")
    )
    frequent = itemsets.filter((F.col("core_rows") >= min_rows) & (F.size("core") > 0))
    subset_pairs = _join_contained_itemsets(
        frequent.select(F.col("core").alias("terms")), frequent
    )
    # Every set contains itself, so a minimal set has exactly one match.
    with_match_counts = subset_pairs.withColumn(
        "matches", F.count("*").over(Window.partitionBy("terms"))
    )
    return with_match_counts.filter(F.col("matches") == 1).select(*frequent.columns)


def _join_contained_itemsets(df: DataFrame, cores: DataFrame) -> DataFrame:
    """Join each row to every core that is a subset of its ``terms``."""
    cores_by_first_term = F.broadcast(cores.withColumn("term", F.get("core", 0)))
    candidates = (
        df.withColumn("term", F.explode("terms"))
        .join(cores_by_first_term, "term")
        .drop("term")
    )
    return candidates.filter(F.size(F.array_except("core", "terms")) == 0)


def _find_merge_targets(members: DataFrame, total_charges: int) -> DataFrame:
    """Map each core with an associated extra term to its ``leader``, the largest offence also associated with that term."""
    extra_terms = members.select(
        "core_name",
        "core",
        "n",
        F.explode(F.array_except("terms", "core")).alias("term"),
    )
    core_sizes = members.groupBy("core_name").agg(F.sum("n").alias("size"))
    by_term = Window.partitionBy("term")
    term_counts = (
        sum_by(extra_terms, "core_name", "core", "term")
        .join(F.broadcast(core_sizes), "core_name")
        .withColumn("everywhere", F.sum("n").over(by_term))
    )
    share = F.col("n") / F.col("size")
    lift = share * total_charges / F.col("everywhere")
    associations = term_counts.filter(
        (F.col("n") >= _MIN_ASSOCIATION_ROWS)
        & (share >= _MIN_ASSOCIATION_SHARE)
        & (lift >= _MIN_ASSOCIATION_LIFT)
    )
    merge_candidates = associations.withColumn(
        "leader", F.max(F.struct("size", "core_name", "core")).over(by_term)
    )
    return merge_candidates.groupBy("core_name").agg(F.max("leader").alias("leader"))
