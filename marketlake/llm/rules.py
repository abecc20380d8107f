"""Rule-based quality filters with cutoffs calibrated to bound the false rejection rate.

Based on Angelopoulos et al., "Learn then Test" (2021). A training split of the labelled documents
is used to propose a few candidate sets of cutoffs, from lenient to strict. Each candidate is then
evaluated per stratum on the holdout split with an exact binomial test. The guarantee holds for any
candidate that passes. Everything runs in Spark SQL, and the texts are scanned once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    length,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from marketlake.functions.literals import ColumnOrName, as_column, literal_table
from marketlake.llm.tables import write_staging_table
from marketlake.operators.groups import join_aggregate, with_group_aggregates
from marketlake.parameters import require_between

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each rule is a ratio from 0 to 1, where higher is worse.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "short_words": "n_words / word_chars",
    "long_words": "1 - n_words / word_chars",
}

# Ratios are quantized to thousandths, which bounds histogram size regardless of the label count.
_CUTOFF_STEPS = 1000
# Each cost yields one candidate. It is the number of bad documents a rule must reject to offset
# one rejected good document, and also the fixed penalty for enabling the rule.
_FALSE_REJECTION_COSTS = (1, 3, 20)
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class RiskBound:
    """Bound on the false rejection rate. With probability ``confidence`` over the labelled sample,
    the rules reject at most a ``false_rejection`` fraction of the good documents that pass the base
    filter, in all strata simultaneously."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        require_between("false_rejection", self.false_rejection, 1e-6, 0.5)
        require_between("confidence", self.confidence, 0.5, 1 - 1e-9)


def apply_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: ColumnOrName = "lang",
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns plus ``kept``, ``failed_rules``, ``certified``.

    ``labels`` must have ``doc_id`` and a boolean ``good``. A row is kept if it passes the base
    filter and its stratum's cutoffs; a ratio equal to its cutoff passes. If a stratum has no
    certified cutoffs, for example because it has few or no labels, only the base filter applies.
    Null is treated as a separate stratum. Every row is evaluated, including duplicates and null
    ids. Empty input returns an empty DataFrame.
    """
    metrics = write_staging_table(
        compute_text_metrics(documents, stratum), "measures"
    ).rows
    cutoffs = write_staging_table(
        calibrate_cutoffs(metrics, labels, risk), "cutoffs"
    ).rows
    failed = when(
        isnotnull("cutoffs") & ~col("base_failed"), _failed_rules(col("cutoffs"))
    )
    failed = coalesce(failed, array())
    return join_aggregate(
        metrics, cutoffs.select("stratum", "cutoffs"), ["stratum"]
    ).select(
        *metrics.columns,
        (~col("base_failed") & (size(failed) == 0)).alias("kept"),
        failed.alias("failed_rules"),
        isnotnull("cutoffs").alias("certified"),
    )


def compute_text_metrics(
    documents: DataFrame, stratum: ColumnOrName = "lang"
) -> DataFrame:
    """Compute word, line and character counts per text, and flag those that fail the base filter.

    All counts are 0 for a null text. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by trigrams that occur more than once.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    nested = documents.select(
        "doc_id",
        as_column(stratum).alias("stratum"),
        _let(regexp_extract_all(text, lit(_WORD), 0), _word_counts).alias("words"),
        _let(lines, _line_counts).alias("lines"),
        regexp_count(text, lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
    )
    counts = nested.select(
        "doc_id", "stratum", "words.*", "lines.*", "n_symbols", "n_capitals"
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return counts.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: RiskBound = RiskBound()
) -> DataFrame:
    """Select the certified ``cutoffs`` with the fewest holdout errors for each stratum, if any.

    ``cutoffs`` maps each rule to a limit in thousandths, and is returned with the holdout's
    ``n_good``, ``good_rejected``, ``bad_kept`` and ``p_value``. A Bonferroni correction is applied
    across all strata and candidates. Null labels are ignored, and an id with conflicting labels is
    conservatively treated as good.
    """
    deduped_labels = labels.groupBy("doc_id").agg(F.max("good").alias("good")).dropna()
    passing = metrics.filter(~col("base_failed")).distinct()
    labelled = write_staging_table(
        passing.join(deduped_labels, "doc_id"), "labelled"
    ).rows
    is_train = pmod(xxhash64("doc_id"), lit(4)) == 0
    candidate = inline(_propose_cutoffs(labelled.filter(is_train))).alias(
        "caution", "cutoffs"
    )
    holdout_stats = (
        labelled.filter(~is_train)
        .select("*", candidate)
        .withColumn("rejected", size(_failed_rules(col("cutoffs"))) > 0)
        .groupBy("stratum", "caution")
        .agg(
            first("cutoffs").alias("cutoffs"),
            count_if("good").alias("n_good"),
            expr("count_if(good AND rejected) AS good_rejected"),
            expr("count_if(NOT good AND NOT rejected) AS bad_kept"),
        )
    )
    p_value = binomial_cdf(col("good_rejected"), col("n_good"), risk.false_rejection)
    tested = with_group_aggregates(holdout_stats, [], n_tests=count("*")).withColumn(
        "p_value", p_value
    )
    certified = tested.filter(col("p_value") <= (1 - risk.confidence) / col("n_tests"))
    n_errors = col("good_rejected") + col("bad_kept")
    window = Window.partitionBy("stratum").orderBy(n_errors, desc("caution"))
    selected = certified.withColumn("place", row_number().over(window)).filter(
        "place = 1"
    )
    return selected.drop("place", "caution")


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return the probability of at most ``successes`` in ``trials`` by summing the binomial terms.

    Terms more than 12 standard deviations from the mean sum to less than 1e-20 and are skipped.
    """
    mean = trials * p
    half_width = 12 * sqrt(mean * (1 - p)) + 40
    outcomes = sequence(
        greatest(floor(mean - half_width), lit(0)),
        least(ceil(mean + half_width), trials),
    )

    def make_state(term: Column, below: Column, total: Column) -> Column:
        return struct(term.alias("term"), below.alias("below"), total.alias("total"))

    def add_term(acc: Column, outcome: Column) -> Column:
        next_term = acc.term * (trials - outcome) / (outcome + 1) * (p / (1 - p))
        cdf_term = when(outcome <= successes, acc.term).otherwise(0.0)
        return make_state(next_term, acc.below + cdf_term, acc.total + acc.term)

    initial_state = make_state(lit(1.0), lit(0.0), lit(0.0))
    return aggregate(
        outcomes, initial_state, add_term, lambda acc: acc.below / acc.total
    )


def _propose_cutoffs(labelled: DataFrame) -> Column:
    """Pick each rule's highest-gain cutoff for each false rejection cost (``caution``).
    Cutoffs are midpoints between adjacent observed ratios."""
    window = Window.partitionBy("rule").orderBy(desc("share"))
    cumulative_counts = (
        labelled.select("good", explode(_rule_ratios()).alias("rule", "share"))
        .groupBy("rule", "share")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
        .select(
            "rule",
            floor((col("share") + lead("share").over(window)) / 2).alias("cutoff"),
            F.sum("good").over(window).alias("good"),
            F.sum("bad").over(window).alias("bad"),
        )
    )
    best_cutoffs = (
        cumulative_counts.withColumn(
            "caution", explode(lit(list(_FALSE_REJECTION_COSTS)))
        )
        .withColumn("gain", expr("bad - caution * (good + 1)"))
        .filter("gain > 0 AND cutoff IS NOT NULL")
        .groupBy("caution", "rule")
        .agg(F.max(struct("gain", "cutoff")).cutoff)
    )
    cutoffs = {
        cost: dict.fromkeys(RULES, _CUTOFF_STEPS) for cost in _FALSE_REJECTION_COSTS
    }
    for cost, rule, cutoff in best_cutoffs.collect():
        cutoffs[cost][rule] = cutoff
    candidates = [
        {"caution": cost, "cutoffs": cutoffs[cost]} for cost in _FALSE_REJECTION_COSTS
    ]
    return literal_table(candidates, "caution int, cutoffs map<string, bigint>")


def _rule_ratios() -> Column:
    ratios = [ceil(expr(ratio_sql) * _CUTOFF_STEPS) for ratio_sql in RULES.values()]
    return map_from_arrays(lit(list(RULES)), array(*ratios))


def _failed_rules(cutoffs: Column) -> Column:
    return map_keys(
        map_filter(_rule_ratios(), lambda rule, ratio: ratio > cutoffs[rule])
    )


def _word_counts(words: Column) -> Column:
    return struct(
        size(words).cast("bigint").alias("n_words"),
        length(concat_ws("", words)).cast("bigint").alias("word_chars"),
        _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    return struct(
        size(lines).cast("bigint").alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams, sorting so that duplicates are adjacent."""

    def make_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("run"), start.alias("start"))

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.run.isin(
                get(sorted_trigrams, i - 1).run, get(sorted_trigrams, i + 1).run
            )

        return F.filter(sorted_trigrams, is_duplicate).start

    trigrams = transform(sequence(lit(0), size(words) - 3), make_trigram)
    starts = _let(sort_array(trigrams), find_duplicate_starts)
    covered = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if nested lambdas reuse it."""
    return transform(array(value), body)[0]
