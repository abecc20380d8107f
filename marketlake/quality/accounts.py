"""Map provider line item labels to canonical accounts with a confidence score.

The measure rules match any label containing a phrase and any line with a listed code. This module
applies the same rules more strictly, separating reliable matches from those that need manual
review and from false positives that only share a word or a code with an account.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    translate,
    when,
    zeroifnull,
)

from marketlake.functions.literals import ColumnOrName, literal_table
from marketlake.functions.text import collapse_whitespace, normalize_unicode
from marketlake.operators.groups import join_aggregate
from marketlake.operators.latest import latest_per_key
from marketlake.parameters import require_between
from marketlake.plans.measures import Rules
from marketlake.sources.scratch import materialize

ACCEPT_THRESHOLD = 0.95
REVIEW_THRESHOLD = 0.80

# Numbering prefixes ("15. ", "IV. ", "a) ") and Vietnamese "(consolidated)"/"(separate)" suffixes.
_NUMBERING_PATTERN = r"^(?:(?:\d+|[ivx]+|[a-z])[.)] ?)++(?:\d+ )?"
_SCOPE_SUFFIX_PATTERN = r" ?\((?:hop nhat|rieng)\)$"

# A label containing the phrase starts at the review threshold and gains up to 0.10 for the
# fraction of the label that the phrase covers. Matching account codes add up to another 0.10.
_CONTAINS_BASE = 0.80
_COVERAGE_WEIGHT = 0.10
_CODE_WEIGHT = 0.10
_MAX_FUZZY_CONFIDENCE = 0.99


def normalize_label(label: ColumnOrName) -> Column:
    """Lowercase a label and strip accents, extra whitespace, numbering and the scope suffix."""
    unaccented = regexp_replace(lower(normalize_unicode(label, "NFD")), r"\p{M}", "")
    cleaned = collapse_whitespace(translate(unaccented, "đ", "d"))
    return regexp_replace(cleaned, f"{_NUMBERING_PATTERN}|{_SCOPE_SUFFIX_PATTERN}", "")


def map_accounts(
    lines: DataFrame,
    rules: Rules,
    accept_from: float = ACCEPT_THRESHOLD,
    review_from: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Return one row per raw label with the best ``account``, match ``confidence`` and ``method``,
    a ``decision`` (``accepted``, ``review`` or ``unmapped``) and the number of ``lines``.

    Variants that normalize to the same label share a mapping. Only distinct labels are scored
    against the rules, so the cost after the initial scan is independent of the number of lines.
    """
    require_between("accept_from", accept_from, 0, 1)
    require_between("review_from", review_from, 0, accept_from)
    item_counts = lines.filter("item IS NOT NULL").groupBy("item", "item_id").count()
    label_counts = materialize(
        item_counts.withColumn("label", normalize_label("item")), "labels"
    ).rows

    label_variants = label_counts.groupBy("item", "label").agg(
        F.sum("count").alias("lines")
    )
    best_matches = latest_per_key(
        _candidates(label_counts, rules), ["label"], ["confidence"]
    )
    confidence = coalesce("confidence", lit(0.0))
    is_mapped = confidence >= review_from
    decision = when(confidence >= accept_from, "accepted").when(is_mapped, "review")
    return join_aggregate(label_variants, best_matches, ["label"]).select(
        "item",
        "label",
        when(is_mapped, col("account")).alias("account"),
        confidence.alias("confidence"),
        when(is_mapped, col("method")).alias("method"),
        decision.otherwise("unmapped").alias("decision"),
        "lines",
    )


def _compute_code_agreement(label_counts: DataFrame, rules: Rules) -> DataFrame:
    """Compute ``agreement`` per label and rule: the fraction of the label's coded lines that match
    one of the rule's codes. Textual IDs that are not account codes are ignored."""
    accounts = literal_table(
        (
            {
                "account": name,
                "phrase": _normalize_phrase(rule.phrase),
                "codes": list(rule.codes),
            }
            for name, rule in rules.items()
        ),
        "account string, phrase string, codes array<string>",
    )
    matched_count_sql = "sum(if(array_contains(codes, item_id), count, 0))"
    coded_count_sql = (
        "sum(if(array_contains(codes, item_id) OR item_id RLIKE '^[0-9]', count, 0))"
    )
    return (
        label_counts.select("label", "item_id", "count", inline(accounts))
        .groupBy("label", "account", "phrase")
        .agg(expr(f"try_divide({matched_count_sql}, {coded_count_sql}) AS agreement"))
    )


def _candidates(label_counts: DataFrame, rules: Rules) -> DataFrame:
    label = col("label")
    phrase = col("phrase")
    agreement = col("agreement")
    max_length = greatest(length(label), length(phrase), lit(1))
    contains_score = (
        _CONTAINS_BASE
        + _COVERAGE_WEIGHT * length(phrase) / max_length
        + _CODE_WEIGHT * zeroifnull(agreement)
    )
    # Penalize code mismatches: "long-term assets" is close to "short-term assets" by edit distance.
    edit_similarity = 1 - levenshtein(label, phrase) / max_length
    similarity_score = edit_similarity + _CODE_WEIGHT * zeroifnull(2 * agreement - 1)

    has_phrase = _words(label).contains(_words(phrase))
    fuzzy_score = least(
        when(has_phrase, contains_score).otherwise(similarity_score),
        lit(_MAX_FUZZY_CONFIDENCE),
    )
    confidence = when(label == phrase, 1.0).otherwise(greatest(fuzzy_score, lit(0.0)))
    method = (
        when(label == phrase, "exact").when(has_phrase, "contains").otherwise("similar")
    )
    return _compute_code_agreement(label_counts, rules).select(
        "label",
        "account",
        F.round(confidence, 4).alias("confidence"),
        method.alias("method"),
    )


def _words(text: Column) -> Column:
    """Surround each word with single spaces so that substring checks match whole words only."""
    return regexp_replace(format_string(" %s ", text), r"[^\p{L}\p{N}]+", " ")


def _normalize_phrase(phrase: str) -> str:
    decomposed = unicodedata.normalize("NFD", phrase.lower().replace("đ", "d"))
    return " ".join(
        "".join(c for c in decomposed if not unicodedata.combining(c)).split()
    )
