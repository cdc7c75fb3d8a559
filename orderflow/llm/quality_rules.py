"""Combine heuristic quality rules using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes good, votes bad or abstains. Rule accuracies are estimated from agreement between rules, without
ground-truth labels, and a document is kept if it is more likely good than bad. Unlike requiring every rule to
pass, this stops one unreliable rule from rejecting a document. All row-level logic uses native Spark expressions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    col,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderflow.llm.documents import let, get_unused_column_name, text_or_empty

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# With three possible votes per rule, at most 3^12 = 531,441 vote patterns are collected to the driver.
MAX_RULES = 12
# Each rule's prior is 7 correct votes out of 10. This also breaks the symmetry between the good and bad classes.
PRIOR_RIGHT, PRIOR_VOTES = 7, 10
MAX_ITERATIONS = 500

# The most common function words in English, German, French and Spanish.
STOP_WORDS = [
    *["the", "of", "and", "to", "in", "is", "that", "with"],
    *["der", "die", "und", "den", "von", "zu", "das", "mit"],
    *["de", "la", "le", "et", "les", "des", "en", "un"],
    *["que", "el", "y", "los", "del", "se", "las", "por"],
]
_NGRAM_WORDS = 3
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class LabelingRule(NamedTuple):
    """Two SQL predicates on the columns added by ``with_text_metrics``. If neither holds, the rule abstains."""

    bad_if: str
    good_if: str = "false"


RULES = {
    "symbols": LabelingRule("n_symbols > 0.1 * n_words"),
    "letters": LabelingRule(
        "n_letters < 0.88 * word_chars", "n_letters > 0.93 * word_chars"
    ),
    "capitals": LabelingRule("n_capitals > 0.3 * n_letters"),
    "exclamations": LabelingRule("n_exclamations > 0.2 * n_words"),
    "word_length": LabelingRule(
        "word_chars < 3 * n_words OR word_chars > 10 * n_words"
    ),
    "plain_words": LabelingRule(
        "n_odd_words > 0.25 * n_words", "n_odd_words < 0.1 * n_words"
    ),
    "stop_words": LabelingRule(
        "n_stop_words < 2 AND n_words >= 50", "n_stop_words >= 4"
    ),
    "finished_lines": LabelingRule(
        "n_finished_lines < 0.3 * n_lines", "n_finished_lines > 0.7 * n_lines"
    ),
    "duplicate_lines": LabelingRule("n_dup_lines > 0.3 * n_lines"),
    "repeated_phrases": LabelingRule("n_repeat_words > 0.4 * n_words"),
    "vocabulary": LabelingRule(
        "n_distinct_words < 3 * sqrt(n_words) AND n_words >= 50"
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and the estimated accuracy of each of the ``rules``."""

    rules: Mapping[str, LabelingRule]
    good_share: float
    accuracies: Mapping[str, float]


def with_text_metrics(
    docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Add the metric columns used by the labeling rules. All are zero for null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored.

    ``n_words``, ``n_distinct_words``, ``word_chars``  total words, distinct words and characters in words
    ``n_letters``, ``n_capitals``, ``n_exclamations``  letters, uppercase letters and exclamation marks
    ``n_symbols``        characters in ``#*$%&|<>``
    ``n_stop_words``     distinct ``stop_words`` present
    ``n_odd_words``      words with consecutive capitals, or characters other than letters, digits and prose punctuation
    ``n_repeat_words``   words covered by a repeated trigram, including its first occurrence
    ``n_lines``, ``n_finished_lines``, ``n_dup_lines``  total lines, lines with terminal punctuation, duplicate lines
    """
    temp_cols = [
        get_unused_column_name(docs, name)
        for name in ("words", "vocabulary", "lines", "marks")
    ]
    words, vocabulary, lines, reduced_text = temp_cols
    text = text_or_empty()
    word_chars = length(array_join(words, ""))
    metrics = {
        "n_words": size(words),
        "n_distinct_words": size(vocabulary),
        "word_chars": word_chars,
        "n_letters": word_chars
        - length(regexp_replace(reduced_text, r"[\p{L}\p{M}\s]+", "")),
        "n_capitals": length(regexp_replace(reduced_text, r"\P{Lu}+", "")),
        "n_exclamations": octet_length(reduced_text)
        - octet_length(replace(reduced_text, lit("!"))),
        "n_symbols": length(regexp_replace(reduced_text, "[^#*$%&|<>]+", "")),
        "n_stop_words": size(
            array_intersect(vocabulary, lit(list(stop_words)).cast("array<string>"))
        ),
        "n_odd_words": regexp_count(
            reduced_text, lit(r"""(?:[^\p{L}\p{M}\d\s.,;:?'"’()-]|\p{Lu}{2})\S*""")
        ),
        "n_repeat_words": when(
            size(words) > _NGRAM_WORDS, let(col(words), _count_repeated_ngram_words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_finished_lines": size(F.filter(lines, _has_terminal_punctuation)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    return (
        docs.withColumn(words, regexp_extract_all(text, lit(_WORD_PATTERN), 0))
        .withColumn(vocabulary, array_distinct(words))
        # Strip lowercase words up front: they make up most of the text and cannot affect the character searches.
        .withColumn(reduced_text, regexp_replace(text, r"\s[\p{Ll}\s]+", " "))
        .withColumn(
            lines, F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        )
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
        .drop(*temp_cols)
    )


def fit_label_model(
    metrics_df: DataFrame, rules: Mapping[str, LabelingRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies in a single pass over the output of ``with_text_metrics``.

    Spark counts the rows with each vote pattern, and the estimation needs only those counts. A rule that
    always abstains keeps its prior accuracy, as does every rule when the input is empty.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
    pattern_counts = (
        metrics_df.groupBy(array(*map(_apply_labeling_rule, rules.values())))
        .count()
        .collect()
    )
    good_share, accuracies = expectation_maximisation(pattern_counts, len(rules))
    return LabelModel(rules, good_share, dict(zip(rules, accuracies, strict=True)))


def with_quality_labels(
    metrics_df: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``quality_probability``, ``objections`` (the rules that voted bad), ``base_failed`` and ``kept``.

    A document is always rejected if it has fewer than ``MIN_WORDS`` words (including null text), or if more than
    ``MAX_REPEATED_PERCENT`` of its words are in repeated trigrams. Otherwise it is kept if its probability is
    at least ``min_probability``.
    """
    votes = {name: _apply_labeling_rule(rule) for name, rule in model.rules.items()}
    weighted_votes = sum(
        vote * _log_odds(model.accuracies[name]) for name, vote in votes.items()
    )
    probability = 1 / (1 + exp(-_log_odds(model.good_share) - weighted_votes))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    scored_df = metrics_df.withColumns(
        {
            "quality_probability": probability,
            "objections": array_compact(
                array(*(when(vote == BAD, name) for name, vote in votes.items()))
            ),
            "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
        }
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )


def expectation_maximisation(
    pattern_counts: Sequence[tuple[Sequence[int], int]], n_rules: int
) -> tuple[float, list[float]]:
    """Estimate the fraction of good documents and the rule accuracies from vote pattern counts using EM."""
    good_share = 0.5
    accuracies = [PRIOR_RIGHT / PRIOR_VOTES] * n_rules
    for _ in range(MAX_ITERATIONS):
        weights = list(map(_log_odds, accuracies))
        n_good, n_docs, n_correct, n_votes = (
            1.0,
            2,
            [PRIOR_RIGHT] * n_rules,
            [PRIOR_VOTES] * n_rules,
        )
        for votes, count in pattern_counts:
            weighted_votes = sum(
                vote * weight for vote, weight in zip(votes, weights, strict=True)
            )
            p_good = 1 / (1 + math.exp(-_log_odds(good_share) - weighted_votes))
            n_good = n_good + count * p_good
            n_docs = n_docs + count
            for rule_idx, vote in enumerate(votes):
                if vote != ABSTAIN:
                    n_correct[rule_idx] += count * (
                        p_good if vote == GOOD else 1 - p_good
                    )
                    n_votes[rule_idx] += count
        prev_params = [good_share, *accuracies]
        good_share = n_good / n_docs
        accuracies = [
            correct / total for correct, total in zip(n_correct, n_votes, strict=True)
        ]
        if math.dist(prev_params, [good_share, *accuracies]) < 1e-9:
            break
    return good_share, accuracies


def _apply_labeling_rule(rule: LabelingRule) -> Column:
    return (
        when(expr(rule.bad_if), BAD).when(expr(rule.good_if), GOOD).otherwise(ABSTAIN)
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _has_terminal_punctuation(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith(".") | trimmed.endswith("?") | trimmed.endswith('"')


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are first sorted as integer keys, with the hash in the high bits and the position in the low bits.
    Only those that share a hash are compared word by word.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos], *(words[pos + offset] for offset in range(1, _NGRAM_WORDS))]

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(array(*get_ngram(pos)).alias("phrase"), pos.alias("place"))

    positions = sequence(lit(0), size(words) - _NGRAM_WORDS)
    packed_keys = transform(
        positions, lambda pos: shiftleft(xxhash64(*get_ngram(pos)), 31).bitwiseOR(pos)
    )
    candidate_keys = _keep_duplicates(packed_keys, by=lambda key: shiftright(key, 31))
    repeated_ngrams = _keep_duplicates(
        transform(candidate_keys, decode_key), by=lambda candidate: candidate["phrase"]
    )
    covered_positions = transform(
        repeated_ngrams["place"], lambda pos: sequence(pos, pos + _NGRAM_WORDS - 1)
    )
    return size(array_distinct(flatten(covered_positions)))


def _keep_duplicates(elements: Column, by: Callable[[Column], Column]) -> Column:
    """Return the elements whose ``by`` key occurs more than once. ``by`` must be the elements' leading sort key."""

    def filter_adjacent_duplicates(sorted_elements: Column) -> Column:
        def matches_neighbor(element: Column, idx: Column) -> Column:
            return by(element).isin(
                by(get(sorted_elements, idx - 1)), by(get(sorted_elements, idx + 1))
            )

        return F.filter(sorted_elements, matches_neighbor)

    return let(sort_array(elements), filter_adjacent_duplicates)
