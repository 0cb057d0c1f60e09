"""Rule-based quality filtering as a short-circuit cascade, using only Spark SQL expressions.

Base metrics are computed for every document. For those that pass the base check, the rules are
evaluated in order until one rejects the document. The rules are profiled on a sample and ordered
by rejections per second, which affects the cascade's cost but not which documents are kept. The
default rules follow Rae et al. (2021) and Raffel et al. (2020), and suit any alphabetic language.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from beamsift.llm.corpus import WORD_PATTERN, let, sample_texts, tokenize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Differences in job duration below this many seconds are noise.
_TIMER_RESOLUTION = 0.002


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among the documents that reach it."""

    name: str
    seconds: float
    rejection: float


def standard_rules() -> dict[str, Column]:
    """Return the default rejection rules over ``text``, ``words``, ``lines`` and ``COUNTS``."""
    n_words = col("n_words")
    word_chars = col("word_chars")
    n_lines = size("lines")

    def count_chars(pattern: str) -> Column:
        return length("text") - length(regexp_replace("text", pattern, ""))

    def count_matches(array_col: str, pattern: str) -> Column:
        return size(F.filter(array_col, lambda item: item.rlike(pattern)))

    return {
        "word_length": ~word_chars.between(3 * n_words, 10 * n_words),
        "symbols": col("n_symbols") > 0.1 * n_words,
        "duplicate_lines": col("n_dup_lines") > 0.5 * n_lines,
        "capitals": count_chars(r"\p{Lu}+") > 0.5 * word_chars,
        "digits": count_chars(r"[0-9]+") > 0.3 * word_chars,
        "letterless_words": count_matches("words", r"\p{L}") < 0.8 * n_words,
        "bullet_lines": count_matches("lines", r"^\s*[-*•·]") > 0.9 * n_lines,
        "ellipsis_lines": count_matches("lines", r"(\.\.\.|…)\s*$") > 0.3 * n_lines,
        "placeholder_text": col("text").rlike("(?i)lorem ipsum"),
    }


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, ``words``, ``lines``, ``COUNTS`` and ``base_failed``.

    ``lines`` only includes lines that contain a word. ``n_dup_lines`` counts lines that duplicate
    an earlier one. ``n_repeat_words`` counts the words covered by trigrams that occur more than
    once in the text. Short or repetitive texts fail the base check.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    text_struct = struct(
        text.alias("text"), tokenize(text).alias("words"), lines.alias("lines")
    )
    counts = (
        size("words"),
        length(concat_ws("", "words")),
        regexp_count("text", lit(SYMBOL_PATTERN)),
        size("lines") - size(array_distinct("lines")),
        _count_repeated_words(col("words")),
    )
    counts_struct = struct(
        *(count.cast("long").alias(name) for name, count in zip(COUNTS, counts))
    )
    # A generator's output is computed once. A plain column would be inlined at each later use.
    tokenized_df = docs.select("doc_id", inline(array(text_struct)))
    metrics_df = tokenized_df.select("*", inline(array(counts_struct)))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    def build_trigram(word: Column, position: Column) -> Column:
        trigram = concat_ws(" ", word, words[position + 1], words[position + 2])
        return struct(trigram.alias("run"), position.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return (trigram.run == get(trigrams, index - 1).run) | (
                trigram.run == get(trigrams, index + 1).run
            )

        positions = transform(
            F.filter(trigrams, is_duplicate), lambda x: sequence(x.at, x.at + 2)
        )
        return size(array_distinct(flatten(positions)))

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return let(sort_array(transform(start_words, build_trigram)), count_covered_words)


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Column], sample_size: int = 2000, seed: int = 0
) -> list[RuleEstimate]:
    """Profile the rules on up to ``sample_size`` documents; return estimates in execution order."""
    sample_df = compute_text_metrics(sample_texts(docs, sample_size, seed)).filter(
        "NOT base_failed"
    )
    # Use few partitions so that rule evaluation dominates the job's runtime.
    sample_df = sample_df.repartition(2).cache()
    try:
        rejection_flags = [coalesce(rule, lit(False)) for rule in rules.values()]
        flag_counts = sample_df.groupBy(array(*rejection_flags)).count().collect()
        overhead = min(_time_rule(sample_df, col("n_words") < 0) for _ in range(2))
        runtimes = {
            name: max(_time_rule(sample_df, rule) - overhead, _TIMER_RESOLUTION)
            for name, rule in rules.items()
        }
    finally:
        sample_df.unpersist()
    hit_counts = [
        ({name for name, hit in zip(rules, flags) if hit}, n)
        for flags, n in flag_counts
    ]
    return order_rules(runtimes, hit_counts)


def _time_rule(sample_df: DataFrame, rule: Column) -> float:
    start = time.perf_counter()
    sample_df.select(rule).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start


def order_rules(
    runtimes: Mapping[str, float], hit_counts: Sequence[tuple[set[str], int]]
) -> list[RuleEstimate]:
    """Order the rules greedily by rejections per second on the remaining documents.

    ``hit_counts`` counts the sampled documents by the set of rules that reject them, so a rule
    gets no credit for documents already rejected by an earlier one. Ties go to the cheaper rule.
    """
    remaining, estimates = dict(runtimes), []
    while remaining:
        rejections = {
            name: sum(n for names, n in hit_counts if name in names)
            for name in remaining
        }
        best_rule = min(
            remaining,
            key=lambda name: (
                -rejections[name] / remaining[name],
                remaining[name],
                name,
            ),
        )
        n_docs = max(sum(n for _, n in hit_counts), 1)
        estimates.append(
            RuleEstimate(
                best_rule, remaining.pop(best_rule), rejections[best_rule] / n_docs
            )
        )
        hit_counts = [(names, n) for names, n in hit_counts if best_rule not in names]
    return estimates


def apply_cascade(docs: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Apply the base check to every row, followed by the rules in the given order.

    Returns ``doc_id``, ``COUNTS``, ``base_failed``, ``kept`` and ``rejected_by``: "base", the
    first matching rule, or null. A rule that evaluates to null does not reject. A null text has no
    words and fails the base check. Each row is evaluated independently, regardless of its id.
    Other columns are ignored.
    """
    rejected_by = when(col("base_failed"), "base")
    for name, rule in rules.items():
        rejected_by = rejected_by.when(rule, name)
    rejection_reason = explode(array(rejected_by)).alias("rejected_by")
    evaluated_df = compute_text_metrics(docs).select(
        "doc_id", *COUNTS, "base_failed", rejection_reason
    )
    is_kept = col("rejected_by").isNull().alias("kept")
    return evaluated_df.select("doc_id", *COUNTS, "base_failed", is_kept, "rejected_by")


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, sample_size: int = 2000
) -> DataFrame:
    """Run ``apply_cascade`` with the rule order chosen by ``plan_cascade``.

    The order depends on measured runtimes, so ``rejected_by`` may differ between runs for a
    document that violates several rules. All other columns are deterministic. Empty input returns
    an empty result.
    """
    rules = standard_rules() if rules is None else rules
    estimates = plan_cascade(docs, rules, sample_size)
    return apply_cascade(
        docs, {estimate.name: rules[estimate.name] for estimate in estimates}
    )
