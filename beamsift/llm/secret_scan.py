"""Credential detection and redaction using only Spark SQL expressions.

Three regexes detect secrets with a known format. To catch other secrets, each long token is scored
by two character-level Markov chains, one trained on random strings and one on ordinary identifiers.
A token is flagged if it is much more likely under the random-string model.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    elt,
    exists,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    md5,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from beamsift.llm.corpus import let, sample_texts

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = r"[0-9a-f]{24,}"
TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}"

# Span kinds, in tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Markov states by character class. Space is the start state and the fallback for other characters.
_CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-=",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_IDS = [
    class_id for class_id, chars in enumerate(_CHAR_CLASSES) for _ in chars
]
_SUM_BLOCK = 128


@dataclass(frozen=True)
class TokenModel:
    """Log-likelihood ratios (random vs. ordinary strings) for each state transition."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in nats. Positive means more likely random."""
        ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _transition_ids(token), lit(0.0), lambda acc, idx: acc + ratios[idx]
        )


def _transition_ids(token: Column) -> Column:
    """Return the transition id of each pair of consecutive states in a token."""

    def to_state(char: Column) -> Column:
        return greatest(position(char, lit(_ALPHABET)) - 1, lit(0))

    def to_transitions(states: Column) -> Column:
        def encode_transition(state: Column, idx: Column) -> Column:
            return coalesce(get(states, idx - 1), lit(0)) * len(_ALPHABET) + state

        return transform(states, encode_transition)

    return let(transform(split(token, ""), to_state), to_transitions)


def train_token_model(samples: DataFrame) -> TokenModel:
    """Fit both Markov chains from a string column ``sample`` and a boolean ``is_random``.

    Rows with a null or an empty string are ignored. If either class is missing, every token
    scores 0. At most two counts per state transition are collected to the driver.
    """
    labelled = samples.filter(col("is_random").isNotNull() & (length("sample") > 0))
    transitions = labelled.select(
        "is_random", explode(_transition_ids(col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition_id, n in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition_id, len(_ALPHABET))] = n
    if not all(counts.values()):
        return TokenModel((0.0,) * len(_ALPHABET) ** 2)
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return TokenModel(
        tuple(
            round(math.log(p_random / p_ordinary), 4) for p_random, p_ordinary in probs
        )
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Average the smoothed character-level and character-class transition probabilities.

    The class-level model keeps ordinary words in unseen languages from scoring as random.
    """
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (src, dst), n in counts.items():
        state_totals[src] += n
        class_counts[_CHAR_CLASS_IDS[src], _CHAR_CLASS_IDS[dst]] += n
        class_totals[_CHAR_CLASS_IDS[src]] += n

    def estimate_probability(src: int, dst: int) -> float:
        src_class = _CHAR_CLASS_IDS[src]
        dst_class = _CHAR_CLASS_IDS[dst]
        p_class = (class_counts[src_class, dst_class] + 1) / (
            class_totals[src_class] + len(_CHAR_CLASSES)
        )
        prior = p_class / len(_CHAR_CLASSES[dst_class])
        return (prior + (counts[src, dst] + prior) / (state_totals[src] + 1)) / 2

    states = range(len(_ALPHABET))
    return [estimate_probability(src, dst) for src in states for dst in states]


def weakly_labelled_samples(
    docs: DataFrame, max_documents: int = 200, seed: int = 0
) -> DataFrame:
    """Generate ``train_token_model`` samples from up to ``max_documents`` unlabelled documents.

    Negative samples are plain words, on their own or joined in common identifier styles.
    Positive (random) samples are hashes of those words, in encodings commonly used for keys.
    """
    plain_words = regexp_extract_all(
        "text", lit(r"(?<![\w+/-])[A-Za-z][a-z]{1,39}(?![\w+/-])"), 0
    )

    def to_bigrams(words: Column) -> Column:
        return transform(
            words, lambda word, idx: array(word, words[(idx + 1) % size(words)])
        )

    sampled = sample_texts(docs, max_documents, seed)
    bigrams = sampled.select(
        explode(let(plain_words, to_bigrams)).alias("pair")
    ).distinct()
    first = col("pair")[0]
    second = col("pair")[1]
    pair_hash = xxhash64("pair")
    digest = md5(concat(first, second))
    negatives = [
        first,
        concat(first, second),
        concat(first, initcap(second)),
        concat_ws("_", first, second),
        concat_ws("-", first, second),
        upper(concat_ws("_", first, second)),
        concat(concat_ws("/", first, second), length(first).cast("string")),
        concat_ws("-", first, pmod(F.hash("pair"), lit(3000)).cast("string")),
    ]
    base64 = regexp_replace(F.base64(unhex(digest)), "=", "")
    positives = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        upper(translate(base64, "+/", "")),
    ]

    def pick_sample(variants: list[Column], is_random: bool) -> Column:
        sample = elt(pmod(pair_hash, lit(len(variants))).cast("int") + 1, *variants)
        return struct(sample.alias("sample"), lit(is_random).alias("is_random"))

    return bigrams.select(
        inline(array(pick_sample(negatives, False), pick_sample(positives, True)))
    )


def secret_spans(text: Column, model: TokenModel, min_score: float = 10.0) -> Column:
    """Return secrets as ``(kind, start, end)`` spans in 0-based code points, end exclusive.

    Each pattern yields its leftmost non-overlapping matches. A token is ``random`` if it contains
    a letter, scores at least ``min_score``, and is not contained in a pattern's span. Spans are
    sorted by start and then by ``KINDS``. Null or empty text yields no spans.
    """
    text = coalesce(text, lit(""))

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_LENGTH
        )

    def looks_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.score(token) >= min_score)

    candidates = concat(
        _match_spans(text, ASSIGNMENT_PATTERN, "assign", has_long_value),
        _match_spans(text, ACCESS_KEY_PATTERN, "access"),
        _match_spans(text, HEX_KEY_PATTERN, "hex"),
        _match_spans(text, TOKEN_PATTERN, "random", looks_random),
    )

    def drop_covered_tokens(spans: Column) -> Column:
        def should_keep(span: Column) -> Column:
            return (span.rank != KINDS.index("random")) | (span.end > span.reached)

        return F.filter(_with_prior_max_end(spans), should_keep)

    def resolve_kind(span: Column) -> Column:
        kind = lit(list(KINDS))[span.rank]
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    return transform(let(sort_array(candidates), drop_covered_tokens), resolve_kind)


def find_secrets(
    docs: DataFrame, model: TokenModel, min_score: float = 10.0
) -> DataFrame:
    """Add or replace a ``secrets`` column containing the ``secret_spans`` of ``text``.

    Every row is scanned independently and kept, regardless of id. Empty input gives empty output.
    """
    # Use a generator to evaluate the spans once. A plain column would be inlined at each later use.
    spans = explode(array(secret_spans(col("text"), model, min_score)))
    return docs.drop("secrets").withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    model: TokenModel,
    min_score: float = 10.0,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, merging overlapping or adjacent spans.

    All rows and columns are preserved. Null text and text without secrets are left unchanged.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        def replace_spans(chars: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return concat_ws("", F.slice(chars, start + 1, end - start))

            def starts_group(span: Column, idx: Column) -> Column:
                return (idx == 0) | (span.start > span.reached)

            gaps = transform(
                F.filter(_with_prior_max_end(spans), starts_group),
                lambda span: slice_text(span.reached, span.start),
            )
            return concat_ws(
                marker, gaps, slice_text(array_max(spans.end), size(chars))
            )

        return when(size(spans) > 0, let(split(text, ""), replace_spans)).otherwise(
            text
        )

    redacted_text = let(secret_spans(text, model, min_score), redact)
    return docs.withColumn("text", explode(array(redacted_text)))


def _match_spans(
    text: Column,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of accepted regex matches, located by cumulative gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )

        def build_span(match: Column, end: Column) -> Column:
            start = end - length(match)
            rank = lit(KINDS.index(kind))
            span = struct(start.alias("start"), rank.alias("rank"), end.alias("end"))
            return when(predicate(match), span) if predicate else span

        ends = let(lengths, lambda values: _prefix_scan(values, lambda acc, x: acc + x))
        spans = array_compact(zip_with(matches, ends, build_span))
        has_match = exists(matches, predicate) if predicate else size(matches) > 0
        return when(has_match, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _with_prior_max_end(spans: Column) -> Column:
    """Add a ``reached`` field to sorted spans: the maximum end offset of all preceding spans."""

    def annotate_spans(max_ends: Column) -> Column:
        def annotate_span(span: Column, idx: Column) -> Column:
            return span.withField("reached", coalesce(get(max_ends, idx - 1), lit(0)))

        return transform(spans, annotate_span)

    running_max = let(
        spans.end, lambda ends: _prefix_scan(ends, lambda acc, x: greatest(acc, x))
    )
    return let(running_max, annotate_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative ints, in blocks to avoid n^2 steps on long input."""

    def fold_slice(items: Column, start: Column | int, count: Column | int) -> Column:
        return aggregate(F.slice(items, start + 1, count), lit(0), combine)

    def scan(block_totals: Column) -> Column:
        def fold_prefix(_: Column, idx: Column) -> Column:
            offset = idx % _SUM_BLOCK
            prior_total = fold_slice(block_totals, 0, (idx / _SUM_BLOCK).cast("int"))
            return combine(prior_total, fold_slice(values, idx - offset, offset + 1))

        return transform(values, fold_prefix)

    block_starts = sequence(lit(0), size(values), lit(_SUM_BLOCK))
    return let(
        transform(block_starts, lambda start: fold_slice(values, start, _SUM_BLOCK)),
        scan,
    )
