"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Deterministic rule matches are always reported. Looser patterns generate additional, overlapping candidates,
which boosted trees score by format and context. Detection and redaction use only SQL functions and need no shuffle.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.boosting import (
    BoostedTrees,
    calibrate,
    find_min_cost_threshold,
    fit_trees,
    sigmoid,
)
from cupel.llm.columns import (
    encode_code_points,
    slice_code_points,
    bind_once,
    find_regex_spans,
    record,
    prefix_scan,
    text_or_empty,
)
from cupel.llm.example_spans import generate_example_sentences
from cupel.llm.personal_patterns import (
    PII_PREFILTER_PATTERN,
    DETERMINISTIC_RULES,
    CONTEXT_CHARACTERS,
    CANDIDATE_GENERATORS,
    PII_KINDS,
    DeterministicRule,
    extract_candidate_features,
)
from cupel.llm.sampling import bounded_sample


class SpanModel(NamedTuple):
    """Calibrated ``trees``, their feature count, and a redaction probability threshold for each of ``PII_KINDS``."""

    trees: BoostedTrees
    feature_count: int
    thresholds: tuple[float, ...]


def fit_span_model(
    labelled_df: DataFrame, *, max_candidates: int = 50_000, miss_cost: float = 3.0
) -> SpanModel:
    """Train a candidate classifier on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Samples at most ``max_candidates`` and trains on three quarters of them. The rest are held out for calibration
    and per-kind threshold selection, where a false negative costs ``miss_cost`` times as much as a false positive.
    Null ``spans`` are treated as empty. If there are no training candidates, the model rejects all candidates.
    """
    text = text_or_empty("text")
    candidates_df = labelled_df.select(
        "spans", F.xxhash64(text).alias("source"), F.inline(_generate_candidates(text))
    )
    span_key = record(
        kind=_get_kind_name(F.col("kind")), start=F.col("start"), end=F.col("end")
    )
    label = F.exists(
        "spans",
        lambda span: record(kind=span.kind, start=span.start, end=span.end) == span_key,
    )
    examples_df = candidates_df.select(
        "source",
        "start",
        "kind",
        "features",
        F.nvl(label, F.lit(False)).alias("is_true"),
    )
    sample = bounded_sample(examples_df, max_candidates).collect()
    if not sample:
        return SpanModel(BoostedTrees((0.0,)), 0, (1.0,) * len(PII_KINDS))

    text_hashes, _, kinds, features, labels = (
        np.array(column) for column in zip(*sample, strict=True)
    )
    is_holdout = text_hashes % 4 == 0
    trees = calibrate(
        fit_trees(features[~is_holdout], labels[~is_holdout]),
        features[is_holdout],
        labels[is_holdout],
    )
    probabilities = sigmoid(trees.log_odds(features))
    holdout_masks = (is_holdout & (kinds == kind) for kind in range(len(PII_KINDS)))
    thresholds = tuple(
        find_min_cost_threshold(probabilities[mask], labels[mask], miss_cost)
        for mask in holdout_masks
    )
    return SpanModel(trees, features.shape[1], thresholds)


@cache
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on synthetic sentences, for use when no labelled data is available."""
    return fit_span_model(generate_example_sentences(spark))


def find_personal_data(
    documents: DataFrame, model: SpanModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each document's full text, ordered by start offset.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``is_certain`` and ``probability``.
    All deterministic matches are included, even if they overlap. An accepted candidate is included unless it is
    nested in another span; for candidates with identical offsets, the one with the higher probability is kept.

    Null text is treated as empty and has no spans. All rows are preserved, and any existing ``spans`` is overwritten.
    """
    return documents.withColumn(
        "spans", _detect_spans(text_or_empty(text_column), model)
    )


def redact_personal_data(
    documents: DataFrame, model: SpanModel, *, text_column: str = "text"
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null text stays null. No rows or columns are added or dropped.
    """
    text = F.col(text_column).cast("string")
    redacted = bind_once(
        _detect_spans(text, model),
        lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(
            text
        ),
    )
    return documents.withColumn(text_column, redacted)


def _detect_spans(text: Column, model: SpanModel) -> Column:
    spans = F.concat(
        *(_find_deterministic_spans(text, rule) for rule in DETERMINISTIC_RULES),
        _filter_accepted_candidates(_generate_candidates(text), model),
    )
    return F.when(
        text.rlike(PII_PREFILTER_PATTERN),
        bind_once(F.sort_array(spans), _drop_nested_candidates),
    ).otherwise(F.array())


def _build_sortable_span(
    start: Column, end: Column, kind: Column, probability: Column, is_certain: bool
) -> Column:
    """Build a span struct that sorts after every span that contains it."""
    return record(
        start=start,
        minus_end=-end,
        is_candidate=F.lit(not is_certain),
        doubt=1 - probability,
        kind=kind,
    )


def _find_deterministic_spans(text: Column, rule: DeterministicRule) -> Column:
    valid_matches = F.filter(
        find_regex_spans(text, rule.pattern), lambda match: rule.holds(match.value)
    )
    kind = F.lit(PII_KINDS.index(rule.kind))
    spans = F.transform(
        valid_matches,
        lambda match: _build_sortable_span(
            match.start, match.end, kind, F.lit(1.0), True
        ),
    )
    return F.when(text.contains(rule.keyword), spans).otherwise(F.array())


def _generate_candidates(text: Column) -> Column:
    """Return the candidates from all generators as structs of ``kind``, ``start``, ``end`` and ``features``."""

    def run_generator(generator_id: int) -> Column:
        kind, pattern, keyword = CANDIDATE_GENERATORS[generator_id]
        metadata = {
            "generator": F.lit(generator_id),
            "kind": F.lit(PII_KINDS.index(kind)),
        }
        matches = F.transform(
            find_regex_spans(text, pattern),
            lambda match: record(match=match, **metadata),
        )
        return F.when(text.contains(keyword), matches).otherwise(F.array())

    def featurize(candidate: Column, code_points: Column) -> Column:
        start = candidate.match.start
        end = candidate.match.end
        left_context = slice_code_points(code_points, start - CONTEXT_CHARACTERS, start)
        right_context = slice_code_points(code_points, end, end + CONTEXT_CHARACTERS)
        features = bind_once(
            F.array(left_context, right_context),
            lambda context: extract_candidate_features(
                candidate.generator, candidate.match.value, context[0], context[1]
            ),
        )
        return record(kind=candidate.kind, start=start, end=end, features=features)

    def featurize_all(candidates: Column) -> Column:
        code_points = F.when(F.size(candidates) > 0, encode_code_points(text))
        return bind_once(
            code_points,
            lambda bound: F.transform(
                candidates, lambda candidate: featurize(candidate, bound)
            ),
        )

    return bind_once(
        F.concat(*map(run_generator, range(len(CANDIDATE_GENERATORS)))), featurize_all
    )


def _filter_accepted_candidates(candidates: Column, model: SpanModel) -> Column:
    probability_sql = model.trees.probability_sql(
        [f"candidate.features[{i}]" for i in range(model.feature_count)]
    )
    score_lambda = F.expr(
        f"candidate -> (candidate AS span, {probability_sql} AS chance)"
    )
    scored_candidates = F.call_function("transform", candidates, score_lambda)
    accepted = F.filter(
        scored_candidates,
        lambda x: x.chance >= F.lit(list(model.thresholds))[x.span.kind],
    )

    def to_sortable_span(scored: Column) -> Column:
        return _build_sortable_span(
            scored.span.start, scored.span.end, scored.span.kind, scored.chance, False
        )

    return F.transform(accepted, to_sortable_span)


def _drop_nested_candidates(ordered: Column) -> Column:
    def drop_nested(max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: ~span.is_candidate
            | (-span.minus_end > F.nvl(F.get(max_ends, i - 1), F.lit(0))),
        )

    def format_span(span: Column) -> Column:
        span_fields = {
            "kind": _get_kind_name(span.kind),
            "start": span.start,
            "end": -span.minus_end,
        }
        return record(
            **span_fields, is_certain=~span.is_candidate, probability=1 - span.doubt
        )

    return F.transform(
        bind_once(
            prefix_scan(F.transform(ordered, lambda span: -span.minus_end), F.greatest),
            drop_nested,
        ),
        format_span,
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(code_points: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            cursor = F.nvl(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= cursor,
                F.concat(
                    slice_code_points(code_points, cursor, span.start), placeholder
                ),
            )

        trailing_text = slice_code_points(
            code_points, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat_ws("", F.transform(spans, build_segment), trailing_text)

    bindings = record(
        points=encode_code_points(text), reach=prefix_scan(spans.end, F.greatest)
    )
    return bind_once(
        bindings, lambda bound: build_redacted_text(bound.points, bound.reach)
    )


def _get_kind_name(kind: Column) -> Column:
    return F.lit(list(PII_KINDS))[kind]
