"""Find and redact credentials with three regex rules and a conditional random field (CRF).

The rules match a few known formats. The CRF tags every token as the beginning, inside or outside
of a secret (BIO), and detects secrets recognizable only by shape and context: bearer tokens,
prefixed keys, and passwords in URLs or sentences.
"""

import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from vaxtally.llm import crf
from vaxtally.llm.batches import (
    MEGABYTE,
    with_arrow_columns,
    byte_view,
    lengths_to_offsets,
    cache_per_worker,
)
from vaxtally.llm.corpus import (
    sample_excerpts,
    alias_passthrough_columns,
    text_or_empty,
)
from vaxtally.llm.secret_examples import Example, make_examples
from vaxtally.llm.secret_features import N_FEATURES, tokenize

# Maps each kind to (pattern, capture group of the secret value, minimum value length).
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
TAGGED = "tagged"
PLACEHOLDER = "[REDACTED]"

_MIN_TAGGED_LENGTH = 6
_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Extra characters checked on each side of an excerpt, in case its boundary splits a secret.
_EXCERPT_MARGIN = 100


class Span(NamedTuple):
    """A finding in code point offsets, end exclusive. An assignment starts at its key name."""

    kind: str
    start: int
    end: int
    value_start: int


def fit(
    docs: DataFrame,
    sample_size: int = 5000,
    excerpt_length: int = 160,
    n_examples: int = 8000,
) -> crf.CrfModel:
    """Train the tagger on synthetic secrets inserted into excerpts from a bounded sample of texts.

    Each sampled text provides one excerpt as an example of ordinary corpus text; excerpts that
    match a rule are excluded. Up to half come from texts with digits, which are the most prone to
    false positives. If there are no excerpts, only the built-in sentences are used.
    """
    has_digit = text_or_empty().rlike("[0-9]")
    context_length = excerpt_length + 2 * _EXCERPT_MARGIN
    sample_df = sample_excerpts(docs, has_digit, sample_size // 2, context_length)
    excerpts = [
        context[max(len(context) - excerpt_length, 0) // 2 :][:excerpt_length]
        for context in sorted(row.text for row in sample_df.collect())
        if not find_rule_spans(context)
    ]
    return fit_tagger_on_examples(make_examples(excerpts, n_examples))


def fit_tagger_on_examples(examples: list[Example]) -> crf.CrfModel:
    """Train the tagger on texts labelled with the character spans of their secrets."""
    texts = pa.array([text for text, _ in examples], pa.string())
    tokens = tokenize(texts)
    tags = np.full(len(tokens.starts), crf.OUTSIDE)
    for (text, spans), text_start in zip(examples, byte_view(texts)[1]):
        for span in spans:
            byte_span = [
                text_start + len(text[:position].encode()) for position in span
            ]
            span_tags = tags[slice(*tokens.starts.searchsorted(byte_span))]
            span_tags[:1], span_tags[1:] = crf.BEGIN, crf.INSIDE
    return crf.fit(tokens.features, tags, tokens.offsets, N_FEATURES)


def scan(docs: DataFrame, tagger: crf.CrfModel) -> DataFrame:
    """Add ``secrets`` (the kind, start and end of each finding) and the ``redacted`` text.

    Findings are sorted by start, with ties broken by the order of kinds in ``RULES``. Different
    kinds may overlap; a tagged span is omitted if rule matches fully cover it. Null or empty texts
    have no findings, and ``redacted`` is null for rows without findings. All rows are preserved,
    including duplicates, and an empty input stays empty. Existing columns with the same name as
    an output column are replaced.
    """
    get_tagger = cache_per_worker(docs.sparkSession, crf.CrfModel, *tagger)

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        findings = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row, spans in find_spans(texts, get_tagger()).items():
            findings[row] = [span[:3] for span in spans]
            redacted[row] = _redact_spans(texts[row].as_py(), spans)
        return [pa.array(findings, _FINDINGS_TYPE), pa.array(redacted, pa.string())]

    schema = "secrets array<struct<kind string, start int, end int>>, redacted string"
    return with_arrow_columns(
        docs, [text_or_empty()], scan_batch, schema, MEGABYTE // 4
    )


def redact(docs: DataFrame, tagger: crf.CrfModel) -> DataFrame:
    """Replace each secret value in ``text`` with a placeholder, preserving all rows and columns."""
    aliased_df, columns = alias_passthrough_columns(docs, "text")
    columns[docs.columns.index("text")] = coalesce("redacted", "text").alias("text")
    return scan(aliased_df, tagger).select(columns)


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches, excluding values that are too short."""
    return [
        Span(kind, *match.span(), match.start(group))
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]


def find_spans(texts: pa.Array, tagger: crf.CrfModel) -> dict[int, list[Span]]:
    """Return sorted findings keyed by index in ``texts``, omitting texts without findings."""
    combined_pattern = "|".join(f"(?:{pattern})" for pattern, _, _ in RULES.values())
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_pylist()
    tagged_spans = _find_tagged_spans(texts, tagger)
    findings = {}
    for row in {*candidate_rows, *tagged_spans}:
        text = texts[row].as_py()
        rule_spans, covered = find_rule_spans(text), np.zeros(len(text), bool)
        for span in rule_spans:
            covered[span.start : span.end] = True
        extra_spans = [
            span
            for span in tagged_spans[row]
            if not covered[span.start : span.end].all()
        ]
        if rule_spans or extra_spans:
            findings[row] = sorted(
                rule_spans + extra_spans, key=lambda span: span.start
            )
    return findings


def _find_tagged_spans(
    texts: pa.Array, tagger: crf.CrfModel
) -> defaultdict[int, list[Span]]:
    tokens = tokenize(texts)
    tags = crf.decode(
        tagger.emissions(tokens.features), tagger.transitions, tokens.offsets
    )
    is_secret = tags != crf.OUTSIDE
    spans = defaultdict(list)
    if not is_secret.any():
        return spans

    continues_span = np.zeros(len(tags) + 1, bool)
    continues_span[1:-1] = (tags[1:] == crf.INSIDE) & is_secret[:-1]
    continues_span[tokens.offsets] = False
    starts = tokens.starts[is_secret & ~continues_span[:-1]]
    ends = tokens.ends[is_secret & ~continues_span[1:]]

    data, byte_offsets = byte_view(texts)
    code_points = lengths_to_offsets((data & 0xC0) != 0x80)
    rows = np.searchsorted(byte_offsets, starts, "right") - 1
    text_starts = code_points[byte_offsets[rows]]
    candidates = np.stack(
        [rows, code_points[starts] - text_starts, code_points[ends] - text_starts],
        axis=1,
    )
    for row, start, end in candidates.tolist():
        if end - start >= _MIN_TAGGED_LENGTH:
            spans[row].append(Span(TAGGED, start, end, start))
    return spans


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Replace secret values with placeholders, merging overlapping values into one."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.value_start):
        if span.value_start > cursor or not parts:
            parts += [text[cursor : span.value_start], PLACEHOLDER]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
