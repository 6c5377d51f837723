"""Credential detection using fixed regex patterns and token formats learned from their matches.

Pattern matches serve as labelled credentials. One automaton is trained per credential kind, along
with background automata for other corpus tokens of the same alphabet and length. Each such token is
then scored and reported if it is much more likely under a credential format. This catches, for
example, a password that appears without its ``password=`` prefix.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm import corpus
from landfall.llm.automata import Automaton, learn_automaton
from landfall.runtime import collect_metadata, temporary_tables

ORDINARY = "ordinary"
LEARNED = "learned"
EXAMPLES_PER_KIND = 1000
CHARS_PER_KIND = 128_000

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in PATTERNS.items()
}
_PLAIN_TOKEN_CHARS = r"A-Za-z0-9+/_\-"
_LONG_TOKEN_CHARS = 16
# Minimum lengths of words, long tokens and blobs. A single automaton would fit all three poorly.
_LENGTH_CLASSES = (0, _LONG_TOKEN_CHARS, 129)
_UNSEEN_LOG_PROB = -8.0
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)
_LABELLED_SCHEMA = "kind string, token string"
_SCAN_SCHEMA = (
    "doc_id long, "
    "spans array<struct<kind string, start long, end long, score double, match_start long>>"
)


class Span(NamedTuple):
    """A secret's code point range, ``[start, end)``. Only learned spans have a ``score``.

    ``match_start`` is the offset of the full match, which for an assignment starts at the keyword.
    """

    kind: str
    start: int
    end: int
    score: float | None
    match_start: int


@dataclass(frozen=True)
class TokenFormatModel:
    """Automata for credentials (by kind) and ordinary tokens (by length), and candidate regexes."""

    secret: dict[str, Automaton]
    ordinary: dict[int, Automaton]
    shapes: tuple[re.Pattern, ...]

    def score(self, token: str) -> float:
        """Return the log-likelihood ratio of the token as a credential versus an ordinary token."""
        secret_log_likelihood = max(
            (automaton.log_likelihood(token) for automaton in self.secret.values()),
            default=float("-inf"),
        )
        length_class = max(
            (length for length in self.ordinary if length <= len(token)),
            default=min(self.ordinary),
        )
        return secret_log_likelihood - self.ordinary[length_class].log_likelihood(
            token, _UNSEEN_LOG_PROB
        )


def label_tokens(docs: DataFrame) -> DataFrame:
    """Return (kind, token) rows for pattern matches, labelling other candidates ``ordinary``."""

    def label_batch(
        candidate_patterns: tuple[re.Pattern, ...], batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        tokens = set()
        for text, spans in _find_pattern_spans(batch["text"]):
            tokens.update((span.kind, text[span.start : span.end]) for span in spans)
            for pattern in candidate_patterns:
                tokens.update(
                    (ORDINARY, match[0])
                    for match in _find_candidates(text, spans, pattern)
                )
        rows = pa.array(
            list(tokens), pa.struct({"kind": pa.string(), "token": pa.string()})
        )
        return pa.RecordBatch.from_struct_array(rows)

    texts = docs.select(F.col("text").cast("string"))
    credentials = corpus.map_arrow_slices(
        texts, partial(label_batch, ()), _LABELLED_SCHEMA
    )
    return corpus.map_arrow_slices(
        texts,
        partial(label_batch, _build_candidate_patterns(credentials)),
        _LABELLED_SCHEMA,
    )


def learn_formats(
    labelled_tokens: DataFrame,
    examples_per_kind: int = EXAMPLES_PER_KIND,
    chars_per_kind: int = CHARS_PER_KIND,
) -> TokenFormatModel | None:
    """Train a model on (kind, token) rows, such as :func:`label_tokens` output or a vault export.

    Each kind's distinct tokens are sampled in ascending hash order, up to ``examples_per_kind``
    tokens and ``chars_per_kind`` total characters. Ordinary tokens are stratified into three length
    classes. Returns None if there are no ordinary tokens to use as a baseline.
    """
    length_class = F.greatest(
        *(F.when(F.length("token") >= length, length) for length in _LENGTH_CLASSES)
    )
    sample_window = Window.partitionBy("kind", "start").orderBy(
        F.xxhash64("token"), "token"
    )
    with temporary_tables(labelled_tokens.sparkSession):
        tokens = corpus.stored(
            labelled_tokens.select("kind", "token").dropna().distinct()
        )
        candidate_patterns = _build_candidate_patterns(
            tokens.filter(F.col("kind") != ORDINARY)
        )
        sample = collect_metadata(
            tokens.filter(F.length("token") <= chars_per_kind)
            .withColumn("start", F.when(F.col("kind") == ORDINARY, length_class))
            .withColumn("rank", F.row_number().over(sample_window))
            .filter(F.col("rank") <= examples_per_kind)
            .withColumn("chars", F.sum(F.length("token")).over(sample_window))
            .filter(F.col("chars") <= chars_per_kind),
            "examples",
        )
    examples = {}
    for row in sample:
        examples.setdefault((row.kind, row.start), []).append(row.token)
    automata = {key: learn_automaton(tokens) for key, tokens in examples.items()}
    secret = {
        kind: automaton for (kind, _), automaton in automata.items() if kind != ORDINARY
    }
    ordinary = {
        length: automaton
        for (kind, length), automaton in automata.items()
        if kind == ORDINARY
    }
    return TokenFormatModel(secret, ordinary, candidate_patterns) if ordinary else None


def scan_secrets(
    docs: DataFrame, model: TokenFormatModel | None, min_score: float = 10.0
) -> DataFrame:
    """Return each row's doc_id and secret ``spans``, sorted by start, then in ``PATTERNS`` order.

    Each pattern's matches are leftmost and non-overlapping. Candidates are runs of letters, digits,
    ``+/_-`` and any other characters seen in the labelled credentials, excluding runs that overlap
    a match. Their minimum length is that of the shortest credential, capped at 16. A candidate
    whose :meth:`TokenFormatModel.score` is at least ``min_score`` becomes a ``learned`` span;
    otherwise its sub-tokens are scored too. A null text has no spans. Duplicate rows and rows with
    null ids are preserved.
    """

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans_per_doc = []
        for text, spans in _find_pattern_spans(batch["text"]):
            for pattern in model.shapes if model else ():
                spans += [
                    Span(LEARNED, *match.span(), score, match.start())
                    for match in _find_candidates(text, spans, pattern)
                    if (score := model.score(match[0])) >= min_score
                ]
            spans_per_doc.append(sorted(spans, key=lambda span: span.start))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "spans": pa.array(spans_per_doc, pa.list_(_SPAN_TYPE)),
            }
        )

    return corpus.map_arrow_slices(
        docs.select(*corpus.id_and_text()), scan_batch, _SCAN_SCHEMA
    )


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text and its matched spans, prefiltering with Arrow's much faster regex engine."""
    texts = texts.fill_null("")
    has_match = {
        kind: pc.match_substring_regex(texts, pattern).to_pylist()
        for kind, (pattern, _) in PATTERNS.items()
    }
    for row, text in enumerate(texts.to_pylist()):
        spans = [
            Span(kind, *match.span(match.lastindex), None, match.start())
            for kind, (_, min_length) in PATTERNS.items()
            if has_match[kind][row]
            for match in _COMPILED_PATTERNS[kind].finditer(text)
            if len(match[match.lastindex]) >= min_length
        ]
        yield text, spans


def _build_candidate_patterns(credentials: DataFrame) -> tuple[re.Pattern, ...]:
    """Build the regexes for candidate tokens, from broadest to narrowest.

    They match full tokens, values without ``name=`` or a trailing full stop, and plain sub-tokens.
    """
    token_symbols = F.array_distinct(
        F.regexp_extract_all("token", F.lit(f"[^{_PLAIN_TOKEN_CHARS}]"), 0)
    )
    token_stats = credentials.select(
        F.length("token").alias("chars"), F.explode_outer(token_symbols)
    )
    shortest, symbols = (
        token_stats.filter("chars > 0")
        .agg(F.min("chars"), F.collect_set("col"))
        .first()
    )
    min_length = min(shortest or _LONG_TOKEN_CHARS, _LONG_TOKEN_CHARS)
    plain = f"[{_PLAIN_TOKEN_CHARS}]"
    extended = f"[{_PLAIN_TOKEN_CHARS}{re.escape(''.join(sorted(symbols)))}]"
    inner = f"[{_PLAIN_TOKEN_CHARS}{re.escape(''.join(sorted(set(symbols) - {'='})))}]"
    token_pattern, subtoken_pattern = (
        f"(?<!{char_class}){char_class}{{{min_length},}}"
        for char_class in (extended, plain)
    )
    value_pattern = f"(?<!{plain})(?={extended}{{{min_length}}}){plain}(?:{inner}*{plain})?(?:=++(?!{plain}))?"
    return tuple(
        map(
            re.compile,
            (
                (token_pattern, value_pattern, subtoken_pattern)
                if symbols
                else (subtoken_pattern,)
            ),
        )
    )


def _find_candidates(
    text: str, known_spans: list[Span], pattern: re.Pattern
) -> Iterator[re.Match]:
    span_mask = bytearray(len(text) if known_spans else 0)
    for span in known_spans:
        span_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return (
        match
        for match in pattern.finditer(text)
        if span_mask.find(1, *match.span()) < 0
    )
