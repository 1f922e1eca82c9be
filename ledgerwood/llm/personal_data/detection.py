"""Train the span model on a corpus and use it to detect and redact PII."""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerwood.llm import arrays
from ledgerwood.llm.documents import sanitize_text, unique_column_name
from ledgerwood.llm.execution import Batches, Columns, map_batches, prepare_workers
from ledgerwood.llm.personal_data.crf import Example, SpanModel
from ledgerwood.llm.personal_data.patterns import ALL_KINDS, Span, find_pattern_spans
from ledgerwood.llm.personal_data.segments import candidates, codes, may_hold_data
from ledgerwood.llm.personal_data.surrogates import generate_synthetic_examples

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_CHUNK_BYTES = 1 << 18
_CONTEXT, _LONGEST_MATCH = 40, 200


def fit_span_model(
    docs: DataFrame,
    labelled: Sequence[Example] = (),
    max_snippets: int = 1000,
    num_synthetic: int = 6000,
    seed: int = 0,
) -> SpanModel:
    """Train a span model with weak supervision, optionally adding `labelled` examples.

    The regexes label snippets from across the corpus, and up to `max_snippets` are sampled by hash.
    Their contexts are reused for synthetic examples in formats the regexes miss. If the corpus is
    empty or has no matches, only the synthetic and `labelled` examples are used.
    """
    snippets = map_batches(
        docs.select(sanitize_text().alias("text")), _snippets, "snippet string"
    )
    sampled = (
        snippets.distinct().orderBy(F.xxhash64("snippet"), "snippet").take(max_snippets)
    )
    examples = [(snippet, find_pattern_spans(snippet)) for (snippet,) in sampled]
    raw_contexts = (
        (text[: spans[0].start], text[spans[0].end :])
        for text, spans in examples
        if spans
    )
    contexts = [
        (left.strip(), right.strip())
        for left, right in raw_contexts
        if not may_hold_data(left + right)
    ]
    return SpanModel.fit(
        [
            *labelled,
            *examples,
            *generate_synthetic_examples(contexts, num_synthetic, seed),
        ]
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return doc_id and the PII `spans` in each row's full text, without a shuffle.

    Each span has a kind, a half-open code point range and a `by_pattern` flag. Spans are sorted by
    kind (email, ip, card, phone, iban, ssn, secret), then start. The model adds spans where no regex
    matched, and for accounts or keys whose digits also match as a card number. Null or empty texts
    have no spans. Null ids and duplicate rows pass through, other columns are ignored, and empty
    input produces empty output.
    """
    return docs.select("doc_id", _detect_spans(docs, model).alias("spans"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in the text with a tag such as <EMAIL>, preserving all columns.

    Overlapping spans are fully redacted and produce one tag each. Null texts stay null.
    """
    spans_col = unique_column_name(docs, "spans")
    sorted_spans = F.array_sort(
        _detect_spans(docs, model), lambda left, right: left.start - right.start
    )
    text = sanitize_text()

    def mask_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(
            text, acc.end + 1, F.greatest(span.start - acc.end, F.lit(0))
        )
        masked = F.concat(
            acc.text, gap_text, F.lit("<"), F.upper(span.kind), F.lit(">")
        )
        return F.struct(
            masked.alias("text"), F.greatest(acc.end, span.end).alias("end")
        )

    masked = F.aggregate(
        spans_col,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        mask_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )
    redacted = F.when(F.size(spans_col) > 0, masked).otherwise(F.col("text"))
    return (
        docs.withColumn(spans_col, sorted_spans)
        .withColumn("text", redacted)
        .drop(spans_col)
    )


def tag_texts(
    texts: Sequence[str], model: SpanModel
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the regex-matched and model-predicted spans for each text."""
    pattern_spans = [
        find_pattern_spans(text) if may_hold_data(text) else None for text in texts
    ]
    model_inputs = [
        (text, () if spans is None else _find_unmatched_candidates(text, spans))
        for text, spans in zip(texts, pattern_spans, strict=True)
    ]
    return [
        sorted(
            [
                *((*span, True) for span in matched or ()),
                *((*span, False) for span in predicted),
            ],
            key=lambda span: (ALL_KINDS.index(span[0]), span[1]),
        )
        for matched, predicted in zip(
            pattern_spans, model.tag(model_inputs), strict=True
        )
    ]


def _find_unmatched_candidates(
    text: str, pattern_spans: Sequence[Span]
) -> set[tuple[int, int]]:
    """Return candidates overlapping no match, plus codes that may match as a card by chance."""

    def drop_overlapping(
        segments: Iterable[tuple[int, int]], spans: Iterable[Span]
    ) -> set[tuple[int, int]]:
        ranges = sorted(span[1:] for span in spans)
        starts = [start for start, _ in ranges]
        max_ends = [0, *accumulate((end for _, end in ranges), max)]
        return {
            (start, end)
            for start, end in segments
            if max_ends[bisect_left(starts, end)] <= start
        }

    unmatched = drop_overlapping(candidates(text), pattern_spans)
    non_card_spans = [span for span in pattern_spans if span.kind != "card"]
    return (
        unmatched
        if len(non_card_spans) == len(pattern_spans)
        else unmatched | drop_overlapping(codes(text), non_card_spans)
    )


def _detect_spans(docs: DataFrame, model: SpanModel) -> Column:
    prepare_workers(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_TYPE))

    @F.arrow_udf(_SPANS_TYPE)
    def personal_data(texts: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_budget(
            np.diff(arrays.to_byte_buffer(texts)[1]), _CHUNK_BYTES
        )
        spans = [
            text_spans
            for chunk in chunks
            for text_spans in tag_texts(texts[chunk].to_pylist(), model)
        ]
        return pa.array(spans, arrow_type)

    return personal_data(sanitize_text())


def _snippets(batches: Batches) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches, "text", 8 * _CHUNK_BYTES):
        snippets = []
        for text in filter(may_hold_data, batch["text"].to_pylist()):
            for _, start, end in find_pattern_spans(text):
                if end - start <= _LONGEST_MATCH:
                    before = re.sub(
                        r"\A\S+(?=\s)", "", text[max(start - _CONTEXT, 0) : start]
                    )
                    after = re.sub(r"(?<=\s)\S+\Z", "", text[end : end + _CONTEXT])
                    snippets.append(before + text[start:end] + after)
        yield {"snippet": snippets}
