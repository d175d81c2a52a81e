"""Find, redact and format the text spans reported by the PII and secret scanners."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, concat_ws, length, transform
from pyspark.sql.pandas.types import from_arrow_type

from tapewise.llm.batches import apply_to_texts, to_python_list
from tapewise.llm.documents import sanitize_text

# Offsets are zero-based, in code points, and end-exclusive. A base span comes from a fixed rule, not from a model.
SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "is_base": pa.bool_()}
)
Span = tuple[str, int, int, bool]


def find_in_text(
    find: Callable[[str], Iterable], element_type: pa.DataType, hint: str
) -> Column:
    """Return an array column of the matches that ``find`` yields for each ``text``.

    ``hint`` is an RE2 prefilter that must match every text with a result. Other texts skip the slower search.
    """

    def search(texts: pa.Array) -> pa.Array:
        matches = [[]] * len(texts)
        for row_index, text in _prefilter_texts(texts, hint):
            matches[row_index] = list(find(text))
        return pa.array(matches, pa.list_(element_type))

    return apply_to_texts(
        search, sanitize_text(), from_arrow_type(pa.list_(element_type)).simpleString()
    )


def redact_spans(
    docs: DataFrame, find: Callable[[str], Iterable[Span]], hint: str
) -> DataFrame:
    """Replace each span in ``text`` with a ``[KIND]`` placeholder, and update ``n_chars`` if present.

    Overlapping spans are merged. Rows without spans are unchanged.
    """
    redacted = apply_to_texts(
        partial(_redact_or_null, find, hint), sanitize_text(), "string"
    )
    updates = {"text": redacted, "n_chars": length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(new_value, name)
            for name, new_value in updates.items()
            if name in docs.columns
        }
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _redact_or_null(
    find: Callable[[str], Iterable[Span]], hint: str, texts: pa.Array
) -> pa.Array:
    redacted = [None] * len(texts)
    for row_index, text in _prefilter_texts(texts, hint):
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(find(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        if parts:
            redacted[row_index] = "".join(parts) + text[cursor:]
    return pa.array(redacted, pa.string())


def _prefilter_texts(texts: pa.Array, hint: str) -> Iterator[tuple[int, str]]:
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, hint))
    return zip(to_python_list(row_indices), to_python_list(texts.take(row_indices)))
