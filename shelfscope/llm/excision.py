"""Remove word spans from documents while preserving the spacing of the remaining words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shelfscope.llm.batches import slices_by_bytes, column_to_numpy
from shelfscope.llm.documents import (
    keyed_rows,
    nondeterministic_arrow_udf,
    with_findings,
)
from shelfscope.llm.words import Words


def remove_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``spans`` removed, plus its findings and a ``cut`` struct.

    ``findings`` has one row per affected ``key``. A span is a zero-based, end-exclusive
    ``(start, end)`` word range, and spans may overlap. ``cut`` holds ``n_words``, ``n_removed``
    and, for rows with findings, the remaining ``text``.
    """
    remove_spans_udf = nondeterministic_arrow_udf(
        _remove_spans_from_batch, "text string, n_words long, n_removed long"
    )
    return (
        with_findings(keyed_rows(docs), findings)
        .withColumn("cut", remove_spans_udf("row.text", "spans"))
        .withColumn(
            "row", col("row").withField("text", coalesce("cut.text", "row.text"))
        )
    )


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[chunk], spans[chunk])
            for chunk in slices_by_bytes(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Return total and removed word counts, plus the remaining text for rows that have spans."""
    words = Words(texts)
    cleaned_texts = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(column_to_numpy(spans.is_valid())):
        word_starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
        text_end = words.origins[row + 1] - 1
        segments = []
        byte_offset = words.origins[row]
        prev_end = 0
        for start, end in sorted(
            (span["start"], span["end"]) for span in spans[row].as_py()
        ):
            if end > prev_end:
                segments.append(words.raw[byte_offset : word_starts[start]])
                n_removed[row] += end - max(start, prev_end)
                byte_offset = word_starts[end] if end < len(word_starts) else text_end
                prev_end = end
        cleaned = b"".join([*segments, words.raw[byte_offset:text_end]])
        cleaned_texts[row] = (
            cleaned.rstrip() if prev_end == len(word_starts) else cleaned
        )
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            words.counts,
            n_removed,
        ],
        ["text", "n_words", "n_removed"],
    )
