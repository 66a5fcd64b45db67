"""Byte or word spans, stored as an array column in DataFrames and as flat NumPy arrays within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import is_run_start, owners, sizes_to_offsets
from shelfcast.llm.texts import (
    DOC_KEY_COLUMNS,
    address,
    unflatten_bytes,
    flatten_bytes,
    unused_column_name,
)

SPAN_LIST_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
TEXT_SPANS_SCHEMA = f"id BIGINT, tag BIGINT, spans {SPAN_LIST_TYPE}"


class Spans(NamedTuple):
    """Half-open intervals over concatenated texts delimited by ``offsets``. Each lies within a single text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(
        cls, lists: pa.Array, offsets: np.ndarray, extend: int = 0
    ) -> "Spans":
        """Build spans from one list per text, treating null as empty and adding ``extend`` to each end."""
        text_starts = np.repeat(
            offsets[:-1], pc.list_value_length(lists).fill_null(0).to_numpy()
        )
        starts, ends = (
            field.to_numpy() + text_starts for field in lists.flatten().flatten()
        )
        return cls(starts, ends + extend, offsets).merged()

    def to_lists(self) -> pa.Array:
        """Return one list of merged spans per text, with positions relative to the start of that text."""
        starts, ends, offsets = self.merged()
        text_starts = offsets[owners(starts, offsets)]
        fields = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets).astype(np.int32), fields
        )

    def merged(self) -> "Spans":
        """Sort the spans and merge overlapping or adjacent ones within each text."""
        order = np.argsort(self.starts, kind="stable")
        starts = self.starts[order]
        ends = np.maximum.accumulate(self.ends[order])
        is_start = is_run_start(owners(starts, self.offsets))
        is_start[1:] |= starts[1:] > ends[:-1]
        return Spans(starts[is_start], ends[np.roll(is_start, -1)], self.offsets)

    def mask(self) -> np.ndarray:
        """Return a boolean mask of the positions covered by a span."""
        starts, ends, offsets = self.merged()
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
        )
        return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)

    def totals(self) -> np.ndarray:
        """Return the number of covered positions in each text."""
        starts, ends, offsets = self.merged()
        return np.diff(
            sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
        )

    def cut_from(self, texts: pa.Array) -> pa.Array:
        """Return the texts with these byte spans removed."""
        remaining_bytes = flatten_bytes(texts)[0][~self.mask()]
        return unflatten_bytes(
            remaining_bytes, self.offsets - sizes_to_offsets(self.totals())
        ).cast(pa.binary())


def build_span_table(ids: np.ndarray, tags: np.ndarray, **spans: Spans) -> pa.Table:
    """Build a table of document keys and span lists, omitting texts that have no spans."""
    span_columns = {
        name: column_spans.to_lists() for name, column_spans in spans.items()
    }
    counts = sum(
        pc.list_value_length(column).to_numpy() for column in span_columns.values()
    )
    return pa.table({"id": ids, "tag": tags, **span_columns}).filter(counts > 0)


def with_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Left join ``spans`` on the document key as ``output_col``, which is null for unmatched documents."""
    join_key = unused_column_name(docs, "address")
    keyed_spans = spans.select(
        F.struct(*DOC_KEY_COLUMNS).alias(join_key), F.col("spans").alias(output_col)
    )
    return docs.join(keyed_spans, F.struct(*address()) == F.col(join_key), "left").drop(
        join_key
    )
