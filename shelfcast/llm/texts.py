"""Document keys and helpers for processing text as flat arrays of bytes or words."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import combine, segment_indices, mix_hash

# Document IDs may be null or duplicated. Rows with the same key have the same ID and the same text.
DOC_KEY_COLUMNS = ["id", "tag"]
MAX_DOC_ID = 2**63 - 1

CHUNK_BYTES = 2**20
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
).view(np.int64)


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by the Unicode replacement character."""
    return F.make_valid_utf8(text_or_empty(col_name))


def address() -> list[Column]:
    """Return the document key columns: ``id`` and ``tag``, a hash of the text."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return [doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("tag")]


def digest(content: Column) -> Column:
    """Return a 128-bit hash as a struct with the same fields as a document key."""
    return F.struct(
        F.xxhash64(F.lit(1), content).alias("id"), F.xxhash64(content).alias("tag")
    )


def to_keyed_bytes(docs_df: DataFrame) -> DataFrame:
    """Select each document's key and its text as UTF-8 bytes."""
    return docs_df.select(*address(), text_or_empty().cast("binary").alias("text"))


def total_bytes(texts_df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Zero-copy inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows with at most ``max_bytes`` of text, or a single oversized row."""
    for batch in batches:
        offsets = flatten_bytes(batch["text"])[1]
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def chunked_column(
    func: Callable[[pa.RecordBatch], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
    **inputs: Column
) -> Column:
    """Apply ``func`` chunk by chunk as an Arrow UDF over the named inputs, which must include ``text``."""
    input_names = list(inputs)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), input_names)
        return pa.concat_arrays([func(chunk) for chunk in chunks([batch], max_bytes)])

    return F.arrow_udf(apply_in_chunks, return_type)(*inputs.values())


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words(NamedTuple):
    """Tokenized texts: each word's start and end in ``data``, and each text's offset into the word arrays."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_delimiter: Callable[[np.ndarray], np.ndarray] = is_space,
    ) -> "Words":
        """Split texts into words at the bytes matched by ``is_delimiter``."""
        data, offsets = flatten_bytes(texts)
        in_word = ~is_delimiter(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(np.pad(data, (0, 8)), starts, ends, np.searchsorted(starts, offsets))

    def heads(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes (at most eight) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, length))

    def hashes(self) -> np.ndarray:
        """Return a hash of each full word."""
        lengths = self.ends - self.starts
        sums = mix_hash(self.heads(8)) + lengths
        long_words = np.flatnonzero(lengths > 8)
        word_idx, tail_idx = segment_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        byte_offsets = 8 * (tail_idx + 1)
        tails = self._read(
            self.starts[word_idx] + byte_offsets,
            np.minimum(lengths[word_idx] - byte_offsets, 8),
        )
        np.add.at(sums, word_idx, combine(byte_offsets, tails))
        return mix_hash(sums)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``length`` words within a text."""
        text_idx, position = segment_indices(
            np.maximum(np.diff(self.offsets) - length + 1, 0)
        )
        return text_idx, self.offsets[text_idx] + position

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        return unaligned_view[starts] & LOW_BYTE_MASKS[lengths]
