"""Language identification using hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1 values. An n-gram *binds* its letters: each vector is
rotated by its offset from the end of the n-gram, and the results are multiplied element-wise. A text's
profile *bundles* (sums) all its n-grams, and a language's prototype bundles all its training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import combine
from shelfcast.llm.cluster import prepare_workers
from shelfcast.llm.texts import (
    chunked_column,
    chunks,
    valid_utf8_text,
    with_struct_fields,
)
from shelfcast.settings import require

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Approximate text length at which a profile is half language signal and half noise.
SHORT_TEXT_CHARS = 400
# Similarities within this tolerance are ties: matrix multiplication may round identical columns differently.
TIE_TOLERANCE = 1e-12

# Number of letter vectors, to which code points are mapped by modulo. Vector 0 is the word separator.
ALPHABET_SIZE = 2**12
# Limit the size of each task's matrices: texts by distinct n-grams, and n-grams by dimensions.
CHUNK_BYTES, CHUNK_TEXTS, TILE = 2**18, 128, 512


@dataclass(frozen=True)
class ProfileSettings:
    """Text encoding settings. Unrelated texts have a cosine similarity of about 1 / sqrt(``dimensions``)."""

    dimensions: int = 2048
    n: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        require(
            self.dimensions > 0 and self.dimensions % 64 == 0,
            "dimensions come in multiples of 64",
        )
        require(1 <= self.n <= 5, "an n-gram has one to five letters")

    def bundle(
        self, texts: pa.Array, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the profile of each group of texts and whether it contains a letter. Group ids start at 0."""
        padded = [f" {text.lower()} " for text in texts.to_pylist()]
        letters = _letter_index_table().take(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        text_idx = np.repeat(
            np.arange(len(padded), dtype=np.int32), list(map(len, padded))
        )
        keep_mask = letters > 0
        keep_mask[1:] |= keep_mask[:-1] | (text_idx[1:] != text_idx[:-1])
        keep_mask[0] = True
        letters = letters[keep_mask]
        text_idx = text_idx[keep_mask]
        has_letter = np.bincount(group_ids, np.bincount(text_idx) > 1) > 0

        n_windows = max(len(letters) - self.n + 1, 0)
        ngrams = np.zeros(n_windows, np.int64)
        for offset in range(self.n):
            ngrams = ngrams * ALPHABET_SIZE + letters[offset : offset + n_windows]
        within_text = text_idx[:n_windows] == text_idx[self.n - 1 :]
        encoded = pc.dictionary_encode(ngrams[within_text])
        ngrams = encoded.dictionary.to_numpy()
        shape = (len(has_letter), len(encoded.dictionary))
        flat_idx = (group_ids * len(ngrams)).take(
            text_idx[:n_windows][within_text]
        ) + encoded.indices.to_numpy()
        counts = np.bincount(flat_idx, minlength=shape[0] * shape[1]).reshape(shape)

        exact_dtype = np.float32 if n_windows < 2**24 else np.float64
        negative_counts = np.zeros((shape[0], self.dimensions), exact_dtype)
        for start in range(0, len(ngrams), TILE):
            tile = slice(start, start + TILE)
            negative_counts += counts[:, tile].astype(exact_dtype) @ self._bind(
                ngrams[tile]
            ).astype(exact_dtype)
        return (
            counts.sum(axis=1, keepdims=True) - 2 * negative_counts.astype(np.int64),
            has_letter,
        )

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bit mask of the -1 entries in each n-gram's vector. In this encoding, multiplication is XOR."""
        packed_bits = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for vectors in _rotated_letter_vectors(self):
            ngrams, letters = np.divmod(ngrams, ALPHABET_SIZE)
            packed_bits ^= vectors[letters]
        return np.unpackbits(packed_bits, axis=1)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Fitted language identifier holding the sorted language labels and one prototype per language."""

    profiles: ProfileSettings
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the language most similar to the full text, and ``score``, its cosine similarity.

        Only ``text`` is read. Negative similarities are clipped to 0, and ties go to the first language.
        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        prepare_workers(docs.sparkSession)
        return with_struct_fields(docs, self._prediction())

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Filter to rows whose text contains letters and is similar enough to a known language.

        Long texts must reach ``min_score``. Short texts contain too few of their language's n-grams to do
        so, so the threshold scales down with the square root of the length, as the cosine similarity of
        ordinary prose does. Rows are returned unchanged.
        """
        prepare_workers(docs.sparkSession)
        prediction = self._prediction()
        length = F.length("text")
        threshold = min_score * F.sqrt(length / (length + SHORT_TEXT_CHARS))
        return docs.where(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= threshold)
        )

    def _prediction(self) -> Column:
        return chunked_column(
            self._predict,
            "lang_pred STRING, score DOUBLE",
            CHUNK_BYTES,
            text=valid_utf8_text(),
        )

    def _predict(self, chunk: pa.RecordBatch) -> pa.Array:
        starts = range(0, len(chunk), CHUNK_TEXTS)
        return pa.concat_arrays(
            [self._nearest(chunk["text"].slice(start, CHUNK_TEXTS)) for start in starts]
        )

    def _nearest(self, texts: pa.Array) -> pa.Array:
        profiles, has_letter = self.profiles.bundle(texts, np.arange(len(texts)))
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            cosines = (
                _l2_normalize(profiles[has_letter]) @ _l2_normalize(self.prototypes).T
            )
            best = cosines.max(axis=1)
            languages[has_letter] = np.take(
                self.languages,
                (cosines >= best[:, None] - TIE_TOLERANCE).argmax(axis=1),
            )
            scores[has_letter] = best.clip(0, 1)
        return pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame, profiles: ProfileSettings = ProfileSettings()
) -> LanguageModel:
    """Fit one prototype per ``lang`` by bundling the full ``text`` of its rows.

    Rows with no language or no letters are ignored, and duplicate rows count each time. The sums are
    integers, so the model does not depend on partitioning. At most ``MAX_LANGUAGES`` languages are allowed.
    """
    prepare_workers(docs.sparkSession)

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for chunk in chunks(batches, CHUNK_BYTES):
            languages = chunk["lang"].dictionary_encode()
            require(
                max(len(sums), len(languages.dictionary)) <= MAX_LANGUAGES,
                "there are too many languages",
            )
            bundled = profiles.bundle(
                chunk["text"], languages.indices.to_numpy().astype(np.int64)
            )
            for language, profile, has_letter in zip(
                languages.dictionary.to_pylist(), *bundled
            ):
                if has_letter:
                    sums[language] = sums.get(language, 0) + profile
        if sums:
            yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})

    labelled = docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    ).dropna()
    rows = (
        labelled.mapInArrow(
            sum_partition_profiles, "lang STRING, profile ARRAY<BIGINT>"
        )
        .select("lang", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "prototype"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    require(len(rows) <= MAX_LANGUAGES, "there are too many languages")
    prototypes = np.array([row.prototype for row in rows], np.int64).reshape(
        -1, profiles.dimensions
    )
    return LanguageModel(profiles, tuple(row.lang for row in rows), prototypes)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)


@cache
def _letter_index_table() -> np.ndarray:
    """Return a lookup table from code point to letter vector index."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")),
        code_points % (ALPHABET_SIZE - 1) + 1,
        0,
    ).astype(np.int16)


@cache
def _rotated_letter_vectors(profiles: ProfileSettings) -> list[np.ndarray]:
    """Return the bit-packed letter vectors for each rotation from 0 to n - 1."""
    hashes = combine(
        np.arange(ALPHABET_SIZE * profiles.dimensions // 64), profiles.seed
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(ALPHABET_SIZE, -1)
    return [
        np.packbits(np.roll(bits, shift, axis=1), axis=1) for shift in range(profiles.n)
    ]
