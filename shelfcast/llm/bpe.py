"""Vectorised byte-level BPE encoding and decoding with NumPy.

A regex pre-tokenises each text into pieces, which are bucketed by length and padded into matrices of token
ids. Each iteration merges the leftmost lowest-rank pair in every row, compacts the matrix by one column,
and looks up each row's two new pairs in a hash table. A row is finished once it has no mergeable pair.
"""

import base64
import heapq
import json
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import HashTable, sizes_to_offsets
from shelfcast.llm.cluster import prepare_workers
from shelfcast.llm.texts import (
    unflatten_bytes,
    chunks,
    flatten_bytes,
    is_space,
    valid_utf8_text,
)
from shelfcast.settings import require

# The GPT-2 pre-tokenisation pattern, which most byte-level vocabularies use.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookup table of the bytes that can start a UTF-8 whitespace character.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Bytes that tokenizer.json stores unchanged. All others are mapped to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

MATRIX_WIDTHS = (2, 4, 6, 8, 10, 12, 14, 16, 20, 24, 32, 48, 64, 128, 256, 512, 1024)
PADDING, NO_RANK = -1, np.iinfo(np.int32).max
# Repeated words are encoded once per chunk, so larger chunks are faster.
CHUNK_BYTES = 4 * 2**20


class BytePairCodec:
    """Byte-level BPE tokenizer. Special tokens are never emitted; their text is encoded as ordinary text.

    ``tokens`` holds the bytes of each token id. ``ranks`` maps a pair of ids to its merge rank, and
    ``merged_ids`` maps a rank to the resulting id. With ``whole_pieces``, a piece that is already in the
    vocabulary is emitted as a single token without applying merges.
    """

    def __init__(
        self,
        tokens: Sequence[bytes | None],
        ranks: Mapping[tuple[int, int], int],
        merged_ids: Sequence[int],
        pattern: str = PRETOKENIZE_PATTERN,
        whole_pieces: bool = False,
    ) -> None:
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        require(
            all(bytes([byte]) in vocab for byte in range(256)),
            "every byte must be a token",
        )
        require(
            not regex.compile(pattern).groups,
            "the pattern must have no capturing groups",
        )
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array(
            [vocab[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = HashTable(
            _pair_keys(*np.array(list(ranks), np.int32).reshape(-1, 2).T)
        )
        self._ranks = np.array([*ranks.values(), NO_RANK], np.int32)
        self._merged = np.array(merged_ids, np.int32)
        self._pattern = pattern
        self._whole_pieces = whole_pieces

    @classmethod
    def from_ranks(
        cls, content: str, pattern: str = PRETOKENIZE_PATTERN
    ) -> "BytePairCodec":
        """Parse a ``.tiktoken`` file. A pair's rank is the id of the token formed by concatenating it."""
        lines = filter(None, map(str.split, content.splitlines()))
        vocab = {base64.b64decode(token): int(rank) for token, rank in lines}
        ranks = {
            (vocab[token[:split_at]], vocab[token[split_at:]]): rank
            for token, rank in vocab.items()
            for split_at in range(1, len(token))
            if token[:split_at] in vocab and token[split_at:] in vocab
        }
        tokens = _tokens_by_id(vocab)
        return cls(tokens, ranks, range(len(tokens)), pattern, whole_pieces=True)

    @classmethod
    def from_json(cls, content: str) -> "BytePairCodec":
        """Parse a plain byte-level BPE in the ``tokenizer.json`` format, which lists merges by rank."""
        config = json.loads(content)
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        require(
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            ),
            "only a byte-level BPE without normalisation, prefixes or dropout is supported",
        )
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = dict(enumerate(non_printable, 256))
        vocab = model["vocab"]
        tokens = _tokens_by_id(
            {
                token.translate(byte_decoder).encode("latin-1"): token_id
                for token, token_id in vocab.items()
            }
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        merged_ids = [vocab[left + right] for left, right in merges]
        return cls(
            tokens, ranks, merged_ids, whole_pieces=model.get("ignore_merges", False)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, returning a flat array of token ids and each text's offset into it."""
        data, offsets = flatten_bytes(texts)
        word_offsets = self._safe_cuts(data, offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        pieces = self._split(words.dictionary.view(pa.large_string()))
        unique_pieces = pieces.flatten().cast(pa.large_binary()).dictionary_encode()

        # Represent id lists as binary values of four bytes per id, which Arrow copies fastest.
        ids, byte_offsets = flatten_bytes(
            self._encode_pieces(unique_pieces.dictionary).take(unique_pieces.indices)
        )
        ids, byte_offsets = flatten_bytes(
            unflatten_bytes(ids, byte_offsets[pieces.offsets]).take(words.indices)
        )
        return (
            ids.view(np.int32),
            byte_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids to bytes. Raises an error for an out-of-vocabulary id."""
        tokens = self._tokens.take(ids)
        require(not tokens.null_count, "an id has no token")
        data, byte_offsets = flatten_bytes(tokens)
        return unflatten_bytes(data, byte_offsets[offsets]).cast(pa.binary())

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which texts can be split into words without changing their pieces.

        With the default pattern, a piece always ends after a run of letters, and always starts at the last
        whitespace before a non-whitespace character. With any other pattern, texts are not split.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern == PRETOKENIZE_PATTERN:
            is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            space_positions = np.flatnonzero((is_space(data) & ~is_boundary[:-1])[:-1])
            is_boundary[space_positions] = ~IS_WHITESPACE_LEAD_BYTE[
                data[1:][space_positions]
            ]
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _split(self, words: pa.Array) -> pa.Array:
        """Split each word into a list of pieces. Most words are a single piece and skip the Python regex."""
        is_single = np.asarray(pc.match_substring_regex(words, r"^ ?\pL+$")) & (
            self._pattern == PRETOKENIZE_PATTERN
        )
        singletons = pa.LargeListArray.from_arrays(np.arange(len(words) + 1), words)
        words_to_split = words.filter(~is_single).to_numpy(zero_copy_only=False)
        split_words = pa.array(
            map(regex.compile(self._pattern).findall, words_to_split), singletons.type
        )
        indices = np.where(
            is_single, np.arange(len(words)), len(words) + np.cumsum(~is_single) - 1
        )
        return pa.concat_arrays([singletons, split_words]).take(indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pieces)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        ids = self._byte_ids[data]
        if self._whole_pieces:
            piece_ids = pc.index_in(pieces, self._tokens).fill_null(PADDING).to_numpy()
            in_vocab = np.flatnonzero(piece_ids != PADDING)
            ids[starts[in_vocab]], lengths[in_vocab] = piece_ids[in_vocab], 1

        # Each piece's token ids are written within that piece's original byte range.
        result = np.full(len(ids), PADDING, np.int32)
        buckets = np.searchsorted(MATRIX_WIDTHS, lengths)
        for bucket in np.flatnonzero(np.bincount(buckets)):
            rows = np.flatnonzero(buckets == bucket)
            merge_fn = (
                self._merge_rows if bucket < len(MATRIX_WIDTHS) else self._merge_singly
            )
            merge_fn(ids, starts[rows], lengths[rows], result)
        is_token = result != PADDING
        return unflatten_bytes(
            result[is_token], 4 * sizes_to_offsets(is_token)[offsets]
        )

    def _merge_rows(
        self,
        input_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        result: np.ndarray,
    ) -> None:
        """Apply merges to a matrix of pieces. Padding on both sides gives every pair two neighbours."""
        columns = np.arange(-1, lengths.max() + 1)
        in_bounds = (columns >= 0) & (columns < lengths[:, None])
        ids = np.where(
            in_bounds,
            input_ids.take(starts[:, None] + columns, mode="clip"),
            np.int32(PADDING),
        )
        ranks = self._rank(ids.ravel(), np.roll(ids.ravel(), -1)).reshape(ids.shape)
        while len(ids):
            width = ids.shape[1]
            merge_positions = ranks.argmin(axis=1) + np.arange(0, ids.size, width)
            min_ranks = ranks.ravel()[merge_positions]
            is_active = min_ranks != NO_RANK
            finished = ids[~is_active]
            row, column = np.nonzero(finished != PADDING)
            result[starts[~is_active][row] + column - 1] = finished[row, column]

            keep_mask = np.repeat(is_active, width)
            keep_mask[merge_positions + 1] = False
            ids = ids.ravel()[keep_mask]
            ranks = ranks.ravel()[keep_mask]
            starts = starts[is_active]
            merge_positions = merge_positions[is_active] % width + np.arange(
                0, len(ids), width - 1
            )
            ids[merge_positions] = merged_ids = self._merged[min_ranks[is_active]]
            ranks[merge_positions - 1] = self._rank(
                ids[merge_positions - 1], merged_ids
            )
            ranks[merge_positions] = self._rank(merged_ids, ids[merge_positions + 1])
            ids = ids.reshape(-1, width - 1)
            ranks = ranks.reshape(-1, width - 1)

    def _merge_singly(
        self,
        input_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        result: np.ndarray,
    ) -> None:
        """Apply the same merges per piece with a heap, as the matrix method is quadratic in piece length."""
        for start, length in zip(starts, lengths):
            ids = np.pad(input_ids[start : start + length], 1, constant_values=PADDING)
            ranks = [*self._rank(ids[:-1], ids[1:]).tolist(), NO_RANK]
            prev_pos = list(range(-1, length + 1))
            next_pos = list(range(1, length + 3))
            heap = sorted((rank, left) for left, rank in enumerate(ranks))
            while heap[0][0] != NO_RANK:
                rank, left = heapq.heappop(heap)
                if rank != ranks[left]:
                    continue
                right = next_pos[left]
                ids[left], ids[right], ranks[right] = (
                    self._merged[rank],
                    PADDING,
                    NO_RANK,
                )
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                window = ids[[prev_pos[left], left, next_pos[left]]]
                for pos, rank in zip(
                    (prev_pos[left], left), self._rank(window[:2], window[1:]).tolist()
                ):
                    ranks[pos] = rank
                    heapq.heappush(heap, (rank, pos))
            result[start : start + length] = ids[1:-1]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.find(_pair_keys(left, right))]


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenise each document, returning ``doc_id`` and ``ids``. Null or empty text yields an empty list.

    With ``round_trip``, the ids are also decoded in the same pass into the binary column ``decoded``.
    """
    prepare_workers(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, CHUNK_BYTES):
            ids, offsets = codec.encode(chunk["text"])
            extra_columns = (
                {"decoded": codec.decode(ids, offsets)} if round_trip else {}
            )
            id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": id_lists, **extra_columns}
            )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    schema = "doc_id BIGINT, ids ARRAY<INT>" + (
        ", decoded BINARY" if round_trip else ""
    )
    return texts_df.mapInArrow(encode_batches, schema)


def decode_documents(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``ids`` into the binary column ``decoded``. A null list is treated as empty."""
    prepare_workers(df.sparkSession)

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return codec.decode(id_lists.flatten().to_numpy(), offsets)

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")("ids"))


def _tokens_by_id(vocab: Mapping[bytes, int]) -> list[bytes | None]:
    id_to_token = {token_id: token for token, token_id in vocab.items()}
    return [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.column_stack([left, right]).view(np.int64).ravel()
