"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a logistic regression over a text's terms and the probabilities of all earlier
categories. Training uses out-of-fold probabilities, so later models learn how reliable the earlier ones
are on unseen data. A *term* is a whole word or a word prefix.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    HashTable,
    mix_hash,
    is_run_start,
    owners,
    argsort_columns,
)
from shelfcast.llm.cluster import prepare_workers, store
from shelfcast.llm.logistic import SparseRows, fit_logistic, sigmoid
from shelfcast.llm.texts import (
    Words,
    chunked_column,
    chunks,
    valid_utf8_text,
    text_or_empty,
    with_struct_fields,
)
from shelfcast.settings import require
from shelfcast.sources.folders import scratch_folder

TOXIC, UNLISTED = "toxic", "unlisted"
# English keywords that ``with_category_labels`` uses to assign toxic texts to categories.
CATEGORY_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

STEM_LENGTHS = (4, 5, 6, 7, 8)
IS_SEPARATOR = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
# Term counts of longer texts are normalized to this many words.
SHORT_TEXT_WORDS = 200


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. The chain is fitted on at most ``max_rows`` labelled texts and ``max_terms`` terms.

    Texts are sampled by a hash of their id. A model selects the terms that occur in at least ``min_texts``
    texts of its category, have a mean log term frequency at least ``min_lift`` times as high there as in
    other texts, and have a G statistic of at least ``min_evidence``. Frequencies are length-normalized, so
    an isolated occurrence in a long, non-toxic text has little effect on a term's selection.
    """

    max_rows: int = 20_000
    max_terms: int = 2048
    min_texts: int = 3
    min_lift: float = 8.0
    min_evidence: float = 12.0
    penalty: float = 0.1
    folds: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        require(
            min(self.max_rows, self.max_terms, self.folds - 1) >= 1,
            "a chain needs rows, terms and two folds",
        )
        require(self.penalty > 0, "the penalty must be positive")


class CategoryModel(NamedTuple):
    """One category's logistic regression, with weights for the terms, intercept and earlier probabilities."""

    term_weights: np.ndarray
    chain_weights: np.ndarray

    def probabilities(
        self, term_matrix: SparseRows, chain_features: np.ndarray
    ) -> np.ndarray:
        """Return the predicted probability of the category for each row."""
        return sigmoid(
            term_matrix.times(self.term_weights) + chain_features @ self.chain_weights
        )


@dataclass(frozen=True, eq=False)
class ToxicityChain:
    """A fitted classifier chain: the vocabulary's term hashes and one model per category, in chain order."""

    terms: np.ndarray
    links: Mapping[str, CategoryModel]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``p_<category>`` column with each category's probability for the whole text.

        A null or empty text gets the same scores as a text with no vocabulary terms.
        """
        prepare_workers(docs.sparkSession)
        return with_struct_fields(docs, self._probabilities())

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose probability for the last category is below the threshold. Adds no columns."""
        prepare_workers(docs.sparkSession)
        return docs.where(self._probabilities()[self._columns()[-1]] < threshold)

    def _columns(self) -> list[str]:
        return [f"p_{category}" for category in self.links]

    def _probabilities(self) -> Column:
        def predict(batch: pa.RecordBatch) -> pa.Array:
            term_matrix = _build_term_matrix(batch["text"], self.terms)
            chain_features = np.ones((len(batch), 1))
            for model in self.links.values():
                chain_features = np.column_stack(
                    [chain_features, model.probabilities(term_matrix, chain_features)]
                )
            return pa.StructArray.from_arrays(
                list(chain_features.T[1:]), self._columns()
            )

        schema = ", ".join(f"`{name}` DOUBLE" for name in self._columns())
        return chunked_column(predict, schema, text=valid_utf8_text())


def labelled_sample(
    docs: DataFrame, labels: DataFrame, settings: ChainSettings = ChainSettings()
) -> DataFrame:
    """Sample up to ``max_rows`` documents and return their ``text`` and 0/1 labels.

    ``labels`` must contain only ``doc_id`` and the label columns. Rows with nulls are dropped, and duplicate
    ids are resolved by taking the maximum of each label and of the text.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    max_labels = (F.max(F.col(name).cast("int")).alias(name) for name in label_cols)
    matched_df = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(*max_labels)
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_df = matched_df.orderBy(F.xxhash64("doc_id", F.lit(settings.seed))).limit(
        settings.max_rows
    )
    joined_df = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(sample_df), "doc_id")
    )
    return (
        joined_df.groupBy("doc_id", *label_cols)
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def with_category_labels(
    labelled_df: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_WORDS
) -> DataFrame:
    """Derive per-category labels from ``text`` and a single ``toxic`` label, which ends the chain.

    A toxic text belongs to every category whose keywords it matches, or to ``unlisted`` if it matches none.
    Keywords never mark a text as toxic; they only categorize texts that annotators have labelled toxic.
    """
    is_toxic = F.col(TOXIC) == 1
    matches = {
        name: text_or_empty().rlike(rf"(?i)\b({'|'.join(words)})\b")
        for name, words in keywords.items()
    }
    matches[UNLISTED] = ~reduce(or_, matches.values())
    category_cols = (
        (is_toxic & is_match).cast("int").alias(name)
        for name, is_match in matches.items()
    )
    return labelled_df.select("text", *category_cols, TOXIC)


def fit_chain(
    labelled_df: DataFrame, settings: ChainSettings = ChainSettings()
) -> ToxicityChain:
    """Fit a classifier chain with one model per 0/1 column other than ``text``, in column order.

    Rows with nulls are dropped, and texts are deduplicated by taking the maximum of each label. If a category
    has no positive examples, or the input is empty, its predicted probability is below 0.5 for all texts.
    """
    spark = labelled_df.sparkSession
    categories = [name for name in labelled_df.columns if name != "text"]
    require(bool(categories), "a chain needs at least one label column")
    prepare_workers(spark)
    labels = F.array(*(F.max(F.col(name).cast("int")) for name in categories)).alias(
        "labels"
    )
    text_hash = F.xxhash64("text", F.lit(settings.seed)).alias("lot")
    deduplicated_df = (
        labelled_df.dropna().groupBy(valid_utf8_text().alias("text")).agg(labels)
    )
    with scratch_folder(spark) as folder:
        train_df = store(deduplicated_df.select("*", text_hash), folder)
        vocabulary = _select_candidate_terms(train_df, len(categories), settings)

        def vectorize(batch: pa.RecordBatch) -> pa.Array:
            matrix = _build_term_matrix(batch["text"], vocabulary)
            entries = pa.StructArray.from_arrays(
                [matrix.columns, matrix.values], ["term", "value"]
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(matrix.rows, np.arange(len(batch) + 1)), entries
            )

        entries = chunked_column(
            vectorize, "ARRAY<STRUCT<term: BIGINT, value: DOUBLE>>", text=F.col("text")
        )
        sample = (
            train_df.select("lot", "labels", entries.alias("cells"))
            .toArrow()
            .sort_by("lot")
        )

    entries, labels = (sample[name].combine_chunks() for name in ("cells", "labels"))
    coo_arrays = (
        array.to_numpy()
        for array in (pc.list_parent_indices(entries), *entries.flatten().flatten())
    )
    term_matrix = SparseRows(*coo_arrays, (len(sample), len(vocabulary)))
    labels = labels.flatten().to_numpy().reshape(-1, len(categories))
    models = fit_category_models(
        term_matrix, labels, sample["lot"].to_numpy() % settings.folds, settings
    )
    return ToxicityChain(vocabulary, dict(zip(categories, models)))


def fit_category_models(
    term_matrix: SparseRows,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    settings: ChainSettings,
) -> Iterator[CategoryModel]:
    """Yield one model per label column, each trained on the out-of-fold probabilities of earlier models."""
    chain_features = np.ones((len(labels), 1))
    for label in labels.T:
        yield _fit_category_model(
            term_matrix, chain_features, label, np.ones(len(label), bool), settings
        )
        out_of_fold = np.zeros(len(label))
        for fold in (
            np.unique(fold_ids) if chain_features.shape[1] < labels.shape[1] else ()
        ):
            model = _fit_category_model(
                term_matrix, chain_features, label, fold_ids != fold, settings
            )
            out_of_fold[fold_ids == fold] = model.probabilities(
                term_matrix, chain_features
            )[fold_ids == fold]
        chain_features = np.column_stack([chain_features, out_of_fold])


def _fit_category_model(
    matrix: SparseRows,
    chain_features: np.ndarray,
    label: np.ndarray,
    train_mask: np.ndarray,
    settings: ChainSettings,
) -> CategoryModel:
    """Select terms from the term matrix and fit their weights, using only the rows in ``train_mask``."""
    class_masks = np.stack([train_mask & (label == 1), train_mask & (label != 1)])
    observed = np.stack([matrix.transposed().times(mask) for mask in class_masks])
    class_sizes = class_masks.sum(axis=1, keepdims=True)
    expected = observed.sum(axis=0) * class_sizes / max(train_mask.sum(), 1)
    g_statistic = 2 * (
        observed * np.log(observed.clip(1e-9) / expected.clip(1e-9))
    ).sum(axis=0)
    positive_mean, negative_mean = observed / class_sizes.clip(1)
    is_selected = (g_statistic >= settings.min_evidence) & (
        positive_mean >= settings.min_lift * negative_mean
    )
    is_selected &= (
        np.bincount(matrix.columns, class_masks[0, matrix.rows], matrix.shape[1])
        >= settings.min_texts
    )
    return CategoryModel(
        *fit_logistic(
            matrix.where(is_selected[matrix.columns]),
            chain_features,
            label,
            train_mask,
            settings.penalty,
        )
    )


def _select_candidate_terms(
    df: DataFrame, num_categories: int, settings: ChainSettings
) -> np.ndarray:
    """Return the terms that ``_fit_category_model`` is most likely to select, using distributed counts."""

    def sum_term_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = _tokenize(batch["text"])
            word_idx, terms = map(np.concatenate, zip(*_extract_terms(words)))
            order = argsort_columns(terms, word_idx)
            text_idx, terms = owners(word_idx, words.offsets)[order], terms[order]
            pair_starts = np.flatnonzero(is_run_start(terms, text_idx))
            text_idx, terms, counts = (
                text_idx[pair_starts],
                terms[pair_starts],
                np.diff(pair_starts, append=len(terms)),
            )
            log_tf = _log_term_frequencies(counts, np.diff(words.offsets)[text_idx])
            term_starts = np.flatnonzero(is_run_start(terms))
            labels = (
                batch["labels"].flatten().to_numpy().reshape(len(batch), num_categories)
            )
            sums = (
                np.add.reduceat(log_tf * mask, term_starts)
                for mask in (1, *labels[text_idx].T)
            )
            yield pa.record_batch(
                [terms[term_starts], *sums], ["term", "n", *category_cols]
            )

    category_cols = [f"n{index}" for index in range(num_categories)]
    total, *positive_counts = df.agg(
        F.count("*"), *(F.sum(F.col("labels")[n]) for n in range(num_categories))
    ).first()
    require(
        total <= settings.max_rows,
        "there are more than max_rows labelled texts; draw a labelled_sample",
    )
    sum_cols = ("n", *category_cols)
    counts_df = df.mapInArrow(
        sum_term_frequencies,
        "term BIGINT, " + ", ".join(f"{name} DOUBLE" for name in sum_cols),
    )
    counts_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )

    def g_statistic(positive_tf: Column, prior: float) -> Column:
        negative_tf = F.col("n") - positive_tf
        positive_part, negative_part = (
            F.coalesce(count * F.log(count / (F.col("n") * expected)), F.lit(0))
            for count, expected in ((positive_tf, prior), (negative_tf, 1 - prior))
        )
        return F.when(
            positive_tf / prior >= settings.min_lift / 2 * negative_tf / (1 - prior),
            2 * (positive_part + negative_part),
        )

    priors = {
        name: count / total
        for name, count in zip(category_cols, positive_counts)
        if count and count < total
    }
    max_score = F.greatest(
        F.lit(0),
        F.lit(0),
        *(g_statistic(F.col(name), prior) for name, prior in priors.items()),
    )
    ranked_df = counts_df.where(max_score >= settings.min_evidence / 2).orderBy(
        max_score.desc(), "term"
    )
    return np.array(
        [row.term for row in ranked_df.select("term").take(settings.max_terms)],
        np.int64,
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        IS_SEPARATOR.take,
    )


def _extract_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes, first for whole words and then for each stem length."""
    lengths = words.ends - words.starts
    yield np.arange(len(lengths)), words.hashes()
    for length in STEM_LENGTHS:
        word_idx = np.flatnonzero(lengths >= length)
        yield word_idx, mix_hash(words.heads(length)[word_idx])


def _build_term_matrix(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Build a sparse document-term matrix of log term frequencies over the vocabulary."""
    words = _tokenize(texts)
    term_index = HashTable(vocabulary)
    flat_indices = []
    for word_idx, terms in _extract_terms(words):
        columns = term_index.find(terms)
        flat_indices.append(
            owners(word_idx[columns >= 0], words.offsets) * len(vocabulary)
            + columns[columns >= 0]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(vocabulary), 1))
    values = _log_term_frequencies(counts, np.diff(words.offsets)[rows])
    return SparseRows(rows, columns, values, (len(texts), len(vocabulary)))


def _log_term_frequencies(counts: np.ndarray, words_per_text: np.ndarray) -> np.ndarray:
    """Return ``log2(1 + count)`` of the length-normalized counts, rounded so that their sums are exact."""
    return (
        np.round(
            np.log2(1 + counts * np.minimum(1, SHORT_TEXT_WORDS / words_per_text))
            * 2**16
        )
        / 2**16
    )
