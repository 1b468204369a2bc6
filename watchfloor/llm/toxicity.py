"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

Some identity terms appear mostly in abusive training examples, so a naive classifier learns to flag
the term itself. To reduce this bias, each labelled text is paired with copies that have its identity
terms swapped, and the loss penalises the difference between their logits. The model is a sparse
logistic regression on words and word prefixes, which act as language-independent stems.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.batches import split_batches_by_size
from watchfloor.llm.columns import select_id_and_text
from watchfloor.llm.paired_logistic import Entries, fit_paired_logistic, sigmoid
from watchfloor.llm.shingles import HASH_BATCH_BYTES, WordBatch

# Terms for demographic groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "straight", "lesbian", "heterosexual", "bisexual", "queer", "homosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("mexican", "american", "chinese", "indian", "german", "nigerian"),
    ("immigrants", "citizens", "refugees", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_STEM_BYTES = range(3, 9)
_COUNT_BATCH_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the toxicity classifier.

    Up to ``max_examples`` labelled documents are sampled by id hash. Spark counts their features and
    selects the ``max_features`` most strongly associated with toxicity; only counts for those features
    are collected to the driver. Each text with an identity term gets up to ``swaps`` counterfactuals,
    and ``pairing`` weights their squared logit differences relative to the log loss.
    """

    max_examples: int = 50_000
    max_features: int = 512
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    swaps: int = 3
    pairing: float = 2.0
    lasso: float = 0.5
    ridge: float = 0.05


class ToxicityModel(NamedTuple):
    """Sorted feature hashes and model weights: one per feature, followed by the text length weight and the bias."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        entries = _build_design_matrix(texts, self.features)
        return sigmoid(
            np.bincount(
                entries.rows, entries.values * self.weights[entries.columns], len(texts)
            )
        )


class CounterfactualGenerator:
    """Generates counterfactual texts by swapping identity terms."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]) -> None:
        self._others = {
            term: [*group[i + 1 :], *group[:i]]
            for group in identity_terms
            for i, term in enumerate(group)
        }
        self._word = re.compile(r"[^\W_]+")
        self._hashes = WordBatch(pa.array(list(self._others), pa.string())).hashes()

    def mentioned(self, texts: pa.Array) -> np.ndarray:
        """Return the indices of the texts that contain an identity term."""
        words = WordBatch(texts)
        match_indices = np.flatnonzero(np.isin(words.hashes(), self._hashes))
        return np.unique(np.searchsorted(words.bounds, match_indices, side="right") - 1)

    def swap(self, text: str, variant: int) -> str:
        """Replace each identity term with another from its group; ``variant`` cycles through the alternatives."""

        def replace_term(match: re.Match) -> str:
            alternatives = self._others.get(match[0].lower())
            return (
                alternatives[variant % len(alternatives)] if alternatives else match[0]
            )

        return self._word.sub(replace_term, text)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other label values and labels with a null id are ignored; an id with both labels is treated as toxic.
    Rows are deduplicated by id before fitting. With no examples every text scores 0.5, and with a single
    class all texts score close to that class's label. Training runs until convergence.
    """
    valid_labels = labels.filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("long").alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    examples = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    features = _select_features(examples, config.max_features)

    # Deduplicate to one row per sampled id and variant, since documents may repeat.
    grouped = _featurize_examples(examples, features, config).groupBy(
        "doc_id", "variant"
    )
    deduplicated = grouped.agg(
        F.max(F.struct("toxic", "columns", "values")).alias("row")
    )
    table = deduplicated.select("doc_id", "variant", "row.*").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("variant", "ascending")])
    is_original = table["variant"].to_numpy() == 0
    originals = table.filter(is_original)
    pair_diffs = table.filter(~is_original)
    weights = fit_paired_logistic(
        _to_sparse_entries(originals),
        originals["toxic"].to_numpy(),
        _to_sparse_entries(pair_diffs),
        n_sparse=len(features),
        n_free=2,
        pairing=config.pairing / max(config.swaps, 1),
        lasso=config.lasso,
        ridge=config.ridge,
    )
    return ToxicityModel(features, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for each ``doc_id, text`` row, without a shuffle.

    Each row is scored independently on its full text, regardless of its id. Null or empty text scores
    like text with no toxic words. Other columns are ignored, and empty input gives an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, HASH_BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _extract_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and prefix. A word and an identical prefix hash differently."""
    text_indices = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    parts = [(text_indices, ~words.hashes())]
    for prefix_length in _STEM_BYTES:
        long_enough = words.lengths >= prefix_length
        parts.append(
            (text_indices[long_enough], words.hashes(prefix_length)[long_enough])
        )
    text_indices, hashes = map(np.concatenate, zip(*parts))
    return text_indices, hashes.view(np.int64)


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> Entries:
    """Build the sparse design matrix: log-scaled feature counts, log-scaled word count and a bias column."""
    words = WordBatch(texts)
    text_indices, hashes = _extract_features(words)
    prefilter = np.zeros(2**18, bool)
    prefilter[features % len(prefilter)] = True
    candidates = np.flatnonzero(prefilter.take(hashes & (len(prefilter) - 1)))
    columns = np.searchsorted(features, hashes[candidates])
    is_feature = features.take(columns, mode="clip") == hashes[candidates]
    n_cols = len(features) + 2
    rows = np.arange(len(texts))
    flat_indices, counts = np.unique(
        text_indices[candidates[is_feature]] * n_cols + columns[is_feature],
        return_counts=True,
    )
    flat_indices = np.concatenate(
        [flat_indices, rows * n_cols + n_cols - 2, rows * n_cols + n_cols - 1]
    )
    values = np.concatenate(
        [np.log1p(counts), np.log1p(np.diff(words.bounds) / 1000), np.ones(len(texts))]
    )
    order = np.argsort(flat_indices)
    return Entries(
        flat_indices[order] // n_cols, flat_indices[order] % n_cols, values[order]
    )


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most positively associated with the toxic label, by G statistic over all examples."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _COUNT_BATCH_BYTES):
            text_indices, hashes = _extract_features(WordBatch(batch["text"]))
            encoded = pa.array(hashes).dictionary_encode()
            n_cols = max(len(encoded.dictionary), 1)
            flat_indices = np.sort(text_indices * n_cols + encoded.indices.to_numpy())
            text_indices, columns = np.divmod(
                flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_cols
            )
            doc_counts = np.bincount(columns, minlength=len(encoded.dictionary))
            toxic_counts = np.bincount(
                columns[batch["toxic"].to_numpy()[text_indices] == 1],
                minlength=len(encoded.dictionary),
            )
            yield pa.record_batch(
                {
                    "feature": encoded.dictionary,
                    "toxic": toxic_counts,
                    "clean": doc_counts - toxic_counts,
                }
            )

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (toxic + clean))).otherwise(0.0)
            for count in (toxic, clean)
        )

    n_toxic, n_clean = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    partial_counts = examples.select("text", "toxic").mapInArrow(
        count_features, "feature long, toxic long, clean long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    association_score = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    candidates = counts.filter((toxic > 1) & (toxic * n_clean > clean * n_toxic))
    top_features = candidates.orderBy(F.desc(association_score), "feature").take(
        max_features
    )
    return np.sort(np.array([row.feature for row in top_features], np.int64))


def _featurize_examples(
    examples: DataFrame, features: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Return each example's features as ``variant`` 0 and its counterfactual feature differences as later variants."""

    def to_record_batch(
        batch: pa.RecordBatch, variant: int, entries: Entries
    ) -> pa.RecordBatch:
        offsets = np.searchsorted(entries.rows, np.arange(batch.num_rows + 1)).astype(
            np.int32
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "variant": np.full(batch.num_rows, variant),
                "toxic": batch["toxic"],
                "columns": pa.ListArray.from_arrays(
                    offsets, entries.columns.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, entries.values.astype(np.float32)
                ),
            }
        )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        generator = CounterfactualGenerator(config.identity_terms)
        for batch in split_batches_by_size(batches, HASH_BATCH_BYTES):
            yield to_record_batch(
                batch, 0, _build_design_matrix(batch["text"], features)
            )
            paired = batch.take(generator.mentioned(batch["text"]))
            for variant in range(config.swaps if paired.num_rows else 0):
                swapped = pa.array(
                    [
                        generator.swap(text, variant)
                        for text in paired["text"].to_pylist()
                    ]
                )
                yield to_record_batch(
                    paired,
                    variant + 1,
                    _build_design_matrix(swapped, features).minus(
                        _build_design_matrix(paired["text"], features)
                    ),
                )

    schema = (
        "doc_id long, variant long, toxic long, columns array<int>, values array<float>"
    )
    return examples.mapInArrow(featurize_batches, schema)


def _to_sparse_entries(table: pa.Table) -> Entries:
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    rows = np.repeat(np.arange(table.num_rows), columns.value_lengths().to_numpy())
    return Entries(
        rows, columns.flatten().to_numpy(), values.flatten().to_numpy().astype(float)
    )
