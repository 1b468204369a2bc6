"""Cluster near-duplicates using weighted MinHash LSH for candidates and weighted Jaccard similarity for verification.

Each distinct text gets a node id, and candidate pairs are never materialized as rows. LSH buckets with the
same earliest member (the pivot) form a candidate group. Tasks compare a bounded block of a group's
texts and emit edges only for the classes they merge. Most groups fit in one block. In larger groups,
each block is first compared with the pivot, which resolves a large set of near-duplicates in linear time;
only members left outside the group's largest class are then compared across blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.concurrency import repartition_by_keys
from watchfloor.llm.batches import split_batches_by_size
from watchfloor.llm.columns import text_digest, select_id_and_text
from watchfloor.llm.shingles import HASH_BATCH_BYTES
from watchfloor.llm.tables import to_keyed_rows
from watchfloor.llm.weighted_minhash import (
    WeightedMinHashSampler,
    TfidfVectorizer,
    fit_tfidf,
    merge_similar_clusters,
)
from watchfloor.operators.components import connected_components
from watchfloor.operators.joins import lookup_join
from watchfloor.sources.scratch import materialize, materialize_narrow

_EDGE_SCHEMA = "node long, other long"

# Per-row overhead added to each text's size; limits the number of short texts in a block.
_ROW_BYTES = 1024


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH settings for near-duplicate detection.

    With the default bands, a pair at the threshold shares a bucket with probability 0.9996.
    ``idf_offset`` is added to every IDF. Plain IDF would down-weight frequently duplicated text
    until a few edits dominate the similarity, causing the largest duplicate groups to be missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    band_samples: int = 5
    idf_offset: float = 16.0
    block_bytes: int = 2 * 1024 * 1024
    seed: int = 0


def find_near_duplicate_classes(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, kept`` for each ``doc_id, text`` row.

    A class is a connected component of exact and near-duplicates. Its id is its smallest ``doc_id``, and that
    document is marked ``kept``. Buckets are never capped or sampled, and texts are compared in full.

    Null text is treated as empty. Texts without words only match identical texts, and texts shorter than
    one shingle only match texts with the same words. Each row is assigned by its own text, and duplicate
    rows are preserved. Null ids sort last, and ties between different texts are broken by digest.
    Classes whose kept documents share an id (including null) have the same ``class_id``. Other columns
    are ignored; empty input returns no rows.
    """
    return _assign_classes(docs, settings).selectExpr(
        "key.doc_id", "leader.doc_id AS class_id", "key = leader AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return exactly one kept document per class (see ``find_near_duplicate_classes``), preserving all columns."""
    key_counts = (
        _assign_classes(docs, settings)
        .groupBy("key", F.expr("key = leader").alias("kept"))
        .count()
    )
    duplicate_keys = materialize_narrow(key_counts.filter("count > 1 OR NOT kept"))
    keyed_docs = to_keyed_rows(docs, _row_key())
    unique_docs = lookup_join(
        keyed_docs, duplicate_keys.select("key"), ["key"], "left_anti"
    )
    duplicated_leaders = lookup_join(
        keyed_docs, duplicate_keys.filter("kept").select("key"), ["key"], "left_semi"
    )
    return unique_docs.union(duplicated_leaders.dropDuplicates(["key"])).select("row.*")


def _row_key() -> Column:
    """Build a composite join key that handles null and duplicate ids; struct equality is null-safe per field."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )


def _assign_classes(docs: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    """Return each row's ``key`` and the key of its class representative, ``leader``."""
    texts = select_id_and_text(docs)
    vectorizer = fit_tfidf(texts, settings.shingle_words, settings.idf_offset)
    signatures = materialize(_compute_lsh_buckets(texts, vectorizer, settings))
    nodes = signatures.groupBy("digest").agg(
        F.struct(F.min("doc_id").alias("doc_id"), "digest").alias("key"),
        F.count("*").alias("copies"),
        F.first("cost").alias("cost"),
        F.first("buckets").alias("buckets"),
    )
    nodes = materialize_narrow(
        nodes.drop("digest").withColumn("node", F.monotonically_increasing_id())
    )

    members = materialize_narrow(_find_candidate_groups(nodes))
    candidate_keys = materialize_narrow(
        nodes.select("key", "node").join(members, "node", "left_semi")
    )
    candidates = lookup_join(
        texts.select(_row_key().alias("key"), "text"), candidate_keys, ["key"], "inner"
    )
    verifier = _CandidateVerifier(
        materialize(candidates.select("node", "text").distinct()), vectorizer, settings
    )

    leaders = materialize_narrow(
        _select_class_leaders(nodes, verifier.components(members))
    )
    key = F.struct("doc_id", "digest")
    assignments = lookup_join(
        signatures.select("doc_id", "digest"), leaders, ["digest"]
    )
    return assignments.select(
        key.alias("key"), F.coalesce("leader", key).alias("leader")
    )


def _select_class_leaders(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``digest, leader`` for each text in a class with more than one row."""
    labelled_nodes = lookup_join(
        nodes.select("key", "node", "copies"), components, ["node"]
    )
    labelled_nodes = labelled_nodes.withColumn(
        "component", F.coalesce("component", "node")
    )
    classes = labelled_nodes.groupBy("component").agg(
        F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("leader"),
        F.sum("copies").alias("size"),
    )
    leaders = materialize_narrow(classes.filter("size > 1").drop("size"))
    return lookup_join(labelled_nodes, leaders, ["component"], "inner").select(
        "key.digest", "leader"
    )


def _compute_lsh_buckets(
    docs: DataFrame, vectorizer: TfidfVectorizer, settings: NearDuplicateConfig
) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sampler = None
        for batch in split_batches_by_size(batches, HASH_BATCH_BYTES):
            sampler = sampler or WeightedMinHashSampler(
                settings.bands, settings.band_samples, settings.seed
            )
            buckets = [
                sampler.buckets(*vector) for vector in vectorizer.vectors(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "buckets", pa.array(buckets, pa.list_(pa.int64()))
            )

    annotated_docs = docs.withColumns(
        {
            "digest": text_digest(),
            "cost": F.octet_length("text").cast("long") + _ROW_BYTES,
        }
    )
    return annotated_docs.mapInArrow(
        compute_signatures, "doc_id long, digest binary, cost long, buckets array<long>"
    )


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``pivot, node, cost`` for texts that share an LSH bucket. Each group includes its pivot."""
    entries = nodes.selectExpr(
        "node",
        "cost",
        "coalesce(key.doc_id, node) AS rank",
        "explode(buckets) AS bucket",
    )
    buckets = entries.groupBy("bucket").agg(
        F.min_by("node", "rank").alias("pivot"), F.count("*").alias("size")
    )
    pivots = materialize_narrow(buckets.filter("size > 1").drop("size"))
    return (
        lookup_join(entries, pivots, ["bucket"], "inner")
        .select("pivot", "node", "cost")
        .distinct()
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Finds duplicate classes within candidate groups. ``candidates`` holds each member's ``node, text``."""

    candidates: DataFrame
    weighting: TfidfVectorizer
    settings: NearDuplicateConfig

    def components(self, members: DataFrame) -> DataFrame:
        group_sizes = members.groupBy("pivot").agg(
            F.ceil(F.sum("cost") / self.settings.block_bytes).alias("blocks")
        )
        large_groups = materialize_narrow(group_sizes.filter("blocks > 1"))
        members = lookup_join(members, large_groups, ["pivot"]).fillna({"blocks": 1})
        tile_expr = "explode(IF(node = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))) AS tile"
        components = connected_components(
            self._links(
                members.selectExpr("pivot", "node", "node AS component", tile_expr)
            )
        )
        if large_groups.isEmpty():
            return components
        unresolved = lookup_join(
            self._without_loners(members.filter("blocks > 1")), components, ["node"]
        )
        unresolved = materialize_narrow(
            unresolved.withColumn("component", F.coalesce("component", "node"))
        )
        return connected_components(
            components.toDF("node", "other").union(
                self._links(self._pair_blocks(unresolved))
            )
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return edges between the classes that are merged within each ``pivot, tile`` group."""
        vectorizer = self.weighting
        threshold = self.settings.threshold

        def vectorize_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in split_batches_by_size(batches, HASH_BATCH_BYTES):
                keys = (
                    batch[name].to_pylist() for name in ("pivot", "tile", "component")
                )
                yield from zip(*keys, vectorizer.vectors(batch["text"]))

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, members in groupby(vectorize_members(batches), key=itemgetter(0, 1)):
                _, _, classes, vectors = zip(*members)
                old_labels = np.array(classes)
                new_labels = merge_similar_clusters(vectors, old_labels, threshold)
                if (changed := old_labels != new_labels).any():
                    yield pa.record_batch(
                        {"node": old_labels[changed], "other": new_labels[changed]}
                    )

        texts = tiles.select("pivot", "tile", "node", "component").join(
            self.candidates.hint("merge"), "node"
        )
        return (
            repartition_by_keys(texts, "pivot", "tile")
            .sortWithinPartitions("pivot", "tile")
            .mapInArrow(find_edges, _EDGE_SCHEMA)
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Apply prefix filtering: drop members whose rarest shingles are all unique, as they have no near-duplicate.

        This removes unrelated texts that only share a bucket because of boilerplate.
        """
        vectorizer = self.weighting
        threshold = self.settings.threshold

        def extract_rarest_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches, HASH_BATCH_BYTES):
                vectors = vectorizer.vectors(batch["text"])
                prefixes = [
                    vectorizer.rarest(*vector, threshold).view(np.int64)
                    for vector in vectors
                ]
                yield pa.record_batch(
                    {
                        "node": batch["node"],
                        "rarest": pa.array(prefixes, pa.list_(pa.int64())),
                    }
                )

        member_texts = lookup_join(
            self.candidates, members.select("node"), ["node"], "left_semi"
        )
        entries = member_texts.mapInArrow(
            extract_rarest_shingles, "node long, rarest array<long>"
        ).select(
            "node", F.size("rarest").alias("size"), F.explode("rarest").alias("shingle")
        )
        shingle_counts = entries.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        unique_counts = (
            shingle_counts.filter("holders = 1").groupBy("node", "size").count()
        )
        isolated_nodes = materialize_narrow(
            unique_counts.filter("count = size").select("node")
        )
        return lookup_join(members, isolated_nodes, ["node"], "left_anti")

    def _pair_blocks(self, members: DataFrame) -> DataFrame:
        """Pair blocks into tiles so that each member outside the largest class is compared with every other member.

        Those members are assigned to the first blocks. Pairs of blocks from the largest class are skipped.
        """
        classes = members.groupBy("pivot", "component").agg(F.sum("cost").alias("cost"))
        block_counts = classes.groupBy("pivot").agg(
            F.max(F.struct("cost", "component"))["component"].alias("largest"),
            F.ceil((F.sum("cost") - F.max("cost")) / self.settings.block_bytes).alias(
                "outside"
            ),
            F.ceil(F.max("cost") / self.settings.block_bytes).alias("inside"),
        )
        unresolved = lookup_join(
            members,
            materialize_narrow(block_counts.filter("outside > 0")),
            ["pivot"],
            "inner",
        )
        block_expr = "IF(component = largest, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
        partner_expr = (
            "explode(sequence(0, outside - 1 + IF(component = largest, 0, inside)))"
        )
        paired = unresolved.selectExpr(
            "pivot",
            "node",
            "component",
            f"{block_expr} AS block",
            f"{partner_expr} AS partner",
        )
        return paired.withColumn(
            "tile",
            F.expr("shiftleft(least(block, partner), 32) + greatest(block, partner)"),
        )
