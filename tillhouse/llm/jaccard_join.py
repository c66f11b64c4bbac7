"""An exact Jaccard self-join of documents on their word shingles, using set-relation skipping.

1. Group documents with identical sets into one equivalence class, regardless of its size.
2. Prune classes with too many unique shingles to match any other class.
3. Order the remaining sets by shingle frequency and group similar ones into bounded families.
4. Probe an inverted index of their prefixes with block skipping to get candidate family pairs.
5. Derive the overlaps of all members from those of the family leaders.

:mod:`tillhouse.llm.set_families` implements the last two steps. Document pairs are never emitted: a
pair of families yields one row per linked member, which is enough to compute connected components
and link counts. Within a very large cluster of near-duplicates, families that are already connected
are not compared; see :mod:`tillhouse.llm.tiles`.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import key_exchange, set_families, tiles
from tillhouse.llm.batches import arrays_of, arrays_to_list_column, split_batches
from tillhouse.llm.corpus import filter_by_doc_ids, components, texts
from tillhouse.llm.overlaps import SparseRows, as_fraction
from tillhouse.llm.set_families import SetFamily
from tillhouse.llm.shingles import fingerprint_sets, build_shingle_sets
from tillhouse.storage.scratch import Stager, stage, temporary_stages

DEFAULT_THRESHOLD = 0.75
DEFAULT_SHINGLE_WORDS = 5

# These three limits bound per-task memory. They never affect the result.
MAX_FAMILY_SHINGLES = 1 << 17
FAMILY_MEMBERS = 512
LIST_SEGMENT = 16

_BLOCKS_PER_DOUBLING = 8
_FAMILY_SCHEMA = ", ".join(f"{name} array<bigint>" for name in SetFamily._fields)
_PREFIX_SCHEMA = "prefix array<bigint>, smallest array<bigint>, reach array<bigint>"


def find_similar_documents(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Each document is represented by its set of distinct shingles. A text with fewer than
    ``shingle_words`` words forms a single shingle. Two documents are linked if the Jaccard
    similarity of their sets is greater than or equal to ``threshold``. ``component_id`` is the
    smallest id in the connected component. ``count_links`` adds each document's ``n_links``, which
    requires comparing all families within a cluster of near-duplicates.

    Null and blank texts have empty sets and no links. Texts are never truncated. Rows with a null
    id are excluded from matching and get a null component. Duplicate rows are treated like any
    other copy, and rows with the same id get the same component. Other columns are ignored, and
    empty input returns an empty result.

    ``docs`` is read several times. If it is the output of a shuffle, stage it first so that a
    retried task reads its rows in the same order.
    """
    rows, least = texts(docs), as_fraction(threshold)
    with temporary_stages(docs.sparkSession) as stager:
        profiles = stager(_compute_profiles(rows, least, shingle_words))
        classes = stager(_group_identical_sets(rows, profiles, least, shingle_words))
        shingle_sets = stager(
            _build_shingle_sets(rows, classes.filter("may_link"), shingle_words)
        )
        ordered = stager(_order_shingles_by_frequency(shingle_sets, least, stager))
        families = stager(_build_families(ordered, least, stager))
        initial_tiles, hot_buckets = tiles.build_initial_tiles(
            _index(families), LIST_SEGMENT, stager, count_links
        )
        edges = stager(_find_spanning_edges(families, initial_tiles, least))
        labels = components(edges.select("node", "root"), stager)
        if not hot_buckets.isEmpty():
            labels = _merge_remaining_links(ordered, labels, hot_buckets, least, stager)

        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        labelled_classes = (
            classes.withColumnRenamed("doc_id", "node")
            .join(labels, "node", "left")
            .join(link_counts, "node", "left")
        )
        has_id = F.col("doc_id").isNotNull()
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        result = profiles.join(labelled_classes, "fingerprint", "left").select(
            "doc_id",
            "n_shingles",
            F.when(has_id, F.coalesce("label", "node", "doc_id")).alias("component_id"),
            F.coalesce(F.when(has_id, n_links), F.lit(0)).alias("n_links"),
        )
        return stage(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> DataFrame:
    """Keep the rows with the smallest id in each component of :func:`find_similar_documents`.

    All input columns are preserved.
    """
    duplicates = find_similar_documents(docs, threshold, shingle_words).filter(
        "component_id < doc_id"
    )
    return filter_by_doc_ids(docs, duplicates, "left_anti")


def _select_screening_shingles(shingles: np.ndarray, least: Fraction) -> np.ndarray:
    """Select the sorted ``shingles`` in the lowest part of the hash range.

    The sampled fraction is twice the fraction of unique shingles that a linked set can have. All
    sets sample the same hash range, so a shingle with no match there is guaranteed to be unique.
    """
    return shingles[
        : shingles.searchsorted(np.uint64(min(2 * (1 - least), 1) * (2**64 - 1)))
    ]


def _compute_profiles(rows: DataFrame, least: Fraction, width: int) -> DataFrame:
    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": fingerprint_sets(sets),
                    "n_shingles": [len(shingles) for shingles in sets],
                    "n_screened": [
                        len(_select_screening_shingles(shingles, least))
                        for shingles in sets
                    ],
                }
            )

    schema = "doc_id bigint, fingerprint binary, n_shingles bigint, n_screened bigint"
    return rows.mapInArrow(profile_batches, schema)


def _group_identical_sets(
    rows: DataFrame, profiles: DataFrame, least: Fraction, width: int
) -> DataFrame:
    """Return one row per distinct set, with its minimum ``doc_id``, ``copies`` and ``may_link``."""

    def extract_screening_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        sets = SparseRows.of_sets(
            [
                _select_screening_shingles(s, least)
                for s in build_shingle_sets(batch["text"], width)
            ]
        )
        return sets.keys, sets.rows, np.zeros_like(sets.rows)

    (n_keys,) = profiles.agg(F.sum("n_screened")).first()
    duplicate_keys = key_exchange.find_duplicate_keys(
        rows.filter("doc_id IS NOT NULL"), extract_screening_keys, n_keys or 0
    )
    duplicate_counts = duplicate_keys.select(
        "doc_id", F.size("places").alias("n_recurring")
    )
    classes = (
        profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "n_screened")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    max_overlap = F.expr("n_shingles - n_screened + coalesce(n_recurring, 0)")
    may_link = max_overlap * least.denominator >= F.col("n_shingles") * least.numerator
    return classes.join(duplicate_counts, "doc_id", "left").select(
        "fingerprint", "doc_id", "copies", may_link.alias("may_link")
    )


def _build_shingle_sets(rows: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            signed_hashes = arrays_to_list_column(
                [shingles.view(np.int64) for shingles in sets]
            )
            yield pa.record_batch(
                {"fingerprint": fingerprint_sets(sets), "shingles": signed_hashes}
            )

    shingle_sets = filter_by_doc_ids(rows, classes).mapInArrow(
        shingle_batches, "fingerprint binary, shingles array<bigint>"
    )
    return (
        shingle_sets.join(classes, "fingerprint")
        .dropDuplicates(["fingerprint"])
        .select(
            F.monotonically_increasing_id().alias("set_id"),
            "doc_id",
            "copies",
            "shingles",
        )
    )


def _order_shingles_by_frequency(
    shingle_sets: DataFrame, least: Fraction, stager: Stager
) -> DataFrame:
    """Reduce each set to its shared shingles, sorted rarest first, and add a ``signature``.

    The signature is the minimum hash among shingles whose frequency is near the set's median. This
    excludes both boilerplate and edits, so near-duplicates usually have the same signature.
    """
    exploded = shingle_sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = stager(exploded.groupBy("shingle").count().filter("count > 1"))
    shared = (
        exploded.join(frequencies, "shingle")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
        .join(
            shingle_sets.select(
                "set_id", "doc_id", "copies", F.size("shingles").alias("size")
            ),
            "set_id",
        )
        .filter(f"size(shared) * {least.denominator}L >= size * {least.numerator}L")
    )
    median = F.expr("shared[size(shared) DIV 2].count")
    near_median = F.filter(
        "shared", lambda x: x["count"].between(median / 2, median * 2)
    )
    return shared.select(
        F.array_min(near_median["shingle"]).alias("signature"),
        "doc_id",
        "copies",
        F.col("size").cast("bigint"),
        F.col("shared.shingle").alias("shingles"),
    )


def _build_families(ordered: DataFrame, least: Fraction, stager: Stager) -> DataFrame:
    def build_family_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, records = iter(arrays_of(batch["shingles"].flatten())), []
            for nodes, copies, sizes in zip(*map(arrays_of, batch.columns[:3])):
                member_sets = [next(sets) for _ in nodes]
                family = set_families.build_family(nodes, copies, sizes, member_sets)
                records.append(
                    [
                        *family,
                        *set_families.build_prefix_entries(sizes, member_sets, least),
                    ]
                )
            column_names = [*SetFamily._fields, "prefix", "smallest", "reach"]
            yield pa.record_batch(
                [arrays_to_list_column(arrays) for arrays in zip(*records)],
                column_names,
            )

    load_factor = F.greatest(
        F.sum("size") / MAX_FAMILY_SHINGLES, F.count("*") / FAMILY_MEMBERS
    )
    split_counts = stager(
        ordered.groupBy("signature").agg(F.ceil(load_factor).alias("parts"))
    )
    fields = ["doc_id", "copies", "size", "shingles"]
    return (
        ordered.join(split_counts, "signature")
        .groupBy("signature", F.pmod(F.xxhash64("doc_id"), "parts"))
        .agg(F.collect_list(F.struct(*fields)).alias("members"))
        .select(*(f"members.{name}" for name in fields))
        .mapInArrow(build_family_batches, f"{_FAMILY_SCHEMA}, {_PREFIX_SCHEMA}")
        .withColumn("family", F.monotonically_increasing_id())
    )


def _index(families: DataFrame, *carried: str) -> DataFrame:
    """Build the inverted index of family prefixes, with one bucket per shingle."""
    block = F.floor(F.log2("smallest") * _BLOCKS_PER_DOUBLING).alias("block")
    entry = F.struct(
        block, (-F.col("reach")).alias("minus_reach"), "smallest", "family"
    )
    prefixes = F.inline(F.arrays_zip("prefix", "smallest", "reach"))
    entries = families.select("family", *carried, prefixes).withColumn("member", entry)
    return entries.selectExpr(
        "prefix AS bucket", "family AS id", "1 AS weight", "member", *carried
    )


def _candidate_family_pairs(tiles_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of families (``first``, ``second``) that may be linked."""

    def unpack_entries(column: pa.Array) -> Iterator[list[set_families.PrefixEntry]]:
        entries = zip(
            *(field.to_numpy().tolist() for field in column.flatten().flatten())
        )
        return (
            list(islice(entries, size)) for size in column.value_lengths().to_pylist()
        )

    def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for left, right in zip(
                unpack_entries(batch["left"]), unpack_entries(batch["right"])
            ):
                pairs.update(set_families.find_candidate_pairs(left, right or left))
            first, second = np.array(list(pairs), np.int64).reshape(-1, 2).T
            yield pa.record_batch({"first": first, "second": second})

    return tiles_df.mapInArrow(probe_index, "first bigint, second bigint").distinct()


def _find_spanning_edges(
    families: DataFrame, tiles_df: DataFrame, least: Fraction
) -> DataFrame:
    """Return ``node``-to-``root`` edges that span the components, with link counts in ``links``."""

    def unpack_families(column: pa.Array) -> Iterator[SetFamily]:
        return map(SetFamily, *map(arrays_of, column.flatten()))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = zip(
                *map(unpack_families, batch.columns[:2]), batch["same"].to_pylist()
            )
            edges = [
                set_families.link_similar_members(a, a if same else b, least)
                for a, b, same in candidates
            ]
            yield pa.record_batch(
                list(np.concatenate(edges).T), ["node", "root", "links"]
            )

    family_structs = families.select("family", F.struct(*SetFamily._fields))
    self_pairs = families.filter("size(nodes) > 1").select("family", "family")
    pairs = _candidate_family_pairs(tiles_df).union(self_pairs)
    return (
        pairs.join(family_structs.toDF("first", "left"), "first")
        .join(family_structs.toDF("second", "right"), "second")
        .select("left", "right", (F.col("first") == F.col("second")).alias("same"))
        .mapInArrow(verify_candidates, "node bigint, root bigint, links bigint")
        .groupBy("node", "root")
        .agg(F.sum("links").alias("links"))
    )


def _merge_remaining_links(
    ordered: DataFrame,
    labels: DataFrame,
    hot_buckets: DataFrame,
    least: Fraction,
    stager: Stager,
) -> DataFrame:
    """Find the remaining links in ``hot_buckets`` and return the final component labels.

    Each large component is regrouped into its own families, which need not be compared with each
    other again.
    """
    large_components = stager(
        labels.groupBy("label").count().filter(F.col("count") >= FAMILY_MEMBERS)
    )
    known_labels = stager(
        labels.join(large_components, "label").selectExpr("node AS doc_id", "label")
    )
    rekeyed = ordered.join(known_labels, "doc_id", "left").withColumn(
        "signature", F.xxhash64("signature", "label")
    )
    families = stager(_build_families(rekeyed, least, stager))
    labelled_families = families.withColumn("doc_id", F.col("nodes")[0]).join(
        known_labels, "doc_id", "left"
    )
    index = stager(_index(labelled_families, "label").join(hot_buckets, "bucket"))
    edges = stager(
        _find_spanning_edges(
            families, tiles.build_remaining_tiles(index, LIST_SEGMENT, stager), least
        )
    )
    return components(labels.union(edges.select("node", "root")), stager)
