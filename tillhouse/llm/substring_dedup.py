"""Deduplicate repeated text across a corpus, keeping the first occurrence.

Paragraphs (here, single lines) are compared using MinHash LSH banding. Candidates that share a
bucket are joined, verified by exact Jaccard similarity and clustered into connected components.
Only the first paragraph of each component is kept.

Paragraph-level comparison misses passages that are embedded in a long paragraph or span several
short ones. To catch these, the same pass also computes minimizers (the minimum hash of each sliding
window). Where minimizers collide, the surrounding windows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import columns, quote_identifier
from tillhouse.llm import key_exchange, tiles
from tillhouse.llm.batches import (
    SLICE_BYTES,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    split_batches,
    chunk_ranges,
)
from tillhouse.llm.corpus import (
    filter_by_doc_ids,
    broadcast_if_small,
    components,
    texts,
)
from tillhouse.llm.minhash import LshBanding
from tillhouse.llm.overlaps import (
    SparseRows,
    meets_jaccard_threshold,
    as_fraction,
    pairwise_dot_products,
    find_component_roots,
)
from tillhouse.llm.shingles import (
    TokenizedTexts,
    fingerprint_sets,
    reduce_windows,
    build_shingle_sets,
    find_word_bounds,
    tokenize_texts,
)
from tillhouse.operators.shaping import with_expensive_column
from tillhouse.storage.scratch import Stager, stage, temporary_stages

# Target number of paragraphs per bucket segment (fewer if they are long). Does not affect results.
SEGMENT_PARAGRAPHS = 256
_WORDS_PER_WEIGHT = 500

_PARAGRAPH_SCHEMA = "doc_id long, start int, end int, fingerprint binary, bands array<long>, text string"
_RESULT_SCHEMA = "text string, spans array<struct<start: int, end: int>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate detection thresholds. Short text, such as headings or stock phrases, may repeat.

    A paragraph of at least ``paragraph_words`` words duplicates another if the Jaccard similarity
    of their shingles is at least ``threshold``. A pair exactly at the threshold is detected with
    probability ``recall``, and more similar pairs almost certainly. Any run of ``passage_words``
    words that also occurs in a document with a smaller id is always detected.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.995
    paragraph_words: int = 25
    passage_words: int = 50

    def __post_init__(self) -> None:
        if self.paragraph_words < self.shingle_words:
            raise ValueError("a paragraph must have at least the words of one shingle")

    @property
    def banding(self) -> LshBanding:
        return LshBanding.tuned(self.threshold, self.recall)

    @property
    def anchor_slack(self) -> int:
        """Difference in words between the passage length and the minimizer shingle length."""
        return (self.passage_words - 1) // 2


def deduplicate_substrings(
    docs: DataFrame, config: DedupConfig = DedupConfig(), spans: str | None = None
) -> DataFrame:
    """Return every row with duplicate paragraphs and passages removed from its ``text``.

    The occurrence with the smallest ``doc_id`` is kept; among duplicate paragraphs in one document,
    the first is kept. Word comparison ignores whitespace and ASCII case. ``spans`` names a column
    to add or replace with the ``start`` and ``end`` of each removed span, as character offsets into
    the original text.

    Null and empty texts are unchanged, and a text that is removed entirely becomes empty. Texts of
    any length are searched in full. Rows with a null id are excluded from matching and pass through
    unchanged. Duplicate rows get the same edits and are not matched against each other; if
    different texts share an id, only the smallest is processed. All other columns are preserved,
    and empty input produces empty output.

    ``docs`` is read several times. If it is the output of a shuffle, stage it first so that a
    retried task receives its rows in the same order.
    """
    with temporary_stages(docs.sparkSession) as stager:
        candidates = stager(
            _find_candidate_docs(
                texts(docs).filter("doc_id IS NOT NULL"), config, stager
            )
        )
        duplicate_paragraphs = _find_duplicate_paragraphs(
            stager(_extract_candidate_paragraphs(candidates, config)), config, stager
        )
        removals = stage(
            duplicate_paragraphs.unionByName(
                _find_duplicate_passages(candidates, config)
            )
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
            .join(candidates.select("doc_id", "digest"), "doc_id")
        )

    (n_items,) = removals.agg(F.sum(F.size("cuts") + 3)).first()
    text = F.make_valid_utf8(F.col("row.text").cast("string"))
    rows = docs.select(F.struct(*columns(docs.columns)).alias("row")).withColumns(
        {"doc_id": F.col("row.doc_id").cast("bigint"), "digest": F.xxhash64(text)}
    )
    rows = rows.join(
        broadcast_if_small(removals, n_items or 0), ["doc_id", "digest"], "left"
    )
    rows = with_expensive_column(rows, "result", _remove_spans(text, F.col("cuts")))
    row = F.col("row").withField("text", F.col("result.text"))
    row = (
        row.withField(quote_identifier(spans), F.col("result.spans")) if spans else row
    )
    return rows.select(row.alias("row")).select("row.*")


def remove_word_ranges(
    text: str, word_ranges: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove sorted ``word_ranges`` from ``text``; return the result and removed character spans.

    One separator is kept in place of each interior range: the preceding one if it contains a
    newline, otherwise the following one.
    """
    data = text.encode()
    starts, ends = find_word_bounds(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )
    char_offsets = lengths_to_offsets(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    starts, ends = char_offsets[starts], char_offsets[ends]
    merged: list[list[int]] = []
    for start, end in word_ranges:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    parts, cursor = [], 0
    for start, end in merged:
        prev_end = ends[start - 1] if start else 0
        next_start = starts[end] if end < len(starts) else len(text)
        sep_before = text[prev_end : starts[start]]
        sep_after = text[ends[end - 1] : next_start]
        is_interior = start and end < len(starts)
        parts += [
            text[cursor:prev_end],
            (sep_before if "\n" in sep_before else sep_after) if is_interior else "",
        ]
        cursor = next_start
    spans = [(int(starts[start]), int(ends[end - 1])) for start, end in merged]
    return "".join(parts) + text[cursor:], spans


def _find_candidate_docs(
    rows: DataFrame, config: DedupConfig, stager: Stager
) -> DataFrame:
    """Return the documents with a minimizer or band key collision, and where each one starts.

    ``places`` holds word positions: unchanged for minimizers, bitwise-inverted for paragraphs.
    """

    def extract_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = tokenize_texts(batch["text"])
        anchors, anchor_keys = _compute_minimizers(words, config)
        starts, ends = _find_paragraph_bounds(words, config)
        bands = _compute_band_keys(words, starts, ends, config)
        word_indices = np.concatenate([anchors, np.repeat(starts, bands.shape[1])])
        row_indices = words.rows_of(word_indices)
        positions = word_indices - words.offsets[row_indices]
        positions[len(anchors) :] = ~positions[len(anchors) :]
        return np.concatenate([anchor_keys, bands.ravel()]), row_indices, positions

    (n_bytes,) = rows.agg(F.sum(F.octet_length("text"))).first()
    keys_per_word = (
        2 / (config.anchor_slack + 2) + config.banding.bands / config.paragraph_words
    )
    collisions = key_exchange.find_duplicate_keys(
        rows, extract_keys, int((n_bytes or 0) / 6 * keys_per_word)
    )
    hits = stager(collisions.withColumn("places", F.array_distinct("places")))
    return (
        filter_by_doc_ids(rows, hits)
        .join(hits, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.first("places").alias("places"))
        .withColumn("digest", F.xxhash64("text"))
    )


def _find_paragraph_bounds(
    words: TokenizedTexts, config: DedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    is_long = np.diff(words.line_offsets) >= config.paragraph_words
    return words.line_offsets[:-1][is_long], words.line_offsets[1:][is_long]


def _compute_band_keys(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray, config: DedupConfig
) -> np.ndarray:
    shingles = reduce_windows(words.hashes, config.shingle_words)
    return config.banding.keys(shingles, starts, ends - config.shingle_words + 1)


def _compute_minimizers(
    words: TokenizedTexts, config: DedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and hash of each shingle that is the minimum of some passage."""
    slack = config.anchor_slack
    width = config.passage_words - slack
    shingles = reduce_windows(words.hashes, width)
    window_mins = reduce_windows(shingles, slack + 1, np.minimum)
    max_window_mins = reduce_windows(np.pad(window_mins, slack), slack + 1, np.maximum)
    anchors = np.flatnonzero(shingles == max_window_mins[: len(shingles)])
    anchors = anchors[anchors + width <= words.offsets[words.rows_of(anchors) + 1]]
    return anchors, shingles[anchors]


def _get_candidate_word_indices(
    batch: pa.RecordBatch, words: TokenizedTexts, of_paragraphs: bool
) -> np.ndarray:
    """Convert the paragraph or minimizer positions in ``places`` to batch-wide word indices."""
    positions, offsets = flatten_lists(batch["places"])
    row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
    positions = ~positions if of_paragraphs else positions
    word_indices = words.offsets[row_indices] + positions
    return word_indices[
        (positions >= 0) & (word_indices < words.offsets[row_indices + 1])
    ]


def _extract_candidate_paragraphs(
    candidates: DataFrame, config: DedupConfig
) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_texts(batch["text"])
            starts, ends = _find_paragraph_bounds(words, config)
            is_candidate = np.isin(
                starts, _get_candidate_word_indices(batch, words, of_paragraphs=True)
            )
            starts = starts[is_candidate]
            ends = ends[is_candidate]
            row_indices = words.rows_of(starts)
            bands = _compute_band_keys(words, starts, ends, config)
            data, offsets = flatten_bytes(batch["text"])
            byte_starts, byte_ends = find_word_bounds(data, offsets)
            byte_ranges = zip(
                byte_starts[starts].tolist(), byte_ends[ends - 1].tolist()
            )
            paragraphs = pa.array(
                [data[start:end].tobytes() for start, end in byte_ranges], pa.string()
            )
            band_offsets = np.arange(len(bands) + 1) * bands.shape[1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": (starts - words.offsets[row_indices]).astype(np.int32),
                    "end": (ends - words.offsets[row_indices]).astype(np.int32),
                    "fingerprint": fingerprint_sets(
                        build_shingle_sets(paragraphs, config.shingle_words)
                    ),
                    "bands": to_list_array(bands.ravel().view(np.int64), band_offsets),
                    "text": paragraphs,
                }
            )

    paragraphs = candidates.mapInArrow(extract, _PARAGRAPH_SCHEMA)
    return paragraphs.withColumn("node", F.monotonically_increasing_id())


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, config: DedupConfig, stager: Stager
) -> DataFrame:
    """Return all but the first paragraph of each component. Equal shingle sets share one node."""
    first_occurrence = F.min(F.struct("doc_id", "start", "end", "node", "bands")).alias(
        "first"
    )
    distinct_paragraphs = stager(
        paragraphs.groupBy("fingerprint").agg(first_occurrence).select("first.*")
    )
    members = distinct_paragraphs.select(
        F.explode("bands").alias("bucket"),
        F.col("node").alias("id"),
        F.ceil((F.col("end") - F.col("start")) / _WORDS_PER_WEIGHT).alias("weight"),
        F.col("node").alias("member"),
    )
    tiles_df, hot_buckets = tiles.build_initial_tiles(
        members, SEGMENT_PARAGRAPHS, stager
    )
    labels = components(
        _build_similarity_edges(tiles_df, paragraphs, config, stager), stager
    )
    if not hot_buckets.isEmpty():
        hot_members = stager(
            members.join(hot_buckets, "bucket").join(
                labels.toDF("id", "label"), "id", "left"
            )
        )
        tiles_df = tiles.build_remaining_tiles(hot_members, SEGMENT_PARAGRAPHS, stager)
        edges = _build_similarity_edges(tiles_df, paragraphs, config, stager)
        labels = components(labels.union(edges), stager)
    canonical_nodes = (
        distinct_paragraphs.join(labels, "node", "left")
        .groupBy(F.coalesce("label", "node"))
        .agg(F.min_by("node", F.struct("doc_id", "start")).alias("node"))
    )
    return paragraphs.join(canonical_nodes, "node", "left_anti").select(
        "doc_id", "start", "end"
    )


def _build_similarity_edges(
    tiles_df: DataFrame, paragraphs: DataFrame, config: DedupConfig, stager: Stager
) -> DataFrame:
    """Return staged edges connecting the paragraphs in a tile that meet the Jaccard threshold."""
    threshold = as_fraction(config.threshold)

    def find_tile_edges(
        nodes: np.ndarray, sets: list[np.ndarray], n_left: int
    ) -> np.ndarray:
        sizes = np.array([len(s) for s in sets])
        left = SparseRows.of_sets(sets[:n_left])
        right_start = n_left % len(sets)
        right = SparseRows.of_sets(sets[right_start:]) if right_start else left
        is_match = meets_jaccard_threshold(
            pairwise_dot_products(left, right),
            sizes[:n_left],
            sizes[right_start:],
            threshold,
        )
        left_idx, right_idx = np.nonzero(is_match)
        roots = nodes[
            find_component_roots(len(nodes), left_idx, right_idx + right_start)
        ]
        return np.column_stack([nodes, roots])[nodes != roots]

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, offsets = flatten_lists(batch["node"])
            member_texts = batch["text"].flatten()
            n_left = batch["n_left"].to_pylist()
            n_bytes = np.diff(flatten_bytes(member_texts)[1][offsets])
            for start, end in chunk_ranges(n_bytes, SLICE_BYTES):
                chunk_texts = member_texts[offsets[start] : offsets[end]]
                sets = iter(build_shingle_sets(chunk_texts, config.shingle_words))
                edges = []
                for tile in range(start, end):
                    tile_nodes = nodes[offsets[tile] : offsets[tile + 1]]
                    edges.append(
                        find_tile_edges(
                            tile_nodes,
                            list(islice(sets, len(tile_nodes))),
                            n_left[tile],
                        )
                    )
                yield pa.record_batch(list(np.concatenate(edges).T), ["node", "root"])

    # Near-duplicates collide in most bands, so deduplicate the tiles to verify each only once.
    tile_members = stager(
        tiles_df.distinct().withColumn("tile", F.monotonically_increasing_id())
    ).select(
        "tile",
        F.size("left").alias("n_left"),
        F.posexplode(F.concat("left", "right")).alias("place", "node"),
    )
    return stager(
        tile_members.join(paragraphs.select("node", "text"), "node")
        .groupBy("tile", "n_left")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "node", "text"))).alias(
                "members"
            )
        )
        .select("n_left", "members.node", "members.text")
        .mapInArrow(verify_tiles, "node bigint, root bigint")
        .distinct()
    )


def _find_duplicate_passages(candidates: DataFrame, config: DedupConfig) -> DataFrame:
    """Return the word ranges in which every window also occurs in a document with a smaller id."""
    width = config.passage_words
    slack = config.anchor_slack

    def extract_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = tokenize_texts(batch["text"])
        is_anchor = np.zeros(len(words.hashes), bool)
        is_anchor[_get_candidate_word_indices(batch, words, of_paragraphs=False)] = True
        starts = np.flatnonzero(reduce_windows(is_anchor, slack + 1, np.logical_or))
        row_indices = words.rows_of(starts)
        in_bounds = starts + width <= words.offsets[row_indices + 1]
        starts = starts[in_bounds]
        row_indices = row_indices[in_bounds]
        return (
            reduce_windows(words.hashes, width)[starts],
            row_indices,
            starts - words.offsets[row_indices],
        )

    def find_run_boundaries(step: int) -> Column:
        """Return the window positions that have no neighbour ``step`` words away."""
        return F.filter(
            "places", lambda pos, i: ~F.get("places", i + step).eqNullSafe(pos + step)
        )

    def to_word_range(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + width).alias("end"))

    (n_anchors,) = candidates.agg(F.sum(F.size("places"))).first()
    duplicate_windows = key_exchange.find_previously_seen_keys(
        candidates, extract_keys, (n_anchors or 0) * (slack + 1)
    )
    return duplicate_windows.select(
        "doc_id",
        F.inline_outer(
            F.zip_with(find_run_boundaries(-1), find_run_boundaries(1), to_word_range)
        ),
    )


def _remove_spans(text: Column, word_ranges: Column) -> Column:
    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(originals: pa.Array, ranges: pa.Array) -> pa.Array:
        has_ranges = ranges.is_valid()
        cleaned_texts = []
        spans = [[]] * len(originals)
        for row in np.flatnonzero(has_ranges).tolist():
            row_ranges = list(
                zip(*(field.to_pylist() for field in ranges[row].values.flatten()))
            )
            cleaned_text, spans[row] = remove_word_ranges(
                originals[row].as_py(), row_ranges
            )
            cleaned_texts.append(cleaned_text)
        results = pc.replace_with_mask(
            originals, has_ranges, pa.array(cleaned_texts, originals.type)
        )
        return pa.StructArray.from_arrays(
            [results, pa.array(spans, _SPANS_TYPE)], ["text", "spans"]
        )

    return remove_spans_udf(text, word_ranges)
