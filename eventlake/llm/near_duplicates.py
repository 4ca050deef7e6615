"""Groups near-duplicate documents by the Jaccard similarity of their word shingle sets.

Documents with identical sets are deduplicated first. The rest are bucketed by locality-sensitive hashing (LSH) on
bands of SetSketch registers. Candidate pairs from a bucket are filtered by their sketches, and become edges only
if verified against the full sets. No bucket is ever exploded into one row per pair:

1. Each member is compared with the bucket's leader (lowest id), which connects most of even a huge cluster.
2. If a bucket still spans several components, the members outside the largest are compared with all members,
   in tiles of bounded size. This checks every edge that could merge two components.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    row_indices,
    row_sums,
    run_offsets,
    run_start_mask,
    concat_ranges,
    to_binary,
    window_hashes,
)
from eventlake.llm.corpus import (
    Columns,
    Store,
    arrow_schema,
    materialize,
    map_slices,
    scratch_tables,
    select_texts,
)
from eventlake.llm.setsketch import REGISTER, may_reach_threshold, sketch
from eventlake.llm.words import TokenizedTexts
from eventlake.operators.components import connected_components
from eventlake.operators.prefilter import selective_join
from eventlake.operators.skew import estimate_hot_keys, salted_join

# Approximate number of shingles per tile side. Each document counts as at least 1/512 of this.
TILE_SHINGLES = 1 << 20

_BAND_REGISTERS = 5
_SKETCH_BATCH_BYTES = 128 << 10
_PAIR_BATCH_SIZE = 4096
_EDGE_SCHEMA = "one bigint, other bigint"
_TILE_KEY = ["bucket", "low", "high"]
_TILE_ASSIGNMENT_SCHEMA = "bucket bigint, low int, high int, block int, band int, doc_id bigint, component bigint"


@dataclass(frozen=True)
class Similarity:
    """Documents match if their sets of ``shingle_words``-word shingles reach a Jaccard similarity of ``percent``.

    The band count is chosen so that a pair exactly at the threshold shares no band with probability below ``miss``.
    """

    percent: int = 80
    shingle_words: int = 5
    miss: float = 1e-6

    def __post_init__(self):
        if not (
            50 <= self.percent <= 100 and self.shingle_words > 0 and 0 < self.miss < 1
        ):
            raise ValueError(
                "percent must lie from 50 to 100, shingle_words above 0, and miss between 0 and 1"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** _BAND_REGISTERS
        return math.ceil(math.log(self.miss, band_miss_prob)) if band_miss_prob else 1

    def holds(
        self, overlaps: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self.percent * (left_sizes + right_sizes - overlaps)


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's ``n_shingles``, its ``component_id`` (the lowest ``doc_id`` in its connected
    component), and ``kept``, which is true for the document with that id.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is treated
    as a single shingle. A null, empty or blank text has no shingles and matches nothing. Rows with a null id are
    dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs)
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_sketch_texts(texts, similarity, "digest binary"))
        canonical_ids = store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        deduplicated = sketches.join(
            canonical_ids, F.col("doc_id") == F.col("first"), "left_semi"
        )
        members = store(_shared_bucket_members(deduplicated, similarity, store))
        candidate_texts = selective_join(
            texts, store(members.select("doc_id").distinct()), "doc_id", "left_semi"
        )
        doc_shingles = store(
            _sketch_texts(candidate_texts, similarity, "shingles binary")
        )
        initial_components = connected_components(
            store(_edges_to_leaders(members, doc_shingles, similarity))
        )
        assignments = _assign_tiles(
            store(_with_component(members, "doc_id", initial_components)),
            tile_shingles,
            store,
        )
        components = connected_components(
            initial_components.union(
                store(_edges_in_tiles(assignments, doc_shingles, similarity))
            )
        )
        digest_components = _with_component(canonical_ids, "first", components)
        labelled_docs = salted_join(
            sketches.drop("registers"), digest_components, ["digest"], "left"
        )
        component = F.coalesce("component", "doc_id")
        is_kept = (component == F.col("doc_id")).alias("kept")
        return materialize(
            labelled_docs.select(
                "doc_id", "n_shingles", component.alias("component_id"), is_kept
            )
        )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the offsets that delimit the texts."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    starts = words.bounds + (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = run_start_mask(shingles, row_indices(offsets))
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _sketch_texts(
    texts: DataFrame, similarity: Similarity, set_column_ddl: str
) -> DataFrame:
    """Compute each text's ``n_shingles`` and ``registers``, plus either its ``shingles`` or only their ``digest``."""
    num_registers = similarity.bands * _BAND_REGISTERS

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "registers": to_binary(
                sketch(shingles, offsets, num_registers),
                np.arange(len(offsets)) * num_registers,
            ),
            "digest": [
                xxhash.xxh3_128_digest(text_shingles)
                for text_shingles in np.split(shingles, offsets[1:-1])
            ],
            "shingles": to_binary(shingles, offsets),
        }

    schema = f"doc_id bigint, n_shingles bigint, registers binary, {set_column_ddl}"
    return map_slices(texts, sketch_batch, schema, size=_SKETCH_BATCH_BYTES)


def _shared_bucket_members(
    sketches: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return one row per document and ``band`` whose ``bucket`` has multiple members, with the bucket's ``leader``."""
    band_bytes = _BAND_REGISTERS * REGISTER.itemsize
    bands = [
        F.substring("registers", band * band_bytes + 1, band_bytes)
        for band in range(similarity.bands)
    ]
    buckets = [F.xxhash64(F.lit(band), values) for band, values in enumerate(bands)]
    banded = sketches.select(
        "doc_id", "n_shingles", F.posexplode(F.array(*buckets)).alias("band", "bucket")
    )
    id_ranges = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return salted_join(
        banded, store(id_ranges.filter("leader < last").drop("last")), ["bucket"]
    )


def _with_component(
    df: DataFrame, node_column: str, components: DataFrame
) -> DataFrame:
    joined = df.join(
        components.withColumnRenamed("node", node_column), node_column, "left"
    )
    return joined.withColumn("component", F.coalesce("component", node_column))


def _register_matrix(registers: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary(registers, REGISTER)[0].reshape(len(registers), -1)


def _edges_to_leaders(
    members: DataFrame, doc_shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    pairs = (
        members.filter("doc_id != leader")
        .selectExpr("doc_id AS one", "leader AS other")
        .distinct()
    )
    hot_leaders = estimate_hot_keys(members.select("leader"))

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        lookup = doc_shingles.select("doc_id", *columns)
        left, right = (
            lookup.toDF(side, *[f"{side}_{name}" for name in columns])
            for side in pairs.columns
        )
        return salted_join(pairs.join(left, "one"), right, ["other"], hot=hot_leaders)

    def filter_by_sketch(batch: pa.RecordBatch) -> Columns:
        sizes = batch["one_n_shingles"].to_numpy(), batch["other_n_shingles"].to_numpy()
        registers = _register_matrix(batch["one_registers"]), _register_matrix(
            batch["other_registers"]
        )
        is_candidate = may_reach_threshold(similarity.percent / 100, *registers, *sizes)
        return {side: batch[side].filter(is_candidate) for side in ("one", "other")}

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        (left, left_offsets), (right, right_offsets) = (
            from_binary(batch[f"{side}_shingles"], np.uint64)
            for side in ("one", "other")
        )
        set_pairs = zip(
            np.split(left, left_offsets[1:-1]), np.split(right, right_offsets[1:-1])
        )
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs]
        )
        is_match = similarity.holds(
            overlaps, np.diff(left_offsets), np.diff(right_offsets)
        )
        return {side: batch[side].filter(is_match) for side in ("one", "other")}

    candidates = map_slices(
        join_both_sides(pairs, "n_shingles", "registers"),
        filter_by_sketch,
        _EDGE_SCHEMA,
        "one_registers",
    )
    return map_slices(
        join_both_sides(candidates, "shingles"),
        verify_pairs,
        _EDGE_SCHEMA,
        "one_shingles",
    )


def _assign_tiles(members: DataFrame, tile_shingles: int, store: Store) -> DataFrame:
    """Assign tiles to the members of buckets that span several components.

    Each bucket is split into blocks: first those of its minor components, then those of its largest component.
    A tile pairs a ``low`` minor-component block with any ``high`` block where ``high >= low``.
    """
    weight = F.sum(
        F.least(
            F.greatest(F.col("n_shingles") / tile_shingles, F.lit(1 / 512)), F.lit(1)
        )
    ).alias("weight")
    component_weights = members.groupBy("bucket", "component").agg(weight)
    bucket_stats = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.max("weight")).cast("int").alias("main_blocks"),
        F.ceil(F.sum("weight") - F.max("weight")).cast("int").alias("stray_blocks"),
    )
    is_minor = F.col("component") != F.col("largest")
    doc_hash = F.hash("doc_id")
    block = F.when(is_minor, F.pmod(doc_hash, "stray_blocks")).otherwise(
        F.col("stray_blocks") + F.pmod(doc_hash, "main_blocks")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.col("stray_blocks") + F.when(is_minor, F.col("main_blocks")).otherwise(0) - 1,
    )
    return salted_join(
        members, store(bucket_stats.filter("stray_blocks > 0")), ["bucket"]
    ).select(
        "bucket",
        "band",
        "doc_id",
        "component",
        block.alias("block"),
        paired_blocks.alias("partners"),
    )


def _edges_in_tiles(
    assignments: DataFrame, doc_shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find edges between components. Sketches are shuffled to every tile, full sets only for candidate pairs."""
    assignment_schema = arrow_schema(_TILE_ASSIGNMENT_SCHEMA)
    edge_schema = arrow_schema(_EDGE_SCHEMA)

    def filter_by_sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_rows = pa.RecordBatch.from_struct_array(batch["seats"].flatten())
            has_candidate = np.zeros(len(tile_rows), bool)
            for left, right in _candidate_pairs(tile_rows, similarity):
                has_candidate[left] = has_candidate[right] = True
            yield tile_rows.select(assignment_schema.names).filter(has_candidate).cast(
                assignment_schema
            )

    def verify_tile(tile_rows: pa.Table) -> pa.Table:
        tile_rows = tile_rows.sort_by("block")
        shingles, offsets = from_binary(tile_rows["shingles"], np.uint64)
        shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)
        old_labels = tile_rows["component"].to_numpy()
        labels = old_labels.copy()
        last_seen_in = np.full(len(shingle_ids), -1, np.int32)
        for left, right in _candidate_pairs(tile_rows, similarity):
            runs = run_offsets(left)
            for row, candidates in zip(left[runs[:-1]], np.split(right, runs[1:-1])):
                candidates = candidates[labels[candidates] != labels[row]]
                last_seen_in[shingle_ids[offsets[row] : offsets[row + 1]]] = row
                candidate_shingles = shingle_ids[
                    concat_ranges(offsets[candidates], sizes[candidates])
                ]
                overlaps = row_sums(
                    last_seen_in[candidate_shingles] == row,
                    lengths_to_offsets(sizes[candidates]),
                )
                labels_to_merge = labels[
                    np.append(
                        candidates[
                            similarity.holds(overlaps, sizes[row], sizes[candidates])
                        ],
                        row,
                    )
                ]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return pa.table(
            {
                "one": old_labels[labels != old_labels],
                "other": labels[labels != old_labels],
            },
            edge_schema,
        )

    sketches = assignments.join(doc_shingles.drop("shingles"), "doc_id").withColumn(
        "partner", F.explode("partners")
    )
    tiled = sketches.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    tile_rows = F.sort_array(
        F.collect_list(F.struct(*assignment_schema.names, "n_shingles", "registers"))
    ).alias("seats")
    candidate_docs = (
        tiled.groupBy(*_TILE_KEY)
        .agg(tile_rows)
        .select("seats")
        .filter("size(seats) > 1")
        .mapInArrow(filter_by_sketch, _TILE_ASSIGNMENT_SCHEMA)
    )
    return (
        candidate_docs.join(doc_shingles, "doc_id")
        .groupBy(*_TILE_KEY)
        .applyInArrow(verify_tile, _EDGE_SCHEMA)
    )


def _candidate_pairs(
    tile_rows: pa.Table | pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs that pass the sketch filter. The input must be complete tiles, each sorted by block.

    A pair is emitted only for the first band it shares, so that it is verified only once.
    """
    bucket, low, high, block, band, component, sizes = (
        tile_rows[name].to_numpy()
        for name in (*_TILE_KEY, "block", "band", "component", "n_shingles")
    )
    registers = _register_matrix(tile_rows["registers"])
    tile_offsets = run_offsets(bucket, low, high)
    block_offsets = run_offsets(bucket, low, high, block)
    right_starts = np.where(
        low == high,
        np.arange(len(tile_rows)) + 1,
        block_offsets[row_indices(block_offsets) + 1],
    )
    pair_counts = tile_offsets[row_indices(tile_offsets) + 1] - right_starts
    for rows in np.split(
        np.arange(len(tile_rows)),
        run_offsets(lengths_to_offsets(pair_counts)[:-1] // _PAIR_BATCH_SIZE)[1:-1],
    ):
        left, right = np.repeat(rows, pair_counts[rows]), concat_ranges(
            right_starts[rows], pair_counts[rows]
        )
        sizes_compatible = similarity.holds(
            np.minimum(sizes[left], sizes[right]), sizes[left], sizes[right]
        )
        left, right = (
            side[sizes_compatible & (component[left] != component[right])]
            for side in (left, right)
        )
        is_candidate = may_reach_threshold(
            similarity.percent / 100,
            registers[left],
            registers[right],
            sizes[left],
            sizes[right],
        )
        left, right = left[is_candidate], right[is_candidate]
        register_matches = (registers[left] == registers[right]).reshape(
            len(left), similarity.bands, _BAND_REGISTERS
        )
        is_first_shared_band = register_matches.all(axis=2).argmax(axis=1) == band[left]
        yield left[is_first_shared_band], right[is_first_shared_band]
