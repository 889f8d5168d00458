"""Find near-duplicates as connected components of an exact Jaccard self-join on word shingles.

1. Deduplicate identical texts and prune those that share too few shingles with all others.
2. Partition the rest into cells that fit in memory, co-locating similar texts where possible.
3. Count the cells' index entries and allocate each set's probes from those counts (see
   :mod:`vaxtally.llm.pigeonhole`).
4. Join each cell with itself and with the first set of every cross-cell posting list it probes.
   This connects most of a near-duplicate cluster, however many cells it spans.
5. Where a probed list still spans several components, replicate the sets outside the largest one
   to the cells on the list's opposite side (index or probe). Every candidate pair is then either
   verified or already connected.

Tasks emit only enough edges to connect each cluster, rather than all of its pairs.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from vaxtally.llm import exchange
from vaxtally.llm.batches import MEGABYTE, rebatch, iter_sorted_groups
from vaxtally.llm.components import connected_components
from vaxtally.llm.corpus import (
    alias_passthrough_columns,
    materialize_lookup,
    text_key,
    text_or_empty,
)
from vaxtally.llm.pigeonhole import (
    Signatures,
    SimilarityConfig,
    fingerprint_sets,
    cluster_similar_texts,
)
from vaxtally.llm.shared_shingles import count_shared_shingles, sketch_texts
from vaxtally.operators.ranking import top_k_per_group
from vaxtally.workspace import (
    materialize,
    materialize_and_count,
    materialize_and_observe,
    materialize_and_release,
)

CELL_BYTES = MEGABYTE

# Fixed per-text overhead when sizing cells. It limits how many very short texts share a cell.
_BYTES_PER_TEXT = 300

# Set ids are below 2 ** 57, which leaves the high bits for a component's size class.
_ID_BITS = 57


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``group`` per row.

    The component id is the smallest ``doc_id`` in the connected component, and ``group`` identifies
    the component independently of document ids. ASCII letters are lowercased, and a text shorter
    than the shingle width forms one shingle. A null text or one without words matches nothing: its
    group is null and its component id is its own id. The similarity threshold is inclusive.

    Each row is matched on its own text, even if ids are duplicated or null. Duplicate rows are
    preserved. Other columns are ignored.
    """
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(f"Not a usable similarity: {similarity}")
    sketches = sketch_texts(docs, similarity.words)
    rows, text_bytes = materialize_and_observe(sketches, F.sum("n_bytes"), "texts")
    shared_counts = materialize_and_release(
        count_shared_shingles(docs, similarity.words, text_bytes), "shared"
    )
    is_candidate = 100 * col("n_shared") >= similarity.percent * col("n_shingles")
    candidates = (
        rows.drop("doc_id")
        .distinct()
        .join(shared_counts, "text_key")
        .where(is_candidate)
    )
    assignments = _assign_cells(candidates, cell_bytes)

    texts = docs.select(text_key().alias("text_key"), text_or_empty().alias("text"))
    cell_texts = materialize(
        texts.join(assignments, "text_key").drop("text_key").distinct(), "cells"
    )
    labels = _cluster_similar_sets(cell_texts, similarity).withColumnRenamed(
        "node", "set_id"
    )

    set_label = coalesce("component", "set_id").cast("string")
    group = when(col("n_shingles") > 0, coalesce(set_label, F.hex("text_key")))
    labeled_sets = materialize(
        assignments.join(labels, "set_id", "left").drop("cell"), "sets"
    )
    grouped = rows.join(labeled_sets, "text_key", "left").withColumn("group", group)
    min_ids = materialize(
        grouped.groupBy("group").agg(F.min("doc_id").alias("first")), "firsts"
    )
    component_id = coalesce("first", "doc_id").alias("component_id")
    return grouped.join(min_ids, "group", "left").select(
        "doc_id", "text_key", "n_shingles", component_id, "group"
    )


def deduplicate(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component and every row without words, preserving the input columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties between different texts are
    broken by hash, and only one copy of a duplicate row is kept.
    """
    doc_id = col("doc_id").cast("long")
    row_key = struct(doc_id.isNull().alias("has_no_id"), doc_id.alias("id"), "text_key")
    members = find_duplicate_groups(docs, similarity).where(col("group").isNotNull())
    members = materialize(
        members.groupBy("group", row_key.alias("identity")).count(), "members"
    )
    canonical_keys = materialize(
        members.groupBy("group").agg(F.min("identity").alias("winner")), "first"
    )
    keep_flags = materialize_lookup(
        members.join(canonical_keys, "group")
        .select("identity", "count", (col("identity") == col("winner")).alias("stays"))
        .where(~col("stays") | (col("count") > 1)),
        row_bytes=96,
    )

    texts, original_columns = alias_passthrough_columns(docs, "doc_id", "text")
    keyed = texts.withColumn("text_key", text_key()).withColumn("identity", row_key)
    flagged = keyed.join(keep_flags, "identity", "left")
    tiebreakers = [to_json(struct(*texts.columns[2:]))]
    deduplicated = top_k_per_group(flagged.where("stays"), ["identity"], tiebreakers, 1)
    return (
        flagged.where(isnull("stays"))
        .select(original_columns)
        .union(deduplicated.select(original_columns))
    )


def _assign_cells(texts: DataFrame, cell_bytes: int) -> DataFrame:
    """Assign a ``set_id`` and a ``cell`` to each distinct text.

    A text's partition key (``home``) is the most widely shared fingerprint in its sketch, weighted
    by text size, so a cluster has few keys. A key with too much data for one cell is salted evenly
    across consecutive cells.
    """
    weight = col("n_bytes").cast("long") + _BYTES_PER_TEXT
    texts, total_bytes = materialize_and_observe(texts, F.sum(weight), "linkable")
    candidate_keys = texts.select(
        "text_key", weight.alias("weight"), explode("sketch").alias("home")
    )
    key_loads = materialize(
        candidate_keys.groupBy("home").agg(F.sum("weight").alias("load")), "homes"
    )
    best_keys = candidate_keys.join(key_loads, "home").groupBy("text_key")
    best_keys = best_keys.agg(F.max(struct("load", "home")).alias("best"))

    salt = pmod(xxhash64("text_key"), ceil(col("best.load") / cell_bytes))
    n_cells = exchange.estimate_num_groups(texts, total_bytes, cell_bytes)
    cell = pmod(F.hash("best.home") + salt, lit(n_cells))
    set_id = monotonically_increasing_id()
    return materialize_lookup(
        best_keys.select("text_key", set_id.alias("set_id"), cell.alias("cell")), 64
    )


def _cluster_similar_sets(
    residents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets' component labels, in the format of :func:`connected_components`."""
    postings = _build_postings(residents, similarity)
    initial_comparisons = postings.where("is_probe").select(
        col("first_set").alias("set_id"), "cell"
    )
    labels = connected_components(
        _verify(residents, initial_comparisons.distinct(), similarity, True)
    )

    pending, n_pending = materialize_and_count(
        _find_pending_comparisons(postings, labels), "visits"
    )
    if n_pending == 0:
        return labels
    return connected_components(
        labels.union(_verify(residents, pending, similarity, False))
    )


def _repartition_by_cell(rows: DataFrame) -> DataFrame:
    """Repartition by cell with a fixed count, so AQE cannot coalesce small but CPU-heavy cells."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, "cell")


def _build_postings(residents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the index entries and selected probes for posting lists that span multiple cells."""

    def build_signatures(cell: pa.Table) -> Signatures:
        sets = fingerprint_sets(cell["text"].combine_chunks(), similarity.words)
        return Signatures(sets, similarity.percent)

    def count_entries(cell: pa.Table) -> pa.Table:
        signatures = build_signatures(cell)
        list_ids, set_indices = signatures.entries()
        first_set = np.full(len(signatures.keys), np.iinfo(np.int64).max)
        np.minimum.at(first_set, list_ids // 2, cell["set_id"].to_numpy()[set_indices])
        lengths = signatures.list_lengths()
        cell_ids = np.full(len(first_set), cell["cell"][0].as_py())
        columns = [cell_ids, signatures.keys, lengths[::2], lengths[1::2], first_set]
        return pa.table(columns, ["cell", "signature", "whole", "deleted", "first_set"])

    def allocate_probes(cell: pa.Table, totals: pa.Table) -> pa.Table:
        signatures = build_signatures(cell)
        key_indices = np.searchsorted(signatures.keys, totals["signature"].to_numpy())
        first_set = np.full(len(signatures.keys), -1)
        first_set[key_indices] = totals["first_set"].to_numpy()
        local_lengths = signatures.list_lengths()
        lengths = local_lengths.copy()
        lengths[2 * key_indices], lengths[2 * key_indices + 1] = (
            totals["whole"],
            totals["deleted"],
        )

        def to_table(
            list_ids: np.ndarray,
            set_indices: np.ndarray,
            mask: np.ndarray,
            is_probe: bool,
        ):
            list_ids, set_indices = (
                list_ids[mask[list_ids]],
                set_indices[mask[list_ids]],
            )
            return pa.table(
                {
                    "cell": cell["cell"].take(set_indices),
                    "set_id": cell["set_id"].take(set_indices),
                    "list": 2 * signatures.keys[list_ids // 2] + list_ids % 2,
                    "is_probe": np.full(len(list_ids), is_probe),
                    "first_set": first_set[list_ids // 2],
                }
            )

        entries = to_table(*signatures.entries(), np.repeat(first_set >= 0, 2), False)
        probes = to_table(*signatures.probes(lengths), lengths > local_lengths, True)
        return pa.concat_tables([entries, probes])

    cells = _repartition_by_cell(residents).groupBy("cell")
    schema = "cell long, signature long, whole long, deleted long, first_set long"
    entry_counts = materialize(cells.applyInArrow(count_entries, schema), "signatures")
    totals = entry_counts.groupBy("signature").agg(
        count("*").alias("cells"),
        F.sum("whole").alias("whole"),
        F.sum("deleted").alias("deleted"),
        F.min("first_set").alias("first_set"),
    )
    cross_cell = totals.where((col("cells") > 1) & (col("whole") + col("deleted") > 0))
    global_counts = entry_counts.select("cell", "signature").join(
        materialize_lookup(cross_cell, 64), "signature"
    )
    schema = "cell long, set_id long, list long, is_probe boolean, first_set long"
    postings = cells.cogroup(
        _repartition_by_cell(global_counts).groupBy("cell")
    ).applyInArrow(allocate_probes, schema)
    return materialize(postings, "postings")


def _find_pending_comparisons(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``(set_id, cell)`` pairs needed to verify all unconnected candidates."""
    sizes = materialize(labels.groupBy("component").count(), "sizes")
    roots = sizes.select(col("component").alias("node"), "component")
    rank = shiftleft(ceil(log2(col("count") + 1)), _ID_BITS) + col("component")
    ranks = labels.union(roots).join(sizes, "component")
    ranks = ranks.select(col("node").alias("set_id"), rank.alias("rank"))
    ranked = postings.join(materialize_lookup(ranks, 32), "set_id", "left")
    ranked = ranked.withColumn("rank", coalesce("rank", "set_id"))

    # A set's posting lists mostly point to the same adjacent cells, so merge those as bitmaps:
    # "street" is the index of a 64-cell block and "doors" is the bitmap of cells within it.
    list_sides = ranked.groupBy(
        "list", "is_probe", shiftright("cell", 6).alias("street")
    ).agg(
        expr("bit_or(shiftleft(1L, int(cell % 64)))").alias("doors"),
        F.min("rank").alias("low"),
        F.max("rank").alias("high"),
    )
    list_sides = materialize(list_sides, "sides")
    is_unresolved = (F.min("low") < F.max("high")) & (
        F.min("is_probe") < F.max("is_probe")
    )
    list_stats = list_sides.groupBy("list").agg(
        F.max("high").alias("largest"), is_unresolved.alias("is_open")
    )
    unresolved = ranked.join(
        materialize_lookup(list_stats.where("is_open"), 32), "list"
    )
    pending_postings = unresolved.where(col("rank") != col("largest"))
    target_cells = list_sides.select(
        "list", (~col("is_probe")).alias("is_probe"), "street", "doors"
    )
    bit_index = explode(
        expr("filter(sequence(0, 63), door -> bit_get(doors, door) = 1)")
    )
    return (
        pending_postings.join(target_cells, ["list", "is_probe"])
        .groupBy("set_id", col("cell").alias("home"), "street")
        .agg(bit_or("doors").alias("doors"))
        .withColumn("door", bit_index)
        .withColumn("cell", 64 * col("street") + col("door"))
        .where(col("cell") != col("home"))
        .select("set_id", "cell")
    )


def _verify(
    residents: DataFrame,
    visits: DataFrame,
    similarity: SimilarityConfig,
    also_unvisited: bool,
) -> DataFrame:
    """Return edges connecting the similar sets among each cell's local and replicated sets.

    ``residents`` holds each set in its assigned cell, and ``visits`` lists the cells to replicate
    it to. Cells that receive no replicas are skipped unless ``also_unvisited`` is set.

    Replicas are processed in bounded batches, so a cell's memory use is independent of their
    number. Their order is deterministic, so a retried task returns the same edges.
    """
    replicas = (
        residents.withColumnRenamed("cell", "home")
        .join(visits, "set_id")
        .where(col("home") != col("cell"))
    )

    def tag_rows(rows: DataFrame, is_replica: int) -> DataFrame:
        return rows.select(
            "text", "set_id", "cell", lit(is_replica).alias("is_visitor")
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cell_batches in iter_sorted_groups(batches, "cell"):
            groups = iter_sorted_groups(cell_batches, "is_visitor")
            local_batches = list(next(groups)[1])
            replica_batches = rebatch(
                chain.from_iterable(rows for _, rows in groups), CELL_BYTES
            )
            first = next(replica_batches, None)
            if first is None and not also_unvisited:
                continue
            for batch in chain(
                [local_batches[0][:0] if first is None else first], replica_batches
            ):
                yield _spanning_links(
                    pa.concat_batches([*local_batches, batch]), similarity
                )

    partitioned = _repartition_by_cell(
        tag_rows(residents, 0).union(tag_rows(replicas, 1))
    )
    sorted_rows = partitioned.sortWithinPartitions("cell", "is_visitor", "set_id")
    return sorted_rows.mapInArrow(find_edges, "set_id long, linked_to long")


def _spanning_links(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    labels = cluster_similar_texts(batch["text"], similarity)
    ids = batch["set_id"].to_numpy()
    min_ids = np.full(len(ids), ids.max())
    np.minimum.at(min_ids, labels, ids)
    edges = pa.record_batch({"set_id": ids, "linked_to": min_ids[labels]})
    return edges.filter(ids != min_ids[labels])
