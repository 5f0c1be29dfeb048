"""An exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending document frequency. Two sets that overlap in `o` shingles share at
least `m` among the first `size - o + m` of each. A longer prefix costs more lookups but requires
more matches before a pair is verified, so each document picks the `m` with the lowest estimated cost
(Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).

*Equivalent sets* have the same size and differ only in shingles that no other document has: exact
duplicates, or a template filled in with an id or a timestamp. They are equally similar to any other
set, so they are deduplicated before the join. In a large group of near duplicates, those close to
the group's common core form a *clique*: every pair provably meets the threshold, so their links are
counted without pairwise comparison.

Pairs are never materialized as rows. Similar sets are assigned to the same size-bounded block, and
a set probes only the blocks that share a shingle of its prefix. Candidates are verified inside a
task, which emits link counts and just enough edges to span the connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from spectadeck.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    is_run_start,
    offsets_to_parent_indices,
    mix64,
)
from spectadeck.llm.corpus import (
    select_document_texts,
    join_by_doc_id,
    materialize,
    count_text_bytes,
    with_group_aggregates,
)
from spectadeck.llm.repeated_keys import RepeatedKeys, map_repeated_keys
from spectadeck.llm.tasks import Columns, map_groups, map_partitions
from spectadeck.llm.text import TextBatch
from spectadeck.operators.components import connected_components
from spectadeck.operators.joins import join_null_safe
from spectadeck.sources.scratch import ScratchDir

MAX_PREFIX_MATCHES = 8
# Target number of shingles per task on each side of a block (build side and probe side).
BLOCK_SHINGLES = 250_000
# Limit on sets per side, however short they are, since a task's cost grows with the number of pairs.
BLOCK_SETS = 250

_BYTES_PER_WORD = 6
_SIGNATURE_SCHEMA = """doc_id long, n_shingles long, digest binary, shared binary, prefix array<long>,
    matches int, label long, links_twins boolean"""


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words` words
    yields a single shingle; a null or blank text yields none and has no links.

    Returns each document's `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `n_links` (the number of other documents directly linked to it). Rows with a null
    id are dropped, rows with the same id count as one document, and other columns are ignored.
    """
    similarity = Fraction(threshold).limit_denominator(10**6)
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and shingles need a word"
        )
    texts = select_document_texts(docs)
    with ScratchDir(docs.sparkSession) as scratch:
        signatures = map_repeated_keys(
            texts,
            partial(_build_shingle_sets, shingle_words),
            count_text_bytes(texts) // _BYTES_PER_WORD,
            partial(_compute_signatures, similarity),
            _SIGNATURE_SCHEMA,
        )
        signatures = materialize(signatures, scratch)
        candidates = signatures.where("digest IS NOT NULL")
        doc_to_set = with_group_aggregates(
            candidates.select("doc_id", "digest"),
            ["digest"],
            [F.min("doc_id").alias("set_id"), count("*").alias("copies")],
        )
        doc_to_set = materialize(doc_to_set.drop("digest"), scratch)
        sets = join_by_doc_id(
            candidates.drop("digest", "links_twins"),
            doc_to_set.where("doc_id = set_id"),
        )
        links = materialize(
            _link_similar_sets(sets, similarity, block_shingles, scratch), scratch
        )

        roots = connected_components(links.select("set_id", "root")).toDF(
            "set_id", "root"
        )
        degrees = links.groupBy("set_id").agg(F.sum("linked").alias("linked"))
        set_stats = degrees.join(roots, "set_id", "left")
        doc_stats = join_null_safe(doc_to_set, set_stats, ["set_id"], "left")
        result = signatures.join(doc_stats, "doc_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "if(links_twins OR linked > 0, coalesce(root, set_id), doc_id) AS component_id",
            "if(links_twins, copies - 1, 0) + coalesce(linked, 0) AS n_links",
        )
        return materialize(result)


def choose_prefix_match_count(frequencies: np.ndarray, overlap: int) -> int:
    """Return the number of required prefix matches that minimizes a set's estimated cost.

    `frequencies` holds the document frequencies of the set's shared shingles in ascending order.
    Each other document containing a prefix shingle costs one lookup, and each candidate costs a
    comparison of all shared shingles. Documents containing the rarest shingle are assumed to be true
    duplicates, which no prefix filters out. The remaining lookups, divided by the required number
    of matches, give an upper bound on the additional candidates.
    """
    matches = np.arange(1, min(MAX_PREFIX_MATCHES, overlap) + 1)
    prefix_lengths = len(frequencies) - overlap + matches
    lookups = np.cumsum(frequencies[: prefix_lengths[-1]] - 1)[prefix_lengths - 1]
    n_duplicates = frequencies[0] - 1
    n_candidates = n_duplicates + (lookups - n_duplicates * prefix_lengths) / matches
    return int(matches[np.argmin(lookups + n_candidates * len(frequencies))])


def _build_shingle_sets(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = TextBatch.of(texts).lowered().words()
    positions, shingles = words.windows(range(shingle_words))
    short_docs = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    insert_at = np.searchsorted(positions, words.bounds[short_docs])
    short_doc_hashes = words.run_hashes(
        words.bounds[short_docs], words.bounds[short_docs + 1]
    )
    shingles = np.insert(shingles, insert_at, short_doc_hashes)
    doc_indices = np.insert(words.owners[positions], insert_at, short_docs)
    dedup_keys = shingles + doc_indices.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(dedup_keys)
    is_distinct = np.empty(len(order), bool)
    is_distinct[order] = is_run_start(dedup_keys[order])
    return shingles[is_distinct], np.bincount(
        doc_indices[is_distinct], minlength=len(texts)
    )


def _compute_signatures(similarity: Fraction, block: RepeatedKeys) -> Columns:
    """Compute each document's set size, and its prefix if it shares enough shingles to have a link.

    Shingles that occur only once sort first and can never match, so they only count towards the
    size. Equivalent sets have the same `digest`, and `links_twins` is true if they also meet the
    threshold with each other.
    """
    names = ("digest", "shared", "prefix", "matches", "label")
    columns = {name: [None] * len(block.doc_ids) for name in names}
    numer, denom = similarity.as_integer_ratio()
    sizes = block.n_keys
    n_shared = np.diff(block.bounds)
    min_overlaps = -(-sizes * numer // denom)
    for doc in np.flatnonzero((n_shared >= min_overlaps) & (sizes > 0)):
        doc_slice = slice(block.bounds[doc], block.bounds[doc + 1])
        order = np.lexsort((block.keys[doc_slice], block.counts[doc_slice]))
        shared = block.keys[doc_slice][order]
        frequencies = block.counts[doc_slice][order]
        matches = choose_prefix_match_count(frequencies, min_overlaps[doc])
        columns["digest"][doc] = xxh3_128_digest(shared, seed=int(sizes[doc]))
        columns["shared"][doc] = shared.tobytes()
        columns["prefix"][doc] = shared[
            : len(shared) - min_overlaps[doc] + matches
        ].view(np.int64)
        columns["matches"][doc] = matches
        columns["label"][doc] = _compute_minhash_label(shared, frequencies)
    links_equivalents = (denom * n_shared >= numer * (2 * sizes - n_shared)) & (
        sizes > 0
    )
    return {
        "doc_id": block.doc_ids,
        "n_shingles": sizes,
        "links_twins": links_equivalents,
        **columns,
    }


def _compute_minhash_label(shared: np.ndarray, frequencies: np.ndarray) -> int:
    """Compute a MinHash that near duplicates almost always share. It is only used as a blocking key.

    Shingles far rarer than the median (edits) or far more common (boilerplate) are excluded.
    """
    median = frequencies[len(frequencies) // 2]
    typical_shingles = shared[(2 * frequencies >= median) & (frequencies <= 2 * median)]
    return int(mix64(typical_shingles).view(np.int64).min())


def _link_similar_sets(
    sets: DataFrame, similarity: Fraction, block_shingles: int, scratch: ScratchDir
) -> DataFrame:
    """Return rows of `set_id`, a `root` in its component and a partial count of `linked` documents."""
    load = expr(
        f"greatest(octet_length(shared) div 8, {block_shingles // BLOCK_SETS:d})"
    )
    sets = materialize(sets.withColumn("load", load), scratch)
    cores = materialize(_find_cores(sets, block_shingles), scratch)
    members = materialize(_find_clique_members(sets, cores, similarity), scratch)
    assignments = materialize(_assign_blocks(sets, members, block_shingles), scratch)
    probes = materialize(_plan_block_probes(sets, assignments), scratch)
    probes = materialize(
        _split_by_load(probes, "block", block_shingles).drop("parts"), scratch
    )

    block_parts = probes.select("block", "part").distinct()
    build_side = assignments.selectExpr("doc_id", "load", "home", "home AS block").join(
        block_parts, "block"
    )
    both_sides = build_side.withColumn("visiting", lit(False)).unionByName(
        probes.withColumn("visiting", lit(True))
    )
    payloads = sets.select(
        "doc_id",
        "n_shingles",
        "copies",
        "matches",
        "shared",
        size("prefix").alias("prefix_size"),
    )
    verified = map_groups(
        both_sides.join(payloads, "doc_id"),
        ["block", "part"],
        partial(_settle_visits, similarity),
        "set_id long, root long, linked long",
    )
    aggregates = [F.min("doc_id").alias("root"), F.sum("copies").alias("documents")]
    cliques = with_group_aggregates(members, ["clique"], aggregates)
    return verified.union(cliques.selectExpr("doc_id", "root", "documents - copies"))


def _find_cores(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Find the `core` of each `clique`, taking one candidate per part of each oversized label."""
    salted = _split_by_load(
        sets.select("doc_id", "label", "load"), "label", block_shingles
    )
    oversized = join_by_doc_id(
        sets.select("doc_id", "shared"), salted.where("parts > 1")
    )
    candidate_cores = map_groups(
        oversized,
        ["label", "part"],
        _propose_core,
        "clique long, core binary, labels array<long>",
    )
    return candidate_cores.groupBy("clique", "core", "labels").agg(
        count("*").alias("votes")
    )


def _propose_core(rows: pa.Table) -> Columns:
    """Return the shingles in a majority of `rows` as a `core`, with its possible MinHash `labels`."""
    shingles, counts = np.unique(
        from_binary_array(rows["shared"], np.uint64)[0], return_counts=True
    )
    core = shingles[2 * counts > len(rows)]
    return {
        "clique": np.array([xxh3_64_intdigest(core)], np.uint64).view(np.int64),
        "core": [core.tobytes()],
        "labels": [mix64(core).view(np.int64)],
    }


def _find_clique_members(
    sets: DataFrame, cores: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the `doc_id`, `copies` and `clique` of each set that is close to a core.

    A set is compared with the most-voted core that contains its label's shingle, so a near duplicate
    whose edit changed its label still joins the same clique as the others.
    """
    label_cliques = cores.select("clique", "votes", explode("labels").alias("label"))
    label_cliques = label_cliques.groupBy("label").agg(
        expr("max_by(clique, (votes, clique)) AS clique")
    )
    candidates = sets.select("doc_id", "label", "n_shingles", "copies", "shared")
    candidates = join_null_safe(candidates, label_cliques, ["label"])
    return map_partitions(
        join_null_safe(candidates, cores.select("clique", "core"), ["clique"]),
        partial(map, partial(_filter_close_to_core, similarity)),
        "doc_id long, copies long, clique long",
    )


def _filter_close_to_core(similarity: Fraction, rows: pa.RecordBatch) -> Columns:
    """Keep the sets that differ from their core by at most half of what the threshold allows.

    The intersection of two sets is at least the core minus what either is missing, and their union
    is at most the core plus what either adds. Any two sets kept for a core thus meet the threshold.
    """
    (shared, offsets), (cores, core_offsets) = (
        from_binary_array(rows[name], np.uint64) for name in ("shared", "core")
    )
    pairs = zip(np.split(shared, offsets[1:-1]), np.split(cores, core_offsets[1:-1]))
    overlaps = np.array(
        [
            len(np.intersect1d(hashes, core, assume_unique=True))
            for hashes, core in pairs
        ]
    )
    core_sizes = np.diff(core_offsets)
    n_missing = core_sizes - overlaps
    n_extra = rows["n_shingles"].to_numpy() - overlaps
    numer, denom = similarity.as_integer_ratio()
    return rows.filter(
        denom * (core_sizes - 2 * n_missing) >= numer * (core_sizes + 2 * n_extra)
    )


def _assign_blocks(
    sets: DataFrame, members: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each set a block (`home`) and a block group (`district`).

    The group covers all blocks of the set's clique, or just its own block if it is not in a clique.
    """
    labelled = join_by_doc_id(
        sets.select("doc_id", "label", "load"), members.drop("copies"), "left"
    )
    labelled = labelled.withColumn("label", coalesce("clique", "label"))
    return _split_by_load(labelled, "label", block_shingles).selectExpr(
        "doc_id",
        "load",
        "xxhash64(label, part) AS home",
        "struct(clique IS NULL AS loose, coalesce(clique, home) AS id) AS district",
    )


def _plan_block_probes(sets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the `block`s that each set must probe.

    In each pair, the set that sorts later by `district` and id is the probe side. Cliques sort first,
    so their many members are not shuffled just to be compared with a single non-member.
    """
    postings = join_by_doc_id(sets.select("doc_id", "prefix"), assignments)
    postings = postings.select(*assignments.columns, explode("prefix").alias("shingle"))
    targets = postings.groupBy("shingle", col("district").alias("target"))
    targets = targets.agg(F.min("doc_id").alias("first_resident"))
    is_later = "target < district OR target = district AND target.loose AND first_resident < doc_id"
    probes = postings.join(targets, "shingle").where(is_later)
    probes = probes.select("doc_id", "load", "home", "target").distinct()
    blocks = assignments.selectExpr("district AS target", "home AS block").distinct()
    return join_null_safe(probes, blocks, ["target"]).drop("target")


def _split_by_load(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Salt rows with a `part`, using enough `parts` per key to keep each part's `load` near `limit`."""
    with_parts = with_group_aggregates(
        rows, [key], [expr(f"sum(load) div {limit:d} + 1 AS parts")]
    )
    return with_parts.withColumn("part", pmod(xxhash64("doc_id", key), "parts"))


@dataclass(frozen=True)
class _ShingleSets:
    """The sets of one task, with their shared shingles dictionary-encoded as ids starting at 0."""

    shingles: np.ndarray
    bounds: np.ndarray
    prefix_sizes: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _ShingleSets:
        hashes, offsets = from_binary_array(rows["shared"], np.uint64)
        distinct, shingles = np.unique(hashes, return_inverse=True)
        return cls(
            shingles,
            offsets,
            rows["prefix_size"].to_numpy(),
            np.zeros(len(distinct), bool),
        )

    def prefix(self, row: int) -> np.ndarray:
        return self.shingles[
            self.bounds[row] : self.bounds[row] + self.prefix_sizes[row]
        ]

    def prefix_index(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build an inverted index of the prefixes of `rows`, as row indices and per-shingle offsets."""
        shingles = self.shingles[
            concat_ranges(self.bounds[rows], self.prefix_sizes[rows])
        ]
        row_indices = rows[
            offsets_to_parent_indices(lengths_to_offsets(self.prefix_sizes[rows]))
        ]
        offsets = lengths_to_offsets(np.bincount(shingles, minlength=len(self.marks)))
        return row_indices[np.argsort(shingles)], offsets

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        row_shingles = self.shingles[self.bounds[row] : self.bounds[row + 1]]
        lengths = self.bounds[other_rows + 1] - self.bounds[other_rows]
        self.marks[row_shingles] = True
        is_shared = self.marks[
            self.shingles[concat_ranges(self.bounds[other_rows], lengths)]
        ]
        self.marks[row_shingles] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )


def _settle_visits(similarity: Fraction, rows: pa.Table) -> Columns:
    """Find every link between the probe side (`visiting`) and the build side of a block."""
    ids, sizes, copies, matches, is_probe = (
        rows[name].to_numpy()
        for name in ("doc_id", "n_shingles", "copies", "matches", "visiting")
    )
    in_own_block = rows["home"].to_numpy() == rows["block"].to_numpy()
    numer, denom = similarity.as_integer_ratio()
    sets = _ShingleSets.of(rows)
    postings, offsets = sets.prefix_index(np.flatnonzero(~is_probe))
    set_ids, nodes = np.unique(ids, return_inverse=True)
    roots = np.arange(len(set_ids))
    link_counts = np.zeros(len(set_ids), np.int64)
    for probe in np.flatnonzero(is_probe):
        prefix = sets.prefix(probe)
        matched_rows = postings[
            concat_ranges(offsets[prefix], offsets[prefix + 1] - offsets[prefix])
        ]
        hit_counts = np.bincount(matched_rows)
        candidates = np.flatnonzero(hit_counts)
        min_sizes = np.minimum(sizes[candidates], sizes[probe])
        size_sums = sizes[candidates] + sizes[probe]
        is_eligible = (
            (hit_counts[candidates] >= np.minimum(matches[candidates], matches[probe]))
            & (denom * min_sizes >= numer * (size_sums - min_sizes))
            & (~in_own_block[probe] | (ids[candidates] < ids[probe]))
        )
        overlaps = sets.overlaps(probe, candidates[is_eligible])
        neighbors = candidates[is_eligible][
            denom * overlaps >= numer * (size_sums[is_eligible] - overlaps)
        ]
        link_counts[nodes[probe]] += copies[neighbors].sum()
        link_counts[nodes[neighbors]] += copies[probe]
        roots_to_merge = roots[nodes[np.append(neighbors, probe)]]
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    has_link = link_counts > 0
    return {
        "set_id": set_ids[has_link],
        "root": set_ids[roots[has_link]],
        "linked": link_counts[has_link],
    }
