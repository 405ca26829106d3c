"""Self-join a corpus on the Jaccard similarity of word n-grams.

1. Texts are deduplicated by shingle set, so that duplicates add no further cost.
2. Sets that match on an LSH band of their MinHash signatures become candidates.
3. Candidates are compared a few values at a time, and pruned as soon as the posterior probability
   of reaching the threshold falls below the tolerance (Satuluri and Parthasarathy, 2012).
4. The remaining candidates' texts are fetched, and their exact similarity is computed.

Bucket sizes are not capped, and pairs exist only inside the tasks of :mod:`.tiles`, which return a
link count and a root for each member. Two optimisations handle large near-duplicate groups:

- Near duplicates share most of their bands, so each set is assigned a ``home``: the smallest id in
  any of its buckets. Sets with the same home are compared once, in a dedicated bucket, and skipped
  in the band buckets.
- If a home group exceeds one block, its sets are first verified against its most central set. Those
  similar enough form a *core*, whose links follow from the triangle inequality without pairwise
  comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from fareloom.llm import minhash
from fareloom.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    map_text_batches,
    run_offsets,
    slice_text_batches,
)
from fareloom.llm.components import connected_components, min_component_ids
from fareloom.llm.frames import broadcast_if_small, select_id_and_text
from fareloom.llm.minhash import N_HASHES, VALUE, SimilarityConfig
from fareloom.llm.tiles import (
    TILE_ASSIGNMENT_SCHEMA,
    TILE_KEY,
    Pairing,
    assign_tiles,
    group_by_tile,
    generate_tile_pairs,
)
from fareloom.workspace import materialize_as_parquet

# A block has about this many shingles, and at most about 512 sets.
BLOCK_SHINGLES = 1 << 20
LEAST_WEIGHT = BLOCK_SHINGLES // 512

# The low byte of a bucket id is its band index. This value marks home buckets.
HOME_BAND = 255

SET = ("doc_id", "text_hash")
SKETCHES = (
    "doc_id long, text_hash long, set_digest binary, n_shingles long, signature binary"
)
MEMBER = "doc_id long, text_hash long, home long, n_copies long"
SURVIVORS = f"{TILE_ASSIGNMENT_SCHEMA}, {MEMBER}, signature binary"
LINKS = "doc_id long, text_hash long, n_linked long, root long"


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for every row.

    Two rows are linked if their similarity is at or above the threshold. ``n_links`` counts the
    other rows linked to a row, including duplicates, and ``class_id`` is the smallest id in its
    connected component. Shingles are compared as 64-bit hashes, and texts are never truncated.

    A text with too few words is a single shingle. Texts that are null or have no words are
    duplicates of each other, as are repeated rows. Components are identified by id, so different
    texts that share an id can merge their components. A row with a null id has a null ``class_id``
    and no links. Empty input returns no rows.
    """
    # Triangle inequality: two sets within half the maximum distance of a third are always linked.
    return _join(docs, similarity, core_similarity=(1 + similarity.threshold) / 2)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Rows with a null id are kept. Rows that share an id are kept or dropped together.
    """
    # Link counts are not needed here, so a core can include every set linked to its centre.
    joined_df = _join(docs, similarity, core_similarity=similarity.threshold)
    components_df = joined_df.groupBy("doc_id").agg(F.max("class_id").alias("kept"))
    duplicates_df = materialize_as_parquet(
        components_df.filter("doc_id != kept").select("doc_id"), "near-duplicates"
    )
    return docs.join(
        broadcast_if_small(duplicates_df),
        docs["doc_id"] == duplicates_df["doc_id"],
        "left_anti",
    )


def _join(
    docs: DataFrame, similarity: SimilarityConfig, core_similarity: float
) -> DataFrame:
    texts_df = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    sketches_df = materialize_as_parquet(
        map_text_batches(texts_df, partial(_compute_sketches, similarity), SKETCHES),
        "sketches",
    )
    sets_df = materialize_as_parquet(_distinct_sets(sketches_df), "shingle-sets")
    colliding_df = materialize_as_parquet(
        _find_colliding_sets(sets_df, similarity), "colliding-sets"
    )
    core_links_df = _find_core_links(
        colliding_df, texts_df, similarity.n_words, core_similarity
    )

    candidates_df = group_by_tile(_assign_candidate_tiles(colliding_df, core_links_df))
    filtered_df = map_batches(
        candidates_df, partial(_filter_candidate_members, similarity), SURVIVORS
    )
    candidate_texts_df = group_by_tile(
        _join_texts(materialize_as_parquet(filtered_df, "survivors"), texts_df)
    )
    links_df = materialize_as_parquet(
        map_batches(
            candidate_texts_df, partial(_verify_candidate_pairs, similarity), LINKS
        ).union(core_links_df),
        "links",
    )

    components_df = connected_components(links_df, "doc_id", "root").toDF(
        "doc_id", "class_id"
    )
    set_results_df = (
        sets_df.join(
            links_df.groupBy(*SET).agg(F.sum("n_linked").alias("n_linked")),
            list(SET),
            "left",
        )
        .join(components_df, "doc_id", "left")
        .selectExpr(
            "set_digest",
            "nvl(class_id, doc_id) AS class_id",
            "n_copies - 1 + nvl(n_linked, 0) AS n_links",
        )
    )
    return sketches_df.join(set_results_df, "set_digest", "left").selectExpr(
        "doc_id",
        "nvl2(doc_id, class_id, NULL) AS class_id",
        "nvl2(doc_id, n_links, 0) AS n_links",
    )


def _join_texts(sets_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join each materialized set to its text, deduplicating the texts on the join key."""
    matched_df = texts_df.join(
        broadcast_if_small(sets_df.select("doc_id")), "doc_id", "left_semi"
    )
    return sets_df.join(matched_df.dropDuplicates(SET), list(SET))


def _compute_sketches(similarity: SimilarityConfig, docs: pa.RecordBatch) -> dict:
    sets = minhash.shingle_sets(docs["text"], similarity.n_words)
    return {
        "doc_id": docs["doc_id"],
        "text_hash": docs["text_hash"],
        "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "n_shingles": [len(shingles) for shingles in sets],
        "signature": to_binary_array(
            minhash.compute_signatures(sets), np.arange(len(sets) + 1) * N_HASHES
        ),
    }


def _distinct_sets(sketches_df: DataFrame) -> DataFrame:
    """Deduplicate by shingle set, keeping the row with the smallest id and the group's row count."""
    weight = greatest("n_shingles", lit(LEAST_WEIGHT)).alias("weight")
    first_row = F.min(struct(*SET, weight, "signature")).alias("first")
    grouped = sketches_df.filter("doc_id IS NOT NULL").groupBy("set_digest")
    sets_df = grouped.agg(first_row, count("*").alias("n_copies"))
    return sets_df.select("set_digest", "first.*", "n_copies")


def _bucket(value: str, band: str | int) -> str:
    return f"shiftleft(xxhash64({value}), 8) | {band}"


def _band_buckets(similarity: SimilarityConfig) -> Column:
    n_bytes = similarity.band_size * VALUE.itemsize
    bucket_sql = _bucket(
        f"substring(signature, band * {n_bytes} + 1, {n_bytes})", "band"
    )
    return expr(
        f"transform(sequence(0, {similarity.n_bands - 1}), band -> {bucket_sql})"
    )


def _find_colliding_sets(sets_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the sets that share a bucket, with their ``buckets``, collision count and ``home``."""
    entries_df = sets_df.select(
        "doc_id", explode(_band_buckets(similarity)).alias("bucket")
    )
    bucket_sizes_df = entries_df.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    # Materialize so that adaptive query execution can split a skewed bucket in the join.
    collisions_df = entries_df.join(
        materialize_as_parquet(bucket_sizes_df.filter("n > 1"), "shared-buckets"),
        "bucket",
    )
    homes_df = collisions_df.groupBy("doc_id").agg(
        F.min("first").alias("home"),
        F.sum("n").alias("n_met"),
        collect_list("bucket").alias("buckets"),
    )
    shared_buckets = array_intersect("buckets", _band_buckets(similarity))
    buckets = array_append(shared_buckets, expr(_bucket("home", HOME_BAND)))
    return (
        sets_df.drop("set_digest")
        .join(homes_df, "doc_id")
        .withColumn("buckets", buckets)
    )


def _find_core_links(
    colliding_df: DataFrame, texts_df: DataFrame, n_words: int, least: float
) -> DataFrame:
    """Return core links for each oversized home group, centred on the set with most collisions."""
    homes_df = colliding_df.groupBy("home").agg(
        F.sum("weight").alias("weight"), F.max(struct("n_met", *SET)).alias("centre")
    )
    oversized_df = materialize_as_parquet(
        homes_df.filter(f"weight > {BLOCK_SHINGLES}").select("home", "centre.*"),
        "homes",
    )
    if oversized_df.isEmpty():
        return colliding_df.selectExpr(*SET, "0L AS n_linked", "home AS root").limit(0)

    centres_df = materialize_as_parquet(
        _join_texts(oversized_df, texts_df).selectExpr("home", "text AS centre"),
        "centres",
    )
    members_df = colliding_df.join(oversized_df, "home", "left_semi").select(
        *SET, "home", "n_copies"
    )
    member_texts_df = _join_texts(
        materialize_as_parquet(members_df, "crowds"), texts_df
    ).join(centres_df, "home")
    core_df = materialize_as_parquet(
        map_text_batches(
            member_texts_df, partial(_filter_near_centre, n_words, least), MEMBER
        ),
        "cores",
    )
    core_sizes_df = core_df.groupBy("home").agg(
        F.sum("n_copies").alias("n"), F.min("doc_id").alias("root")
    )
    core_with_sizes_df = core_df.join(
        materialize_as_parquet(core_sizes_df, "core-sizes"), "home"
    )
    return materialize_as_parquet(
        core_with_sizes_df.selectExpr(*SET, "n - n_copies AS n_linked", "root"),
        "core-links",
    )


def _filter_near_centre(n_words: int, least: float, members: pa.RecordBatch) -> dict:
    centres = members["centre"].dictionary_encode()
    sets = minhash.shingle_sets(
        pa.concat_arrays([members["text"], centres.dictionary]), n_words
    )
    member_indices = np.arange(len(members))
    centre_indices = len(members) + centres.indices.to_numpy()
    core_members = members.filter(
        minhash.jaccard(sets, member_indices, centre_indices) >= least
    )
    return {name: core_members[name] for name in (*SET, "home", "n_copies")}


def _assign_candidate_tiles(
    colliding_df: DataFrame, core_links_df: DataFrame
) -> DataFrame:
    """Assign sets to tiles, skipping pairs within a core and same-home pairs in band buckets."""
    members_df = (
        colliding_df.join(core_links_df.select(*SET, "root"), list(SET), "left")
        .select(*SET, "weight", "home", "root", explode("buckets").alias("bucket"))
        .selectExpr("*", f"if(bucket & 255 = {HOME_BAND}, root, home) AS party")
    )
    assignments_df = assign_tiles(members_df, SET, BLOCK_SHINGLES)
    return assignments_df.join(
        colliding_df.select(*SET, "home", "n_copies", "signature"), list(SET)
    )


def _generate_candidate_pairs(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Pairing]:
    """Yield the pairs that each tile is responsible for, after pruning by signature."""
    for pairs in generate_tile_pairs(batches):
        home_ids = pairs.members["home"].to_numpy()
        band = (pairs.tiles["bucket"].to_numpy() & 255)[pairs.tile[pairs.left]]
        is_eligible = (home_ids[pairs.left] == home_ids[pairs.right]) == (
            band == HOME_BAND
        )
        candidates = pairs.only(is_eligible)
        band = np.where(band == HOME_BAND, 0, band)[is_eligible]
        signatures = np.frombuffer(
            b"".join(candidates.members["signature"].to_pylist()), (VALUE, N_HASHES)
        )
        yield candidates.only(
            minhash.prune_candidate_pairs(
                signatures, candidates.left, candidates.right, band, similarity
            )
        )


def _filter_candidate_members(
    similarity: SimilarityConfig, batches: Batches
) -> Batches:
    """Yield the tile assignments of members that are in a candidate pair in that tile."""
    for tiles, members, tile_indices, left, right in _generate_candidate_pairs(
        similarity, batches
    ):
        paired_indices = np.flatnonzero(np.bincount(np.append(left, right)))
        columns = [
            *tiles.select(TILE_KEY).take(tile_indices[paired_indices]).columns,
            *members.take(paired_indices).columns,
        ]
        yield pa.record_batch(columns, names=[*TILE_KEY, *members.schema.names])


def _verify_candidate_pairs(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Verify pairs exactly and yield each linked member's link count and component root per tile."""
    for _, members, tile_indices, left, right in _generate_candidate_pairs(
        similarity, batches
    ):
        is_linked = np.zeros(len(left), bool)
        member_offsets = run_offsets(tile_indices)
        pair_offsets = run_offsets(tile_indices[left])
        for start, stop in zip(pair_offsets[:-1], pair_offsets[1:]):
            member_start, member_stop = member_offsets[tile_indices[left[start]] :][:2]
            sets = [
                shingles
                for batch in slice_text_batches(
                    [members.slice(member_start, member_stop - member_start)]
                )
                for shingles in minhash.shingle_sets(batch["text"], similarity.n_words)
            ]
            scores = minhash.jaccard(
                sets, left[start:stop] - member_start, right[start:stop] - member_start
            )
            is_linked[start:stop] = scores >= similarity.threshold
        left, right = left[is_linked], right[is_linked]
        n_copies = members["n_copies"].to_numpy()
        n_linked = np.zeros(len(members), np.int64)
        np.add.at(n_linked, np.append(left, right), n_copies[np.append(right, left)])
        root_ids = min_component_ids(members["doc_id"].to_numpy(), left, right)
        links = {name: members[name] for name in SET} | {
            "n_linked": n_linked,
            "root": root_ids,
        }
        yield pa.record_batch(links).filter(n_linked > 0)
