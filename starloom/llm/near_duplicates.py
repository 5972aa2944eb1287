"""Near-duplicate clustering with circulant MinHash, LSH banding and exact match verification.

Documents that share a band bucket are candidates. Candidate pairs are never materialized, because a
bucket may hold a third of the corpus. Instead:

1. Documents with identical shingle sets are deduplicated.
2. Each candidate is assigned to an anchor, the highest-degree document in its buckets. An anchor's
   candidates are hash-partitioned into bounded blocks, each verified in one task together with the
   anchor. This resolves a group of near duplicates of any size in linear work.
3. If a bucket still has several groups, the documents outside its largest group probe its other
   blocks. In a hot bucket they probe only the blocks selected by their rarest shingles.
4. The few edges between groups are merged with connected components.

Every candidate pair is therefore verified, already connected, or provably below the threshold.
Nothing is capped. The work stays quadratic only for a hot bucket in which nearly all pairs fall
just below the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from starloom.llm.corpus import deduplicate_by_id, exclude_doc_ids
from starloom.llm.minhash import (
    SKETCH_SCHEMA,
    CirculantMinHash,
    SimilarityConfig,
    merge_similar_groups,
    build_shingle_sets,
)
from starloom.llm.ragged import to_list_array, lengths_to_offsets
from starloom.llm.tasks import clean_text, map_texts
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.scratch import materialize

# Target block size. A block holds fewer documents if their shingles exceed BLOCK_SHINGLES.
BLOCK_DOCUMENTS = 128
BLOCK_SHINGLES = 1 << 19
# A bucket is hot if its documents span more than this many blocks.
HOT_BUCKET_BLOCKS = 4


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    docs_per_block: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and a ``kept`` flag.

    The component id is the smallest doc_id in the connected component, and that document is kept. A
    null or empty ``text`` matches nothing. For duplicate ids, the smallest text is used.
    Rows with a null id and other columns are ignored. Empty input gives an empty result.
    """
    docs_with_id = docs.select(col("doc_id").cast("long"), "text").where(
        isnotnull("doc_id")
    )
    return _build_clusters(deduplicate_by_id(docs_with_id), similarity, docs_per_block)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, plus rows with a null id, preserving all columns."""
    docs = deduplicate_by_id(docs)
    docs_with_id = docs.select(col("doc_id").cast("long"), "text").where(
        isnotnull("doc_id")
    )
    return exclude_doc_ids(
        docs,
        _build_clusters(docs_with_id, similarity, BLOCK_DOCUMENTS).where("NOT kept"),
    )


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig, docs_per_block: int
) -> DataFrame:
    sketch = map_texts(
        "text", lambda: CirculantMinHash(similarity), SKETCH_SCHEMA
    ).alias("sketch")
    sketches = materialize(
        docs.select("doc_id", sketch).select("doc_id", "sketch.*"), "sketches"
    )

    non_empty = sketches.where("n_shingles > 0")
    canonical_ids = non_empty.groupBy("set_digest").agg(
        F.min("doc_id").alias("original")
    )
    duplicates = non_empty.select("doc_id", "set_digest").join(
        materialize(canonical_ids, "sets"), "set_digest"
    )
    duplicates = materialize(
        duplicates.where("doc_id != original").drop("set_digest"), "copies"
    )
    unique_sketches = lookup(
        non_empty.drop("set_digest"), duplicates.select("doc_id"), "doc_id", "left_anti"
    )

    components = _link_candidates(unique_sketches, docs, similarity, docs_per_block)
    duplicate_components = duplicates.join(
        components.withColumnRenamed("doc_id", "original"), "original", "left"
    )
    members = components.union(
        duplicate_components.select("doc_id", coalesce("component_id", "original"))
    )
    clusters = sketches.join(materialize(members, "members"), "doc_id", "left")
    clusters = clusters.withColumn("component_id", coalesce("component_id", "doc_id"))
    is_canonical = (col("component_id") == col("doc_id")).alias("kept")
    return clusters.select("doc_id", "n_shingles", "component_id", is_canonical)


def _link_candidates(
    sketches: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    docs_per_block: int,
) -> DataFrame:
    """Return the ``doc_id`` and ``component_id`` of every candidate.

    Joins on bucket, anchor or group have hot keys. Their inputs are materialized and their outputs
    are materialized or reshuffled, which is the plan shape Spark needs to split a skewed join.
    """
    members = _find_shared_buckets(sketches)
    assignments = _assign_blocks(members, docs_per_block)
    texts = lookup(docs, assignments.select("doc_id"), "doc_id", "left_semi")
    texts = materialize(texts.withColumn("text", clean_text("text")), "candidate-texts")

    def verify_blocks(block_rows: DataFrame) -> DataFrame:
        return _verify(
            block_rows.join(sketches, "doc_id").join(texts, "doc_id"), similarity
        )

    anchors = assignments.select(col("block.anchor").alias("doc_id"), "block")
    initial_columns = {"party": lit(0), "group": col("doc_id"), "guest": lit(False)}
    intra_block = verify_blocks(
        assignments.union(anchors).distinct().withColumns(initial_columns)
    )
    groups = materialize(
        intra_block.join(assignments, ["doc_id", "block"]).drop("old_group"), "groups"
    )

    probes = _plan_block_probes(members, groups, texts, similarity)
    target_rows = probes.select("block", "party").distinct().join(groups, "block")
    probe_rows = probes.withColumn("guest", lit(True))
    cross_block = verify_blocks(
        probe_rows.unionByName(target_rows.withColumn("guest", lit(False)))
    )

    # An anchor is a group id in the blocks it anchors, but may be in another group in its own block.
    anchor_edges = groups.select("doc_id", "group").join(anchors, "doc_id", "left_semi")
    edges = cross_block.select("old_group", "group").union(anchor_edges)
    group_components = connected_components(edges.toDF("a", "b"))
    merged = lookup(groups, group_components.toDF("group", "merged"), "group", "left")
    merged = merged.select("doc_id", coalesce("merged", "group").alias("group"))
    merged = materialize(merged, "merged-groups")
    component_ids = materialize(
        merged.groupBy("group").agg(F.min("doc_id").alias("component_id")), "names"
    )
    return materialize(
        merged.join(component_ids, "group").select("doc_id", "component_id"), "linked"
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``bucket`` and its ``count`` for multi-document buckets."""
    members = sketches.select("doc_id", "n_shingles", explode("bands").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    return materialize(members.join(shared_buckets, "bucket"), "bucket-members")


def _assign_blocks(members: DataFrame, docs_per_block: int) -> DataFrame:
    """Assign each candidate ``doc_id`` a ``block``: an anchor and a partition of its candidates."""
    degrees = materialize(
        members.groupBy("doc_id").agg(F.sum("count").alias("degree")), "degrees"
    )
    top_ranked = F.min(struct(-col("degree"), "doc_id")).alias("leader")
    bucket_anchors = materialize(
        members.join(degrees, "doc_id").groupBy("bucket").agg(top_ranked), "leaders"
    )
    doc_anchors = members.join(bucket_anchors, "bucket").groupBy("doc_id", "n_shingles")
    doc_anchors = materialize(
        doc_anchors.agg(F.min("leader")["doc_id"].alias("anchor")), "followers"
    )

    load = F.sum(greatest("n_shingles", lit(BLOCK_SHINGLES // docs_per_block)))
    block_counts = doc_anchors.groupBy("anchor").agg(
        ceil(load / BLOCK_SHINGLES).alias("parts")
    )
    block = struct("anchor", pmod(xxhash64("doc_id"), "parts").alias("part")).alias(
        "block"
    )
    assignments = doc_anchors.join(materialize(block_counts, "parts"), "anchor").select(
        "doc_id", block
    )
    return materialize(assignments, "homes")


def _plan_block_probes(
    members: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return one row per probe: ``doc_id``, ``group``, target ``block`` and batch (``party``)."""
    members = materialize(
        members.select("doc_id", "bucket").join(groups, "doc_id"), "seats"
    )
    blocks = members.select("bucket", col("block").alias("host")).distinct()
    multi_block = (
        blocks.groupBy("bucket").agg(count("*").alias("blocks")).where("blocks > 1")
    )
    group_sizes = members.groupBy("bucket", "group").count()
    largest_group = F.max(struct("count", "group"))["group"].alias("largest")
    multi_group = (
        group_sizes.groupBy("bucket")
        .agg(largest_group, count("*").alias("groups"))
        .where("groups > 1")
    )
    unresolved = members.join(
        materialize(multi_block.join(multi_group, "bucket"), "open-buckets"), "bucket"
    )
    unresolved = materialize(
        unresolved.selectExpr("*", "group != largest AS outsider"), "unsettled"
    )

    regular_members, hot_members = (
        unresolved.where(f"blocks {op} {HOT_BUCKET_BLOCKS}") for op in ("<=", ">")
    )
    targets = regular_members.select("bucket", col("block").alias("host")).distinct()
    probes = (
        regular_members.where("outsider")
        .join(targets, "bucket")
        .select("doc_id", "group", "block", "host")
    )
    if not hot_members.isEmpty():
        probes = probes.unionByName(
            _plan_hot_bucket_probes(hot_members, texts, similarity)
        )
    probes = (
        probes.where("host != block")
        .selectExpr("doc_id", "group", "host AS block")
        .distinct()
    )
    probes = materialize(probes, "visits")
    batch_counts = probes.groupBy("block").agg(
        ceil(count("*") / BLOCK_DOCUMENTS).alias("parties")
    )
    batch_id = pmod(xxhash64("doc_id"), "parties").alias("party")
    return probes.join(materialize(batch_counts, "parties"), "block").select(
        *probes.columns, batch_id
    )


def _plan_hot_bucket_probes(
    hot_members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the target blocks (``host``) that may hold a match for each ``outsider`` document.

    Uses an exact positional filter: with every set ordered rarest first, the overlap of two sets is
    at most the shorter suffix (``left``) from their first common shingle on (Xiao et al., 2008).
    Shingles shared by a whole hot bucket, such as boilerplate or a common source text, therefore
    generate no probes. The bound is tested once per (shingle, set size, suffix length) key, and the
    number of keys per shingle does not grow with the bucket.
    """

    def to_shingle_lists(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, similarity.shingle_words)
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    docs = hot_members.groupBy("doc_id", "group", "block").agg(
        F.max("outsider").alias("outsider")
    )
    shingle = explode(map_texts("text", lambda: to_shingle_lists, "array<long>")).alias(
        "shingle"
    )
    shingles = materialize(
        texts.join(docs, "doc_id").select("doc_id", shingle), "shingles"
    )
    with_counts = shingles.join(
        materialize(shingles.groupBy("shingle").count(), "rarity"), "shingle"
    )
    doc_window = Window.partitionBy("doc_id")
    suffix_length = row_number().over(doc_window.orderBy(desc("count"), "shingle"))
    ranked = with_counts.withColumns(
        {"size": count("*").over(doc_window), "left": suffix_length.cast("long")}
    )
    prefixes = ranked.where(
        (col("count") > 1) & similarity.reached(col("left"), col("size"))
    )
    prefixes = materialize(prefixes.join(docs, "doc_id"), "rarest-shingles")

    key_columns = ["shingle", "host_size", "host_left"]
    postings = prefixes.selectExpr(
        "*", "size AS host_size", "left AS host_left", "block AS host"
    )
    only_group = when(F.min("group") == F.max("group"), F.min("group")).alias(
        "only_group"
    )
    posting_keys = materialize(
        postings.groupBy(key_columns).agg(only_group), "holder-kinds"
    )
    max_overlap = least("left", "host_left")
    may_match = similarity.reached(
        max_overlap, col("size") + col("host_size") - max_overlap
    )
    probes = prefixes.where("outsider").join(posting_keys, "shingle")
    probes = probes.where(may_match).where("group IS DISTINCT FROM only_group")
    targets = postings.select(*key_columns, "host").distinct()
    return probes.join(targets, key_columns).select("doc_id", "group", "block", "host")


def _verify(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Merge matching groups per block and batch, mapping each row's ``old_group`` to a ``group``."""

    def verify_batch(table: pa.Table) -> pa.Table:
        sort_keys = (
            ("guest", "descending"),
            ("leads", "descending"),
            ("doc_id", "ascending"),
        )
        table = table.sort_by(sort_keys).combine_chunks()
        bands = table["bands"].chunk(0).flatten().to_numpy().reshape(len(table), -1)
        old_groups = table["old_group"].to_numpy()
        n_probes = table["guest"].chunk(0).true_count
        new_groups = merge_similar_groups(
            table["text"].chunk(0), bands, old_groups, n_probes, similarity
        )
        return table.select(["doc_id", "block", "old_group"]).append_column(
            "group", [new_groups]
        )

    is_anchor = (col("doc_id") == col("block.anchor")).alias("leads")
    old_group = col("group").alias("old_group")
    batches = rows.select(
        "block", "party", "doc_id", old_group, "guest", is_anchor, "bands", "text"
    )
    batches = batches.groupBy("block", "party")
    block_ddl = "block struct<anchor: long, part: long>"
    return batches.applyInArrow(
        verify_batch, f"doc_id long, {block_ddl}, old_group long, group long"
    )
