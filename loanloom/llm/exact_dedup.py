"""Exact deduplication by a tree merge of sorted digest runs, using only Spark SQL functions.

Each input partition hashes its texts into sorted runs of digests. The runs are then merged up a
binomial tree: at each level, a partition merges its runs with those of its next `fan_in - 1` peers
and keeps one entry per text, holding the minimum identifier and the occurrence count.

The digest space is range-partitioned with one tree per range, which limits runs to a few thousand
entries and distributes even the roots across the cluster. A text takes only one entry per run,
however many duplicates it has.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.corpus import (
    drop_null_doc_ids,
    select_documents,
    lower_ascii,
    text_or_empty,
    text_variant,
)
from loanloom.llm.scratch import broadcast_if_small, stored, stored_briefly
from loanloom.operators.joins import join_lookup

KeepPolicy = Literal["smallest", "largest"]

FAN_IN = 8
RUN_ENTRIES = 1024


def find_duplicates(
    docs: DataFrame,
    *,
    keep: KeepPolicy = "smallest",
    ignore_case: bool = False,
    fan_in: int = FAN_IN,
    run_entries: int = RUN_ENTRIES,
) -> DataFrame:
    """Group documents with identical `text` and select a canonical document for each group.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and the text's `variant`.
    `ignore_case` lowercases A-Z first. At every level, entries with the same SHA-256 merge only if
    their lengths and a second hash also match. Each duplicate is then compared byte for byte with
    the canonical text, so a hash collision fails the job instead of dropping a document.

    Null text is treated as empty, and rows with a null `doc_id` are excluded. Rows with the same id
    and text are each counted and get the same result; different texts with the same id are
    evaluated separately.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    normalized_text = lower_ascii(text_or_empty()) if ignore_case else text_or_empty()
    texts = drop_null_doc_ids(docs).select(
        "doc_id", text_variant().alias("variant"), "text"
    )
    digests = stored(_digests(texts.withColumn("text", normalized_text), keep))
    row_count, max_partition_id = digests.agg(F.count("*"), F.max("holder")).first()

    runs = _build_leaf_runs(digests, ranges=row_count // run_entries + 1)
    stride = 1
    while stride <= (max_partition_id or 0):
        stride *= fan_in
        runs = _merge_level(runs, stride)

    # inline_outer stops Spark from adding a non-empty filter, which would recompute each merge.
    groups = runs.select(F.inline_outer("run")).toDF("digest", "keeper", "group_size")
    members = stored(join_lookup(digests.drop("holder"), groups, "digest"))
    _verify_duplicates(texts, normalized_text, members.filter("group_size > 1"))
    return members.select(
        "member.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("member") == F.col("keeper")).alias("kept"),
        F.lower(F.hex(F.substring("digest", 1, 32))).alias("text_sha256"),
        "member.variant",
    )


def drop_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one full row per distinct text. `options` are passed to `find_duplicates`."""
    return select_documents(docs, find_duplicates(docs, **options).filter("kept"))


def _digests(texts: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Compute digests (SHA-256, xxHash64, length) and ids that sort the canonical row first."""
    collision_checks = [
        F.lpad(F.hex(F.xxhash64("text")), 16, "0"),
        F.hex(F.octet_length("text")),
    ]
    digest = F.concat(*map(F.unhex, [F.sha2("text", 256), *collision_checks]))
    rank = {"smallest": F.col("doc_id"), "largest": F.bitwise_not("doc_id")}[keep]
    return texts.select(
        digest.alias("digest"),
        F.struct(rank.alias("rank"), "doc_id", "variant").alias("member"),
        F.spark_partition_id().alias("holder"),
    )


def _build_leaf_runs(digests: DataFrame, ranges: int) -> DataFrame:
    """Build one sorted run per partition and digest range, deduplicated within the partition."""
    prefix = F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("bigint")
    return (
        digests.groupBy("holder", "digest")
        .agg(F.min("member").alias("least"), F.count("*").alias("copies"))
        .groupBy(F.floor(prefix * (ranges / 2**48)).alias("range"), "holder")
        .agg(
            F.sort_array(F.collect_list(F.struct("digest", "least", "copies"))).alias(
                "run"
            )
        )
    )


def _merge_level(runs: DataFrame, stride: int) -> DataFrame:
    """Merge the runs of each range whose partition ids round down to the same multiple of `stride`.

    `sort_array` is a merge sort that detects presorted runs, so it performs the k-way merge. Equal
    digests end up adjacent, with the minimum identifier first.
    """
    entries = F.col("entries")
    group_starts = F.col("heads")

    def is_group_start(index: Column) -> Column:
        return ~entries[index]["digest"].eqNullSafe(F.get(entries, index - 1)["digest"])

    def merge_group(start: Column, group_index: Column) -> Column:
        indices = F.sequence(
            start, F.coalesce(F.get(group_starts, group_index + 1), F.size(entries)) - 1
        )
        zero = F.lit(0).cast("bigint")
        group_size = F.aggregate(
            indices, zero, lambda acc, i: acc + entries[i]["copies"]
        )
        return entries[start].withField("copies", group_size)

    target_partition = F.col("holder") - F.col("holder") % stride
    return (
        runs.groupBy("range", target_partition.alias("holder"))
        .agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("entries"))
        .withColumn(
            "heads", F.filter(F.sequence(F.lit(0), F.size(entries) - 1), is_group_start)
        )
        .select("range", "holder", F.transform(group_starts, merge_group).alias("run"))
    )


def _verify_duplicates(
    texts: DataFrame, normalized_text: Column, members: DataFrame
) -> None:
    """Compare each duplicate with its canonical text and raise on a hash collision."""
    mapping = members.selectExpr(
        "member.doc_id",
        "member.variant",
        "keeper.doc_id AS keep_id",
        "keeper.variant AS original",
    )
    joined = texts.join(broadcast_if_small(mapping.distinct()), ["doc_id", "variant"])
    is_canonical = F.expr("doc_id = keep_id AND variant = original")
    with stored_briefly(joined.withColumn("text", normalized_text)) as df:
        canonical = df.filter(is_canonical).selectExpr(
            "keep_id", "original", "text AS kept_text"
        )
        pairs = join_lookup(
            df.filter(~is_canonical), canonical.distinct(), "keep_id", "original"
        )
        (doc_id,) = pairs.selectExpr(
            "min(doc_id) FILTER (WHERE text != kept_text)"
        ).first()
    if doc_id is not None:
        raise RuntimeError(
            f"document {doc_id} shares all its hashes with a different text"
        )
