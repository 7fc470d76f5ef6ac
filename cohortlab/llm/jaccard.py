"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, VLDB 2021).

A document's overlap with the union of a group's shingles is an upper bound on its overlap with any member.
This bound prunes candidates at two levels:

1. The coarsest group is the rest of the corpus. A document with too many shingles outside that union cannot
   match, which prunes most of a corpus. The remaining documents are deduplicated by shingle set.
2. Similar sets are partitioned into groups, and each group's union is stored. Each set probes the groups
   that contain one of its rarest shingles, bounds its overlap using the union, and scans only the groups
   whose bound meets the threshold. Their members are then verified exactly.

Groups are built from verified edges, so each lies within one connected component. When computing components, a
set can therefore skip its own group, and a large cluster of near duplicates costs a few comparisons per member
instead of an all-pairs comparison. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortlab.functions.columns import column
from cohortlab.llm.components import connected_components
from cohortlab.llm.corpus import select_id_and_text
from cohortlab.llm.shingles import count_exclusive_shingles, build_shingle_sets
from cohortlab.llm.similarity import JaccardThreshold
from cohortlab.sources.scratch import materialize, working_tables

# Large groups are split into parts of roughly this many shingles, each with its own union.
PART_SHINGLES = 50_000
# Number of smallest hashes per set used as blocking keys when forming groups.
GROUPING_HASHES = 3


def near_duplicate_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct n-grams of
    ``shingle_words`` words; a shorter text forms a single shingle. Two documents match if the Jaccard
    similarity of their sets is at least ``threshold``.

    Null or blank text has an empty set and never matches. A row with a null id never matches either, and gets a
    null component. Rows with the same id and text get the same result. Other columns are ignored, and empty
    input yields empty output. A very long text needs about ten times its size in memory.
    """
    with working_tables(docs.sparkSession) as store:
        matrix = _TokenGroupMatrix(
            select_id_and_text(docs, id_col, text_col), threshold, shingle_words, store
        )
        components = connected_components(
            matrix.links_between_groups(), store
        ).withColumnRenamed("id", "group")
        labels = matrix.sets.join(components.hint("merge"), "group", "left")
        return materialize(
            matrix.per_document(labels, coalesce("component", "group"), "component_id")
        )


def near_duplicate_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each row's set; see :func:`near_duplicate_components`.

    Returns:
        The pairs, with ``set_id``, a larger ``other_set_id`` and ``similarity``; and for every row ``doc_id``,
        ``n_shingles`` and ``set_id``, the smallest id with the same set. A cluster of n distinct near
        duplicates yields up to n(n-1)/2 pairs, so prefer components unless you need the pairs themselves.
    """
    with working_tables(docs.sparkSession) as store:
        matrix = _TokenGroupMatrix(
            select_id_and_text(docs, id_col, text_col), threshold, shingle_words, store
        )
        return materialize(matrix.all_links()), materialize(
            matrix.per_document(matrix.sets, col("id"), "set_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full rows with the smallest id in each connected component. Unmatched rows are always kept.

    Documents are identified by id, so rows that share an id are kept or dropped together.
    """
    components = near_duplicate_components(
        docs, threshold, shingle_words, id_col, text_col
    )
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    rows = docs.select(
        struct("*").alias("row"), column(id_col).cast("long").alias("doc_id")
    )
    return rows.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti").select(
        "row.*"
    )


class _TokenGroupMatrix:
    """Similarity search index over the distinct candidate ``sets``, each with an ``id`` and a ``group``."""

    def __init__(
        self,
        texts: DataFrame,
        threshold: float,
        shingle_words: int,
        store: Callable[[DataFrame], DataFrame],
    ):
        self._threshold = JaccardThreshold(threshold)
        self._store = store
        exclusive_counts = store(count_exclusive_shingles(texts, shingle_words))
        with_counts = texts.join(
            exclusive_counts.hint("shuffle_hash"), "doc_id", "left"
        ).fillna({"n_private": 0})
        fingerprint = when(
            F.size("shingles") > 0,
            array(*(xxhash64(lit(seed), "shingles") for seed in (0, 1))),
        )
        self._documents = store(
            build_shingle_sets(with_counts, shingle_words, self._threshold).withColumn(
                "fingerprint", fingerprint
            )
        )

        by_fingerprint = self._documents.filter(isnotnull("fingerprint")).groupBy(
            "fingerprint", "size"
        )
        sets = store(
            by_fingerprint.agg(
                F.min("doc_id").alias("id"),
                F.min("n_private").alias("n_private"),
                first("shingles").alias("shingles"),
            )
        )
        groups = connected_components(self._links_to_leaders(sets), store)
        self.sets = sets.join(groups.hint("shuffle_hash"), "id", "left").select(
            "id",
            "fingerprint",
            "size",
            "shingles",
            coalesce("component", "id").alias("group"),
        )

    def links_between_groups(self) -> DataFrame:
        """Return pairs of distinct groups connected by a match. Each group scan stops at its first match."""
        candidates = self._open_groups(own_too=False)
        return candidates.filter(exists("members", self._is_link)).select(
            "own_group", "group"
        )

    def all_links(self) -> DataFrame:
        """Return each matching pair of sets once, with its Jaccard similarity."""
        matched_member = explode(F.filter("members", self._is_link)).alias("member")
        pairs = self._open_groups(own_too=True).select(
            "id", "size", "shared", matched_member
        )
        overlap = F.size(array_intersect("shared", "member.shared"))
        return pairs.select(
            least("id", "member.id").alias("set_id"),
            greatest("id", "member.id").alias("other_set_id"),
            (overlap / (col("size") + col("member.size") - overlap)).alias(
                "similarity"
            ),
        )

    def per_document(
        self, sets: DataFrame, label: Column, output_col: str
    ) -> DataFrame:
        """Assign each row the ``label`` of its set, or its own id if it was pruned as unable to match."""
        rows = self._documents.select(
            "doc_id", col("size").alias("n_shingles"), "fingerprint"
        )
        singletons = rows.filter(isnull("fingerprint")).withColumn(
            output_col, col("doc_id")
        )
        labelled = rows.join(
            sets.select("fingerprint", label.alias(output_col)).hint("merge"),
            "fingerprint",
        )
        return singletons.unionByName(labelled).drop("fingerprint")

    def _links_to_leaders(self, sets: DataFrame) -> DataFrame:
        """Return the verified edges that form groups, from each set to the most central set per blocking key."""
        keyed = sets.select(
            "id",
            "n_private",
            explode(F.slice("shingles", 1, GROUPING_HASHES)).alias("key"),
        )
        leaders = self._store(
            keyed.groupBy("key").agg(
                min_by("id", struct("n_private", "id")).alias("leader")
            )
        )
        pairs = (
            keyed.join(leaders.hint("merge"), "key")
            .filter("id != leader")
            .select("id", "leader")
            .distinct()
        )
        shingles = sets.select("id", "shingles")
        candidates = pairs.join(
            shingles.toDF("leader", "others").hint("merge"), "leader"
        ).join(shingles.hint("merge"), "id")
        return candidates.filter(
            self._threshold.matches(col("shingles"), col("others"))
        ).select("id", "leader")

    def _queries(self, own_too: bool) -> DataFrame:
        """Collect the shingles each set shares with potential matches, rarest first. Drop sets with too few."""
        postings = self.sets.select(
            "id", "group", "size", explode("shingles").alias("token")
        )
        is_shared = count("*") > 1 if own_too else F.min("group") != F.max("group")
        tokens = postings.groupBy("token").agg(
            count("*").alias("frequency"), is_shared.alias("is_shared")
        )
        shared_tokens = self._store(tokens.filter("is_shared").drop("is_shared"))
        queries = (
            postings.join(shared_tokens.hint("shuffle_hash"), "token")
            .groupBy("id", "group", "size")
            .agg(
                sort_array(collect_list(struct("frequency", "token")))["token"].alias(
                    "shared"
                )
            )
        )
        return self._store(
            queries.filter(
                self._threshold.is_enough(F.size("shared").cast("long"), col("size"))
            )
        )

    def _parts(self, queries: DataFrame) -> DataFrame:
        """Build the matrix rows: size-bounded parts of each group, with their ``members`` and shingle ``union``."""
        n_parts = ceil(F.sum(F.size("shared")) / PART_SHINGLES).alias("n_parts")
        with_n_parts = queries.join(
            self._store(queries.groupBy("group").agg(n_parts)).hint("merge"), "group"
        )
        # A single struct key forces a shuffle, so a group's parts are spread out instead of staying in the join task.
        parts = with_n_parts.groupBy(
            struct("group", pmod(xxhash64("id"), "n_parts")).alias("part")
        ).agg(
            collect_list(struct("id", "size", "shared")).alias("members"),
            F.min("size").alias("least_size"),
        )
        union = array_distinct(flatten("members.shared"))
        return parts.select("part.group", "members", "least_size", union.alias("union"))

    def _open_groups(self, own_too: bool) -> DataFrame:
        """Join each set to the group parts whose union bound allows a match with a set of equal or smaller size."""
        queries = self._queries(own_too)
        threshold = self._threshold
        size = col("size")
        min_size = col("least_size")
        suffix_length = col("rest")

        # Prefix filter: overlap is at most the rarest common shingle plus those after it, so few need probing.
        postings = queries.withColumn("n_shared", F.size("shared").cast("long"))
        postings = postings.select(
            "id",
            "group",
            "size",
            "n_shared",
            posexplode("shared").alias("position", "token"),
        )
        postings = postings.withColumn("rest", col("n_shared") - col("position"))
        prefix_index = postings.filter(
            threshold.is_met(suffix_length, size, size)
        ).groupBy("token", "group")
        prefix_index = prefix_index.agg(
            F.min("size").alias("least_size"), F.max("rest").alias("most_rest")
        )
        probes = postings.filter(
            threshold.is_enough(suffix_length, size)
        ).withColumnRenamed("group", "own_group")
        candidates = (
            probes.join(prefix_index.hint("merge"), "token")
            .filter(lit(own_too) | (col("group") != col("own_group")))
            .filter(
                (min_size <= size)
                & threshold.is_met(least("rest", "most_rest"), size, min_size)
            )
            .select("id", "group")
            .distinct()
        )

        max_overlap = F.size(array_intersect("union", "shared"))
        return (
            candidates.join(
                queries.withColumnRenamed("group", "own_group").hint("merge"), "id"
            )
            .join(self._parts(queries).hint("merge"), "group")
            .filter(threshold.is_met(max_overlap, size, min_size))
        )

    def _is_link(self, member: Column) -> Column:
        """Check whether a candidate group member matches the current set. Pairs only match from the larger side."""
        size = col("size")
        is_smaller = (member["size"] < size) | (
            (member["size"] == size) & (member["id"] < col("id"))
        )
        overlap = F.size(array_intersect(member["shared"], "shared"))
        return is_smaller & self._threshold.is_met(overlap, size, member["size"])
