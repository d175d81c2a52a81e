"""Exact, size-aware Jaccard similarity join on word shingles.

Two similar sets must share two shingles in their prefixes (the few rarest shingles of each set).
Candidate pairs are generated with the size-aware method of Deng, Tao and Li (2018). Small sets
enumerate every 2-subset of their prefix and join with other small sets on those subsets. Large sets
scan the inverted lists of their prefix and pair with the sets that appear twice. The size boundary
is chosen to minimize the combined cost. Each candidate pair is then verified on the full sets.

Identical sets are deduplicated before the join. To find components, each set is first compared with
one leader per inverted list, which connects a cluster of near-duplicates in linear time. The full
search then covers only pairs that are still in different components. Cost estimation and subset
enumeration therefore use only the prefix shingles that are also indexed by another component.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tapewise.llm.components import find_connected_components
from tapewise.llm.documents import materialize_for_skew_join
from tapewise.llm.shingles import PREFIX_OVERLAP, SKETCH_WORDS, build_ordered_sets
from tapewise.operators.joins import skew_aware_join, broadcast_if_small, prefilter
from tapewise.sources.scratch import materialize

SKETCH_COLUMNS = [f"sketch{i}" for i in range(SKETCH_WORDS)]
SET_COLUMNS = ["doc_id", "component_id", "size", "n_shared", *SKETCH_COLUMNS]
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Subsets are materialized and shuffled, so sets count as small only up to this many subsets per indexed shingle.
MAX_SUBSETS_PER_SHINGLE = 4


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than ``width`` words
    is one shingle. Null or blank texts and rows with a null ``doc_id`` never match. Rows with the same id form
    one node, with the edges of all their texts. Other columns are ignored. ``boundary`` is the maximum size of
    a small set; it defaults to a cost-based choice and never affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        boundary: int | None = None,
    ):
        if width < 1 or not 50 < percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the similarity must be over 50 and up to 100 percent"
            )
        self.docs = docs
        self.percent = percent
        self.boundary = boundary
        self._sets = _stored(build_ordered_sets(docs, width, percent))
        self._matchable = self._sets.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
        set_aggs = (
            first(name).alias(name) for name in ("size", "n_shared", "prefix", "sketch")
        )
        self._classes = _stored(
            self._matchable.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *set_aggs
            )
        )

    def copies(self) -> DataFrame:
        """Return each ``doc_id`` whose set duplicates that of a smaller id, with the smallest as ``class_id``."""
        classes = self._classes.select("digest", col("doc_id").alias("class_id"))
        return (
            self._matchable.join(classes, "digest")
            .select("doc_id", "class_id")
            .filter("doc_id > class_id")
        )

    def links(self) -> DataFrame:
        """Return similar pairs of distinct sets, each keyed by its smallest id: ``doc_id < other_id``, ``jaccard``."""
        return self._links_between(
            self._classes.withColumn("component_id", col("doc_id"))
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row."""
        return _with_component(
            self._sets.select("doc_id", col("size").alias("n_shingles")),
            self._followers(),
        )

    def one_per_component(self) -> DataFrame:
        """Return the input rows with the smallest id in each component, deduplicated by id and text."""
        duplicate_ids = broadcast_if_small(
            materialize(self._followers().select("doc_id"))
        )
        deduped = self.docs.select("doc_id", "text", struct("*").alias("row")).join(
            duplicate_ids, "doc_id", "left_anti"
        )
        if self._sets.groupBy("doc_id").count().filter("count > 1").count():
            deduped = deduped.groupBy("doc_id", "text").agg(
                min_by("row", to_json("row")).alias("row")
            )
        return deduped.select("row.*")

    def _followers(self) -> DataFrame:
        """Map each ``doc_id`` to its ``component_id``, omitting the smallest id of each component."""
        leader_edges = self._checked(self._meetings_with_leaders()).drop("jaccard")
        components = find_connected_components(self.copies().union(leader_edges))

        cross_edges = _stored(
            self._links_between(_with_component(self._classes, components))
        )
        if cross_edges.isEmpty():
            return components
        half_mapped = _with_component(cross_edges, components).selectExpr(
            "component_id AS other_end", "other_id AS doc_id"
        )
        merged_components = find_connected_components(
            _with_component(half_mapped, components).drop("doc_id")
        )
        reassigned = _with_component(
            components.toDF("follower", "doc_id"), merged_components
        )
        return merged_components.union(reassigned.select("follower", "component_id"))

    def _links_between(self, distinct_sets: DataFrame) -> DataFrame:
        """Find similar pairs across components, using 2-subsets if both sets are small and inverted lists otherwise."""
        prefix_entries = _stored(
            _filter_multi_component_entries(_build_prefix_entries(distinct_sets))
        )
        boundary = (
            _find_min_cost_boundary(prefix_entries)
            if self.boundary is None
            else self.boundary
        )
        subsets = _filter_multi_component_entries(
            _stored(
                _build_subset_entries(prefix_entries.filter(col("size") <= boundary))
            )
        )
        may_match_large = col("size") * 100 > self.percent * boundary
        candidates = self._meetings(
            subsets.unionByName(prefix_entries.filter(may_match_large)).drop(
                "list_cost"
            )
        )
        return self._checked(
            candidates.filter(f"votes = {PREFIX_OVERLAP} OR size > {boundary}")
        )

    def _meetings_with_leaders(self) -> DataFrame:
        """Pair each entry with its key's leader: the most typical set, meaning the one with the fewest rarer shingles."""
        entries = _build_prefix_entries(
            self._classes.withColumn("component_id", col("doc_id"))
        )
        num_rarer = (col("size") - col("reach")).alias("rarer")
        leader = F.min(struct(num_rarer, "doc_id", "size", "reach")).alias("leader")
        leaders = (
            entries.groupBy("key")
            .agg(leader, count("*").alias("length"))
            .filter("length > 1")
        )
        return entries.join(
            materialize_for_skew_join(
                _add_other_prefix(leaders.select("key", "leader.*"), "key")
            ),
            "key",
        )

    def _meetings(self, entries: DataFrame) -> DataFrame:
        """Pair each entry with smaller sets from other components that share its key and pass the sketch filter.

        A key's ``in_majority`` entries share a component, so they are never paired. Long lists are tiled to limit skew.
        """
        entries = _stored(entries)
        # Matching an equal or larger set requires more overlap, so the index side has fewer entries than the probe side.
        indexed = entries.filter(self._is_similar(col("reach"), col("size") * 2))
        probe_flags = when(col("in_majority"), lit([False])).otherwise(
            lit([False, True])
        )
        join_keys = ["key", "in_majority"]
        pairs = skew_aware_join(
            entries,
            _add_other_prefix(
                indexed.withColumn("in_majority", explode(probe_flags)), *join_keys
            ),
            join_keys,
        )

        hamming_distance = reduce(
            add,
            (
                bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
                for name in SKETCH_COLUMNS
            ),
        )
        max_overlap = (col("n_shared") + col("other_n_shared") - hamming_distance) / 2
        is_smaller = expr(
            "other_size < size OR other_size = size AND other_doc_id < doc_id"
        )
        return pairs.filter(
            is_smaller
            & expr("component_id <> other_component_id")
            & self._is_similar(max_overlap)
        )

    def _checked(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that have enough prefix overlap and meet the threshold on their full sets."""
        id_cols = "doc_id", "other_doc_id"
        pairs = _stored(
            candidates.filter(self._is_similar(least("reach", "other_reach")))
            .groupBy(
                least(*id_cols).alias("doc_id"),
                greatest(*id_cols).alias("other_doc_id"),
            )
            .agg(F.sum("votes").alias("votes"))
            .filter(f"votes >= {PREFIX_OVERLAP} AND doc_id < other_doc_id")
        )
        paired_ids = pairs.select(explode(array(*id_cols)).alias("doc_id"))
        sets = prefilter(
            self._matchable.select("doc_id", "size", "shared"), paired_ids, ["doc_id"]
        ).hint("merge")
        joined = pairs.join(sets, "doc_id").join(
            _add_other_prefix(sets), "other_doc_id"
        )
        overlap = size(array_intersect("shared", "other_shared")).cast("long")
        jaccard = (overlap / (col("size") + col("other_size") - overlap)).alias(
            "jaccard"
        )
        return joined.filter(self._is_similar(overlap)).select(
            "doc_id", col(id_cols[1]).alias("other_id"), jaccard
        )

    def _is_similar(self, overlap: Column, total_size: Column | None = None) -> Column:
        total_size = (
            col("size") + col("other_size") if total_size is None else total_size
        )
        return overlap * (100 + self.percent) >= total_size * self.percent


def _stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to scratch space and delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _build_prefix_entries(distinct_sets: DataFrame) -> DataFrame:
    """Build inverted index entries: one row per set and prefix shingle, with the shingle as ``key``.

    ``reach`` is an upper bound on the overlap with another set if the key is one of their two rarest common shingles.
    """
    sets = distinct_sets.withColumns(
        {name: col("sketch")[i] for i, name in enumerate(SKETCH_COLUMNS)}
    )
    max_overlap = col("n_shared") - greatest(col("place") - 1, lit(0))
    shingles = sets.select(*SET_COLUMNS, posexplode("prefix").alias("place", "key"))
    return shingles.select(
        *SET_COLUMNS, "key", max_overlap.alias("reach"), lit(1).alias("votes")
    )


def _build_subset_entries(prefix_entries: DataFrame) -> DataFrame:
    """Build one row per set and 2-subset of its prefix entries."""
    sets = prefix_entries.groupBy(*SET_COLUMNS).agg(
        collect_list(struct("key", "reach")).alias("shingles")
    )
    shingle_pairs = sets.withColumn("one", explode("shingles")).withColumn(
        "two", explode("shingles")
    )
    return shingle_pairs.filter("one.key < two.key").select(
        *SET_COLUMNS,
        xxhash64("one.key", "two.key").alias("key"),
        least("one.reach", "two.reach").alias("reach"),
        lit(PREFIX_OVERLAP).alias("votes"),
    )


def _find_min_cost_boundary(entries: DataFrame) -> int:
    """Return the size boundary (0 or a power of two) that minimizes subsets enumerated plus list entries scanned."""
    sets = entries.groupBy("doc_id", "size").agg(
        count("*").alias("listed"), F.sum("list_cost").alias("scanned")
    )
    by_size = sets.groupBy(ceil(log2("size")).alias("power"))
    costs = by_size.agg(
        F.sum("listed"), F.sum(expr("listed * (listed - 1) / 2")), F.sum("scanned")
    )
    extra_costs = {0: 0.0}
    extra_cost = 0.0
    subset_budget = 0.0
    for power, num_entries, num_subsets, num_scanned in sorted(costs.collect()):
        extra_cost += num_subsets - num_scanned
        subset_budget += num_entries * MAX_SUBSETS_PER_SHINGLE - num_subsets
        if subset_budget >= 0:
            extra_costs[2**power] = extra_cost
    return min(extra_costs, key=extra_costs.get)


def _filter_multi_component_entries(entries: DataFrame) -> DataFrame:
    """Keep entries whose key spans multiple components. ``in_majority`` flags the key's most frequent component.

    ``list_cost`` is the number of other entries in the same inverted list that an entry can be paired with.
    """
    component_counts = entries.groupBy("key", "component_id").count()
    majority = F.max(struct("count", "component_id")).alias("majority")
    key_stats = component_counts.groupBy("key").agg(
        majority, F.sum("count").alias("length")
    )
    filtered = entries.join(
        materialize_for_skew_join(key_stats.filter("length > majority.count")), "key"
    )
    in_majority = col("component_id") == col("majority.component_id")
    list_cost = col("length") - when(in_majority, col("majority.count")).otherwise(1)
    return filtered.select(
        *entries.columns, in_majority.alias("in_majority"), list_cost.alias("list_cost")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _add_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )
