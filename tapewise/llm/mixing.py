"""Mix sources to target weights in fixed-size blocks of words, using only DataFrame functions.

1. Concatenate each source's documents in pseudorandom order and split the result into blocks.
2. Sample a source for every slot of every output shard, in proportion to the targets, which gives
   each shard multinomial source counts. Sampling is stratified over the whole mixture: the counts
   vary between shards but sum to the targets.
3. Assign the n-th slot sampled for a source the n-th block in a pseudorandom permutation of that
   source's blocks. An exhausted source starts another epoch with a new permutation.
4. Join slots to blocks by index.

Only document sizes are shuffled until the text is requested. No step moves a whole source into one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tapewise.functions.evaluation import evaluate_once
from tapewise.functions.numeric import or_zero
from tapewise.llm.documents import WORD, sanitize_text, split_words
from tapewise.operators.joins import broadcast_if_small
from tapewise.session import shuffle_partitions
from tapewise.sources.scratch import materialize

SHUFFLE_ROUNDS = 32
RANGES_PER_TASK = 16


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def cycled_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by name with nulls last."""
    return get(
        lit([float(weight) for weight in weights]), col("source_no") % len(weights)
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``count - 1``, seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any count.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), count) - position, count)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


class Mixture:
    """A data mixture with ``share`` times the word count of ``docs``, allocated across sources by ``weight``.

    No word is sampled more than ``max_epochs`` times; a source's shortfall is redistributed to the others
    by weight. Each source contributes its target, rounded to a whole word. The result depends only on the
    input rows and the arguments, not on partitioning.

    Null is treated as a separate source. Texts that are null or have no words are never sampled. Every row
    counts as a document, including duplicates and rows without an id. Only ``doc_id``, ``source`` and
    ``text`` affect sampling.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        share: float = 1.0,
        max_epochs: int = 3,
        block_words: int = 512,
        shard_blocks: int = 4096,
        seed: int = 0,
    ):
        if share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
            raise ValueError(
                "the share must not be negative, and epochs, block and shard sizes must be 1 or more"
            )
        self.block_words = block_words
        self.shard_blocks = shard_blocks
        self.seed = seed
        self.spark = docs.sparkSession
        source = col("source").cast("string")
        df = docs.select(
            "doc_id", source, sanitize_text().alias("text"), struct("*").alias("row")
        )
        self._rows = df.withColumn(
            "row_key", xxhash64(lit(seed), "doc_id", "source", "text")
        )

        size = regexp_count("text", lit(WORD)).cast("long").alias("size")
        bucket_bits = (RANGES_PER_TASK * shuffle_partitions(self.spark)).bit_length()
        bucket = shiftright("row_key", 64 - bucket_bits).alias("stretch")
        doc_sizes = materialize(
            self._rows.select("doc_id", "source", "row_key", size, bucket)
        )
        self.sources = materialize(
            self._with_quotas(_with_targets(doc_sizes, weight, share, max_epochs))
        )
        self._sources = broadcast_if_small(self.sources)
        self._placed = materialize(self._end_to_end(doc_sizes))

    def shard_counts(self) -> DataFrame:
        """Return the ``count`` of slots for each ``shard`` and ``source_no``."""
        (num_slots,) = self.sources.agg(or_zero(F.sum("draws"))).first()
        draws = self._numbered(
            self.sources.select("source_no", "first_ticket", "draws"), "draws"
        )
        slot = permute_index(
            col("first_ticket") + col("number"), lit(max(num_slots, 1)), lit(self.seed)
        )
        assignments = draws.select("source_no", slot.alias("slot"))
        return assignments.groupBy(
            expr(f"slot DIV {self.shard_blocks} AS shard"), "source_no"
        ).count()

    def slots(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot``, with its ``source_no``, ``block`` and number of ``words`` used."""
        counts = materialize(self.shard_counts()).withColumn(
            "stretch", expr(f"shard DIV {self.shard_blocks}")
        )
        draws = (
            _with_start_offset(counts, "count", "shard")
            .join(self._sources, "source_no")
            .repartition(shuffle_partitions(self.spark), "shard")
            .selectExpr("*", "explode(sequence(start, start + count - 1)) AS draw")
            .selectExpr("*", "draw DIV blocks AS epoch", "draw % blocks AS turn")
            .withColumn(
                "key", evaluate_once(xxhash64(lit(self.seed), "source", "epoch"))
            )
        )
        # A source's last block may be partial. Keep it last so the word count before any draw is known.
        index_in_epoch = col("turn")
        full_blocks = expr(f"source_size DIV {self.block_words}")
        permuted_index = permute_index(index_in_epoch, full_blocks, col("key"))
        remaining_words = (
            least("source_size", expr("quota - epoch * source_size"))
            - index_in_epoch * self.block_words
        )
        draw_keys = "source_no", "draw"
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64(lit(self.seed), *draw_keys), *draw_keys
        )
        # Force a sort-merge join. Spark estimates the size of the slots from the small counts table
        # they are exploded from, so it would broadcast them however large they are.
        return draws.select(
            "shard",
            (row_number().over(shard_window) - 1).alias("slot"),
            "source_no",
            when(index_in_epoch < full_blocks, permuted_index)
            .otherwise(index_in_epoch)
            .alias("block"),
            least(remaining_words, lit(self.block_words)).alias("words"),
        ).hint("merge")

    def usage(self) -> DataFrame:
        """Report how many words were sampled from each input row.

        Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source``.
        """
        sampled_counts = (
            self._pieces()
            .groupBy("source_no", "start", "size")
            .agg(F.sum("length").alias("taken"))
        )
        df = self._placed.join(
            sampled_counts, ["source_no", "start", "size"], "left"
        ).join(self._sources, "source_no")
        return df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            or_zero("taken").alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the mixture as one row per ``shard`` and ``slot``, with its ``source`` and ``words`` array."""
        texts = self._rows.select(
            "row_key", col("doc_id").alias("text_id"), "source", "text"
        ).distinct()
        docs_with_offsets = (
            self._placed.filter("size > 0")
            .join(texts, "row_key")
            .filter("doc_id <=> text_id")
        )
        chunks = self._in_blocks(
            docs_with_offsets.withColumn("all_words", split_words("text"))
        ).withColumn(
            "part",
            F.slice(
                "all_words", col("first_word") + 1, self.block_words - col("offset")
            ),
        )
        sorted_chunks = array_sort(collect_list(struct("offset", "part")))["part"]
        packed_blocks = chunks.groupBy("source_no", "source", "block").agg(
            flatten(sorted_chunks).alias("packed")
        )
        slot_blocks = self.slots().join(packed_blocks, ["source_no", "block"])
        return slot_blocks.select(
            "shard", "slot", "source", F.slice("packed", 1, col("words")).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mixture as whole input rows, emitting a row each time its first word is sampled.

        This is unbiased with respect to document length, so sources meet their targets in expectation.
        """
        first_word_counts = (
            self._pieces()
            .filter("first_word = 0")
            .groupBy("source_no", "start")
            .count()
        )
        grouped_docs = self._placed.filter("size > 0").groupBy(
            "row_key", col("doc_id").alias("taken_id"), "source_no"
        )
        copy_counts = grouped_docs.agg(F.min("start").alias("start")).join(
            first_word_counts, ["source_no", "start"]
        )
        copy_counts = broadcast_if_small(
            materialize(copy_counts.select("row_key", "taken_id", "count"))
        )
        sampled_docs = self._rows.join(copy_counts, "row_key").filter(
            "doc_id <=> taken_id"
        )
        return sampled_docs.select("row", explode(sequence(lit(1), "count"))).select(
            "row.*"
        )

    def _with_quotas(self, sources: DataFrame) -> DataFrame:
        """Add each source's word ``quota``, the ``draws`` needed to meet it, and the global index of its first draw."""
        num_blocks_sql = (
            f"({{}} + {self.block_words - 1}) DIV {self.block_words}".format
        )
        draws_sql = (
            f"quota DIV source_size * blocks + {num_blocks_sql('quota % source_size')}"
        )
        return (
            sources.selectExpr(
                "*",
                "bigint(round(target)) AS quota",
                f"{num_blocks_sql('source_size')} AS blocks",
            )
            .withColumn("draws", expr(f"IF(source_size = 0, 0, {draws_sql})"))
            .withColumn(
                "first_ticket",
                F.sum("draws").over(Window.orderBy("source_no")) - col("draws"),
            )
        )

    def _end_to_end(self, doc_sizes: DataFrame) -> DataFrame:
        source_lookup = self._sources.select(col("source").alias("name"), "source_no")
        joined = doc_sizes.join(
            source_lookup, col("source").eqNullSafe(col("name"))
        ).drop("source", "name")
        return _with_start_offset(joined, "size", "row_key", "doc_id")

    def _numbered(self, df: DataFrame, count_col: str) -> DataFrame:
        """Explode each row into ``count_col`` copies with a zero-based ``number``.

        Exploding in two stages distributes a single large count across all tasks.
        """
        chunk_starts = expr(
            f"explode(sequence(0, {count_col} - 1, {self.shard_blocks})) AS first"
        )
        chunks = (
            df.filter(col(count_col) > 0)
            .select("*", chunk_starts)
            .repartition(shuffle_partitions(self.spark))
        )
        chunk_end = least(col("first") + self.shard_blocks, count_col)
        return chunks.withColumn("number", explode(sequence("first", chunk_end - 1)))

    def _in_blocks(self, docs_with_offsets: DataFrame) -> DataFrame:
        """Explode each document into one row per block it overlaps.

        The overlap starts at ``first_word`` in the document and at ``offset`` in the block.
        """
        length = self.block_words
        return (
            docs_with_offsets.selectExpr(
                "*",
                f"explode(sequence(start DIV {length}, (start + size - 1) DIV {length})) AS block",
            )
            .withColumn("first_word", expr(f"greatest(block * {length} - start, 0)"))
            .withColumn("offset", expr(f"greatest(start - block * {length}, 0)"))
        )

    def _pieces(self) -> DataFrame:
        """Return one row per slot and contributing document, with the number of words used as ``length``."""
        joined = self._in_blocks(self._placed.filter("size > 0")).join(
            self.slots(), ["source_no", "block"]
        )
        return joined.withColumn(
            "length", expr("least(size - first_word, words - offset)")
        ).filter("length > 0")


def _with_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its ``target``: its weight times a common level, capped at its capacity.

    The level is found by water-filling. Sources saturate in order of size divided by weight. Each source
    yields a candidate level, assuming all earlier sources are saturated, and the true level is the maximum.
    """
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "most",
            when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0),
        )
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(try_divide("most", "weight"), "source_no")
    allocated_words = or_zero(
        F.sum("most").over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum("weight").over(global_window) - or_zero(remaining_weight)
    candidate_level = try_divide(
        F.sum("source_size").over(global_window) * share - allocated_words,
        remaining_weight,
    )
    levels = sources.withColumn("level", when(col("weight") > 0, candidate_level))
    target = least(
        col("most").cast("double"),
        col("weight") * or_zero(F.max("level").over(global_window)),
    )
    return levels.select(
        "source", "source_no", "source_size", "weight", target.alias("target")
    )


def _with_start_offset(df: DataFrame, size_col: str, *order_cols: str) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size_col`` within each source.

    Each range bucket (``stretch``) is summed separately, then offset by the totals of the preceding buckets.
    """
    keys = ["source_no", "stretch"]
    preceding_rows = (Window.unboundedPreceding, -1)
    bucket_totals = df.groupBy(*keys).agg(F.sum(size_col).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("stretch").rowsBetween(*preceding_rows)
    )
    row_offset = F.sum(size_col).over(
        Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(*preceding_rows)
    )
    joined = df.join(bucket_totals.select(*keys, bucket_offset.alias("earlier")), keys)
    return joined.withColumn("start", or_zero("earlier") + or_zero(row_offset)).drop(
        "earlier", "stretch"
    )
