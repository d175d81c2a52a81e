"""64-bit SimHash fingerprints and near-duplicate search within a Hamming radius.

The search follows Manku, Jain and Das Sarma (2007). Fingerprints are split into blocks. Two that
differ in few bits agree on most blocks, so building one table per combination of that many blocks,
with their bits as the join key, finds every such pair. Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapewise.functions.evaluation import evaluate_once
from tapewise.functions.numeric import as_column, or_zero
from tapewise.llm.documents import materialize_for_skew_join, sanitize_text, split_words
from tapewise.operators.repeats import replicate_rows
from tapewise.sources.scratch import materialize

FINGERPRINT_BITS = 64

# A word's weight is min(count, MAX_COUNT) * min(length, MAX_LENGTH). Length is a proxy for rarity
# in any language, so no corpus statistics are needed and fingerprints never go stale.
MAX_COUNT = 3
MAX_LENGTH = 12

TILE_FINGERPRINTS = 1024


def compute_fingerprints(
    docs: DataFrame, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_columns`` and the ``fingerprint`` of ``text`` for every input row, including duplicates.

    Each lowercased word adds its weight at the 1 bits of its hash and subtracts it at the 0 bits.
    A bit is set if its total is positive, so null texts and texts without words have fingerprint 0.
    """
    passthrough = {f"kept{i}": col(name) for i, name in enumerate(keep_columns)}
    texts = docs.select(
        *(column.alias(name) for name, column in passthrough.items()),
        sanitize_text().alias("text"),
    )
    sorted_words = evaluate_once(sort_array(split_words(lower("text")))).alias("words")
    words = texts.select(*passthrough, xxhash64("text").alias("text_key"), sorted_words)
    capped_words = F.filter(
        "words", lambda word, i: ~word.eqNullSafe(get("words", i - MAX_COUNT))
    )
    terms = words.select(
        *passthrough, "text_key", posexplode_outer(capped_words).alias("place", "word")
    )
    weight = least(or_zero(length("word")), lit(MAX_LENGTH))
    weighted_terms = terms.withColumns({"hash": xxhash64("word"), "weight": weight})

    # A text's terms are all in one partition, so partial aggregation shuffles only one row per text.
    bit_sums = (
        expr(f"sum((shiftright(hash, {bit}) & 1) * weight) AS ones{bit}")
        for bit in range(FINGERPRINT_BITS)
    )
    num_copies = count_if(or_zero("place") == 0).alias("copies")
    aggregated = weighted_terms.groupBy(*passthrough, "text_key").agg(
        num_copies, F.sum("weight").alias("weight"), *bit_sums
    )
    fingerprint_expr = " | ".join(
        f"IF(2 * ones{bit} > weight, shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    fingerprints = aggregated.selectExpr(
        *passthrough, f"{fingerprint_expr} AS fingerprint", "copies"
    )
    return replicate_rows(fingerprints, "copies").toDF(*keep_columns, "fingerprint")


def hamming_distance(left: Column | str, right: Column | str) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return bit_count(as_column(left).bitwiseXOR(as_column(right)))


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits in two fingerprints. Unrelated texts score about 0.5."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column | str) -> Column:
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


class SimHashIndex:
    """Finds every pair of rows whose ``fingerprint`` differs in at most ``radius`` bits.

    A higher ``num_blocks`` gives more tables with longer keys: the defaults give 20 with 32-bit keys, enough for
    about ten billion texts. Fingerprints are deduplicated before the search, and nulls never match. Skewed keys
    are salted into tiles that run in different tasks, and pairs outside the radius never become rows.
    """

    def __init__(self, df: DataFrame, radius: int = 3, num_blocks: int = 6):
        if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
            raise ValueError(
                f"there must be more blocks than the radius, and at most {FINGERPRINT_BITS}"
            )
        bounds = [
            FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
        ]
        block_masks = [2**end - 2**start for start, end in pairwise(bounds)]
        self.masks = [
            _to_signed(sum(selected_masks))
            for selected_masks in combinations(block_masks, num_blocks - radius)
        ]
        self.rows, self.radius = df, radius
        counts = (
            df.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(count("*").alias("copies"))
        )
        self._distinct = materialize(counts)

    def pairs(self) -> DataFrame:
        """Return each pair within the radius once, as ``fingerprint < other``, with its ``distance``."""
        pairs = self._near().select(
            "fingerprint", explode("near.fingerprint").alias("other")
        )
        return pairs.filter("fingerprint < other").withColumn(
            "distance", hamming_distance("fingerprint", "other")
        )

    def with_neighbour_counts(self) -> DataFrame:
        """Add or replace ``n_near``: the number of other rows within the radius, including exact matches."""
        neighbour_count = aggregate(
            "near.copies", lit(0).cast("long"), lambda acc, copies: acc + copies
        )
        exact_match_counts = self._distinct.selectExpr("fingerprint", "copies - 1 AS n")
        counts = exact_match_counts.union(
            self._near().select("fingerprint", neighbour_count)
        )
        totals = materialize_for_skew_join(
            counts.filter("n > 0")
            .groupBy("fingerprint")
            .agg(F.sum("n").alias("n_near"))
        )
        return (
            self.rows.drop("n_near")
            .join(totals, "fingerprint", "left")
            .withColumn("n_near", or_zero("n_near"))
        )

    def _near(self) -> DataFrame:
        """Return fingerprints with arrays of neighbours in ``near``. A pair is emitted only by its first matching table."""
        masks = posexplode(
            array(*(lit(mask).cast("long") for mask in self.masks))
        ).alias("table", "mask")
        entries = (
            self._distinct.select("*", masks)
            .withColumn("key", expr("fingerprint & mask"))
            .drop("mask")
        )
        bucket_sizes = materialize_for_skew_join(
            entries.groupBy("table", "key").count().filter("count > 1")
        )
        candidates = entries.join(bucket_sizes, ["table", "key"]).withColumn(
            "tiles", ceil(col("count") / TILE_FINGERPRINTS)
        )
        candidates = materialize(candidates)

        tile_id = pmod(xxhash64("fingerprint"), "tiles").alias("tile")
        tile_members = collect_list(struct("fingerprint", "copies")).alias("listed")
        tiles = candidates.groupBy("table", "key", tile_id).agg(tile_members)
        probes = candidates.withColumn(
            "tile", explode(sequence(lit(0), col("tiles") - 1))
        )
        neighbours = F.filter(
            "listed", lambda candidate: self._is_first_meeting(candidate["fingerprint"])
        )
        matches = probes.join(tiles, ["table", "key", "tile"]).select(
            "fingerprint", evaluate_once(neighbours).alias("near")
        )
        return matches.filter(size("near") > 0)

    def _is_first_meeting(self, candidate: Column) -> Column:
        differing_bits = col("fingerprint").bitwiseXOR(candidate)
        matching_tables = (
            when(differing_bits.bitwiseAND(mask) == 0, table)
            for table, mask in enumerate(self.masks)
        )
        return bit_count(differing_bits).between(1, self.radius) & (
            coalesce(*matching_tables) == col("table")
        )


def _to_signed(bits: int) -> int:
    return bits - 2**FINGERPRINT_BITS if bits >= 2 ** (FINGERPRINT_BITS - 1) else bits
