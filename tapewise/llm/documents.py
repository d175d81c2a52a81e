"""Schema and reader for the documents table, plus DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from tapewise.functions.bands import Bands
from tapewise.schemas import LONG, TEXT, struct
from tapewise.sources.folders import Folder
from tapewise.sources.scratch import materialize
from tapewise.sources.tables import read_parquet

DOCUMENTS_SCHEMA = struct(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)

# In Java regexes, whitespace is ASCII only: space and U+0009 to U+000D.
BLANKS, WORD = r"\s", r"\S+"

# SQL expression for sorting by doc_id with nulls first.
ID_SORT_KEY_SQL = f"coalesce(CAST(doc_id AS BIGINT), {-(2**63)})"
MAX_ID_RANGES = 65_535

SMALL_FILE_BYTES = 128 * 2**20
BYTES_PER_TASK = 2**19


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``<data_dir>/documents.parquet``. A single small file, which one task would read, is dealt out to all cores."""
    table = Folder(spark, f"{data_dir}/documents.parquet")
    docs = read_parquet(spark, table.path, DOCUMENTS_SCHEMA)
    status = table.file_system.getFileStatus(table.location)
    if status.isFile() and BYTES_PER_TASK < status.getLen() < SMALL_FILE_BYTES:
        return docs.repartition(
            min(
                spark.sparkContext.defaultParallelism, status.getLen() // BYTES_PER_TASK
            )
        )
    return docs


def sanitize_text(column: str = "text") -> Column:
    """Return the text in the form all operators use: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def compute_id_boundaries(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return the sorted lower bounds of id ranges with roughly equal row counts. Reads only ``doc_id``."""
    num_ranges = min(num_ranges, MAX_ID_RANGES)
    fractions = ", ".join(f"{i / num_ranges}D" for i in range(num_ranges))
    quantiles = expr(
        f"percentile_approx({ID_SORT_KEY_SQL}, array({fractions}), {16 * num_ranges})"
    )
    min_id, boundaries = docs.agg(F.min(expr(ID_SORT_KEY_SQL)), quantiles).first()
    return sorted({min_id, *boundaries}) if boundaries else []


def with_id_range(docs: DataFrame, boundaries: list[int]) -> DataFrame:
    """Add ``id_range``, the zero-based index of the range containing the row's id."""
    return Bands.of(boundaries[1:]).with_band(docs, "id_range", ID_SORT_KEY_SQL)


def materialize_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Materialize an aggregate before a skewed join, since Spark splits hot keys only in joins of plain tables."""
    return materialize(aggregated)
