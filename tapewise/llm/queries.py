"""Predefined reports. Each takes ``(spark, data_dir)`` and runs one operator over the full documents table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, crc32, sha2, size

from tapewise.llm import bpe, credentials, labelers, quality, records
from tapewise.llm.documents import read_documents
from tapewise.llm.jaccard import JaccardJoin
from tapewise.llm.language import train_identifier
from tapewise.llm.mixing import Mixture, cycled_weights
from tapewise.llm.personal_data import PersonalDataScanner
from tapewise.llm.spans import format_spans
from tapewise.llm.vocabulary import PACKED_ID_DTYPE, Vocabulary, default_tokenizer_file
from tapewise.sources.scratch import create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
TOKEN_COUNT_SQL = f"octet_length(packed_ids) DIV {PACKED_ID_DTYPE.itemsize} AS n_tokens"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_with_digests(read_documents(spark, data_dir)).drop("packed_ids")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token records, read them back, and return each document's offset, length and checksum."""
    records_dir = create_scratch_dir(spark, "records")
    records.write_records(
        read_documents(spark, data_dir), records_dir, default_tokenizer_file()
    )
    return records.read_records(spark, records_dir).selectExpr(
        "doc_id", "start", TOKEN_COUNT_SQL, "crc32(packed_ids) ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of documents linked by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    return JaccardJoin(
        read_documents(spark, data_dir), width=3, percent=90
    ).components()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with match counts for the base patterns."""
    docs = read_documents(spark, data_dir)
    return _build_span_report(
        PersonalDataScanner.fit(docs).scan(docs),
        [kind.name for kind in labelers.BASE_KINDS],
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2, 1."""
    return Mixture(
        read_documents(spark, data_dir), cycled_weights(SOURCE_WEIGHTS)
    ).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its distances from reference prose, and whether it passes the filter."""
    return quality.assess_quality(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 4 == 2
    )
    predictions = train_identifier(docs.filter("NOT held_out")).predict(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits", "rejected"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with match counts for the base patterns."""
    docs = read_documents(spark, data_dir)
    return _build_span_report(
        credentials.SecretScanner.fit(docs).scan(docs), credentials.BASE_KINDS
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token count, SHA-256 digests for verifying the round trip, and ``packed_ids``."""
    encoded = bpe.round_trip(docs, Vocabulary.load(default_tokenizer_file()))
    digests = (
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encoded.selectExpr("doc_id", TOKEN_COUNT_SQL, *digests, "packed_ids")


def _build_span_report(scanned_docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span["is_base"])
    counts = (
        size(base_spans) - size(array_remove(base_spans["kind"], kind))
        for kind in base_kinds
    )
    return scanned_docs.select(
        "doc_id",
        *(
            count.cast("long").alias(f"n_{kind}")
            for count, kind in zip(counts, base_kinds)
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
