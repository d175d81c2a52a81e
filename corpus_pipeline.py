"""Convert raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tapewise.llm import quality
from tapewise.llm.credentials import SecretScanner
from tapewise.llm.documents import read_documents
from tapewise.llm.jaccard import JaccardJoin
from tapewise.llm.mixing import Mixture, cycled_weights
from tapewise.llm.queries import SOURCE_WEIGHTS, encode_with_digests
from tapewise.session import build_session
from tapewise.sources.scratch import create_scratch_dir, scratch_scope
from tapewise.sources.tables import write_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or unlike ordinary prose."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each connected component.

    Documents are linked using a Jaccard similarity threshold of 0.8 on 5-word shingles.
    Exact duplicate rows are also collapsed to a single row.
    """
    return JaccardJoin(docs, width=5, percent=80).one_per_component()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with its type in brackets.

    No rows are dropped, and rows without credentials are unchanged.
    """
    return SecretScanner.fit(docs).redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, so per-source word counts follow the source weights."""
    return Mixture(docs, cycled_weights(SOURCE_WEIGHTS)).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs for each row, with digests of the IDs and the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``. Each result is written as Parquet and read again."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = create_scratch_dir(spark, "corpus")
    for stage_name, stage in STAGES:
        with scratch_scope():
            docs = write_parquet(
                stage(spark, docs, sf_dir), f"{scratch_dir}/{stage_name}"
            )
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
