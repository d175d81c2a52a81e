"""CLI entry points for the text operators. Each reads a Parquet table and writes to a new directory."""

from argparse import ArgumentParser
from collections.abc import Sequence
from typing import Annotated

from pyspark.sql import SparkSession

from tapewise.cli import add_commands, run_command
from tapewise.llm import bpe, quality, records
from tapewise.llm.credentials import SecretScanner
from tapewise.llm.jaccard import JaccardJoin
from tapewise.llm.language import train_identifier
from tapewise.llm.licenses import scan_licenses
from tapewise.llm.mixing import Mixture, named_weights
from tapewise.llm.personal_data import PersonalDataScanner
from tapewise.llm.simhash import SimHashIndex, compute_fingerprints
from tapewise.llm.vocabulary import Vocabulary, default_tokenizer_file
from tapewise.sources.scratch import materialize

SCANNERS = {"personal-data": PersonalDataScanner, "secrets": SecretScanner}


def keep_good(
    spark: SparkSession, documents: str, output: str, *, learn_references: bool = False
) -> None:
    """Filter documents by prose quality. Learns missing language references, or all of them with --learn-references."""
    docs = spark.read.parquet(documents)
    references = quality.learn_references(docs) if learn_references else None
    quality.filter_by_quality(docs, references).write.parquet(output)


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    width: int = 5,
    percent: int = 80,
) -> None:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of --percent on word shingles."""
    JaccardJoin(
        spark.read.parquet(documents), width, percent
    ).one_per_component().write.parquet(output)


def fingerprint(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    radius: int = 3,
    blocks: int = 6,
) -> None:
    """Write each document's SimHash, and the fingerprint pairs within a Hamming distance of --radius."""
    fingerprints = materialize(compute_fingerprints(spark.read.parquet(documents)))
    fingerprints.write.parquet(f"{output}/fingerprints")
    SimHashIndex(fingerprints, radius, blocks).pairs().write.parquet(f"{output}/pairs")


def redact(
    spark: SparkSession, what: Annotated[str, SCANNERS], documents: str, output: str
) -> None:
    """Redact personal data or secrets, replacing each match with its type in brackets."""
    docs = spark.read.parquet(documents)
    SCANNERS[what].fit(docs).redact(docs).write.parquet(output)


def identify_language(
    spark: SparkSession, labelled: str, documents: str, output: str
) -> None:
    """Train a language identifier on labelled data and add the predicted language to each document."""
    train_identifier(spark.read.parquet(labelled)).predict(
        spark.read.parquet(documents)
    ).write.parquet(output)


def licenses(spark: SparkSession, files: str, output: str) -> None:
    """Detect each file's declared or inherited license. The input needs doc_id, path and text columns."""
    scan_licenses(spark.read.parquet(files)).write.parquet(output)


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    weights: Sequence[str],
    *,
    in_blocks: bool = False,
    seed: int = 0,
) -> None:
    """Mix sources by weight (e.g. web=3 books=1), sampling whole documents or, with --in-blocks, blocks of words."""
    source_weights = {
        source: float(weight)
        for source, weight in (pair.rsplit("=", 1) for pair in weights)
    }
    mixture = Mixture(
        spark.read.parquet(documents), named_weights(source_weights), seed=seed
    )
    (mixture.blocks() if in_blocks else mixture.documents()).write.parquet(output)


def encode(
    spark: SparkSession, documents: str, output: str, *, tokenizer: str | None = None
) -> None:
    """Replace each text with its BPE token ids."""
    vocabulary = Vocabulary.load(tokenizer or default_tokenizer_file())
    bpe.encode(spark.read.parquet(documents), vocabulary).drop("text").write.parquet(
        output
    )


def decode(
    spark: SparkSession, encoded: str, output: str, *, tokenizer: str | None = None
) -> None:
    """Replace each row's token ids with the decoded text."""
    vocabulary = Vocabulary.load(tokenizer or default_tokenizer_file())
    bpe.decode(spark.read.parquet(encoded), vocabulary).drop("ids").write.parquet(
        output
    )


def write_records(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> None:
    """Write the documents' token ids as checksummed binary records, with an index for shuffled reads."""
    records.write_records(
        spark.read.parquet(documents),
        output,
        tokenizer or default_tokenizer_file(),
        end_id,
    )


COMMANDS = (
    keep_good,
    deduplicate,
    fingerprint,
    redact,
    identify_language,
    licenses,
    mix,
    encode,
    decode,
    write_records,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tapewise.llm", description="Prepare a text corpus for training, on Spark."
    )
    add_commands(parser, COMMANDS)
    run_command(**vars(parser.parse_args(argv)))
