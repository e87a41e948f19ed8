"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

`TABLES` contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Every stage except
the last preserves its input columns. Null or empty text passes the filters, but all texts with no
words are treated as duplicates of each other. Identical rows are deduplicated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallygrove.llm.credentials import redact_credentials
from tallygrove.llm.decontamination import drop_contaminated
from tallygrove.llm.packing import assemble_sequences, pack_documents
from tallygrove.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    fit_toxicity,
    get_tokenizer_path,
)
from tallygrove.llm.simhash import SimHashDedup
from tallygrove.session import session_builder, store
from tallygrove.sources.sinks import write_table
from tallygrove.sources.tables import read_table, spread


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the labelled documents and drop any document it flags."""
    docs = spread(docs)
    return fit_toxicity(spark, docs, sf_dir).drop_toxic(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    return SimHashDedup().drop_near_copies(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the chunks with their token IDs."""
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each result to shared storage and reading it back for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of the input tables")
    parser.add_argument("output", help="where the sequences are written, as Parquet")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    write_table(assemble_sequences(run(spark, args.tables)), args.output)


if __name__ == "__main__":
    main()
