"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and is materialized before the next one starts.
All stages except the last preserve the document schema. Null, empty and very long texts are
processed like any other. From the second stage on, rows with a null id are dropped and rows are
deduplicated by id. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lakemetrics.llm import corpus, minhash, mixing, packing, secret_scan, toxicity
from lakemetrics.session import build_session
from lakemetrics.sources.scratch import materialize, scratch_scope


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled data in ``sf_dir`` and drop toxic documents."""
    training_dfs = (
        corpus.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(*training_dfs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 similarity on 5-word shingles)."""
    return minhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the modified texts."""
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that source word counts follow a 5:2:1 ratio."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including upsampled copies, and pack them into 1024-token sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("near_dedup", deduplicate_documents),
    ("secret_scan", mask_secrets),
    ("mixing", resample_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed sequences as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        packing.assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
