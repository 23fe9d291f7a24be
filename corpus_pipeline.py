"""Convert raw documents to token ids: filter toxicity, remove exact and near duplicates, decontaminate, tokenize.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the last
return a subset of their input rows with the same schema. Every stage treats null text as empty, processes long
text without truncation, ignores other columns regardless of their names, and returns no rows for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import queries
from keyloom.llm.corpus import stored
from keyloom.session import build_session
from keyloom.sources.parquet import write_parquet
from keyloom.sources.scratch import cleanup_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Duplicate rows are kept or dropped together. Rows with a null id are scored but excluded from training.
    If no labelled document is toxic, all rows are kept.
    """
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(
        docs, queries.TOXIC_FROM
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null ids sort lowest. Null and empty texts form one group, and duplicate rows collapse to one.
    """
    return queries.EXACT_DEDUP.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near duplicates by SimHash fingerprint and keep the smallest id in each cluster.

    Null ids sort lowest. Texts without words form one cluster, and duplicate rows collapse to one.
    """
    return queries.NEAR_DEDUP.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an n-gram from any item in the corpus benchmark.

    Texts without words are kept, null ids get no special handling, and duplicate rows are kept or dropped together.
    """
    return queries.DECONTAMINATION.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and the SHA-256 digest of the decoded text.

    Every input row produces a result, including duplicates and null ids. Null and empty texts have no tokens.
    """
    encoded_df = queries.load_tokenizer(spark).encode(docs, round_trip=True)
    return encoded_df.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage."""
    docs = queries.table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = stored(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="a new folder for the token ids")
    options = parser.parse_args()
    spark = build_session("keyloom corpus pipeline")
    try:
        write_parquet(run(spark, options.corpus), options.out)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
