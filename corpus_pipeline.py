"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the corpus tables. All
stages except the last preserve the input schema, including extra columns. Every stage processes the full text, treats
null text as an empty string, and returns an empty result for empty input.

CLI usage: `spark-submit corpus_pipeline.py --help`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.packing import assemble_sequences, pack_pieces
from tillroll.llm.pseudonyms import pseudonymise
from tillroll.llm.queries import (
    PSEUDONYM_SECRET_CONF,
    SEQUENCE_TOKENS,
    NUM_SHARDS,
    tokenize_documents,
    get_pseudonym_key,
    read_table,
    read_training_labels,
)
from tillroll.llm.sharding import shuffle_into_shards, write_shards
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.toxicity import drop_toxic, fit_toxicity
from tillroll.session import build_session
from tillroll.sources.folders import exists, materialise, releasing_working_folders


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier trained on `docs` and the `labels` table. Empty texts are kept."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in `text`, keeping all rows. Recompute `n_chars` for modified text; null text stays null."""
    pseudonymised_df = pseudonymise(
        docs.select(F.struct("*").alias("row"), "text"), get_pseudonym_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.size("pseudonyms") > 0, F.length("text")).otherwise(
                row["n_chars"]
            ),
        )
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids, their checksum and its position. Empty text yields one token."""
    return pack_pieces(
        tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def write_training_set(
    spark: SparkSession,
    source: str,
    target: str,
    shards: int = NUM_SHARDS,
    seed: int = 0,
) -> None:
    """Run the pipeline on the tables in `source` and write shuffled, sharded sequences to a new `target` directory.

    Fails before any computation if `target` exists or the pseudonymisation secret is not set. Intermediate tables
    contain raw PII and are deleted at the end.
    """
    if not spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        raise ValueError(
            f"set {PSEUDONYM_SECRET_CONF}, or anyone could undo the pseudonyms"
        )
    if exists(spark, target):
        raise FileExistsError(f"{target} exists; name a new folder")
    with releasing_working_folders(spark):
        write_shards(
            shuffle_into_shards(
                assemble_sequences(run_pipeline(spark, source)), shards, seed
            ),
            target,
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled shards of training sequences."
    )
    parser.add_argument(
        "--source",
        required=True,
        help="folder of documents, labels and benchmark, as <table>.parquet",
    )
    parser.add_argument("--target", required=True, help="new folder for the shards")
    parser.add_argument(
        "--shards",
        type=int,
        default=NUM_SHARDS,
        help="number of shards (default: %(default)s)",
    )
    parser.add_argument(
        "--seed", type=int, default=0, help="seed of the shuffle (default: %(default)s)"
    )
    options = vars(parser.parse_args(argv))
    write_training_set(build_session("corpus pipeline"), **options)


if __name__ == "__main__":
    main()
