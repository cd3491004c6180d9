"""Queries that run the corpus operators with production settings on a folder of `<table>.parquet` tables."""

import os
import warnings
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import match_benchmark
from tillroll.llm.licences import detect_licences
from tillroll.llm.packing import pack_pieces
from tillroll.llm.pieces import tokenize_into_pieces
from tillroll.llm.pseudonyms import pseudonymise
from tillroll.llm.sharding import shuffle_into_shards
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.toxicity import THRESHOLD, fit_toxicity

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
TOKEN_COUNT_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
NUM_SHARDS = 24
NUM_FOLDS = 5
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.tillroll.pseudonyms.secret"

_INSECURE_DEFAULT_KEY = "public key for trial runs"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of tokenizer file `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in the variable TOKENIZER_DIR"
        )
    return Path(folder, name)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key set in `PSEUDONYM_SECRET_CONF`. If it is unset, warn and fall back to an insecure default key."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document's label is held out from training for evaluation. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))


def tokenize_documents(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenise documents into pieces of at most `SEQUENCE_TOKENS` tokens."""
    return tokenize_into_pieces(
        documents,
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the packing assignment of each document piece, with its token ids replaced by their checksum."""
    pieces = tokenize_documents(
        read_table(spark, folder, "documents"), tokenizer_folder
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    token_counts = count_tokens(
        read_table(spark, folder, "documents"),
        get_tokenizer_path(TOKEN_COUNT_MODEL, tokenizer_folder),
    )
    return token_counts.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, match count, maximum containment and matched benchmark items."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return match_benchmark(documents, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("containment"),
        "matches",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text after the shuffle.

    The size includes 8 bytes for the id, and null text is checksummed as an empty string. `law` is "rows" because
    shards are balanced by row count. `grown_shard` is null because adding a shard requires a full reshuffle.
    """
    sharded = shuffle_into_shards(
        read_table(spark, folder, "documents").select("doc_id", "text"), NUM_SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash as a hex string, and the smallest id in its near-duplicate cluster."""
    clustered = near_duplicates(read_table(spark, folder, "documents"))
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive category and the supporting sentences."""
    detections = detect_licences(read_table(spark, folder, "documents"))
    return detections.select(
        "doc_id", "licences", "licence_category", "licence_sentences"
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and spans of the replacements."""
    pseudonymised = pseudonymise(
        read_table(spark, folder, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("pseudonyms").alias("n_pseudonyms"), "pseudonyms"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without the held-out labels."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, read_training_labels(spark, folder))
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    scored = documents.select(
        "doc_id", held_out, model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
