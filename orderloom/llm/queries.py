"""Queries that run each corpus operator with default settings on a full input table."""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, crc32, length, sha2, size

from orderloom.llm import settings
from orderloom.llm.bpe import encode_documents
from orderloom.llm.decontamination import build_contamination_report, find_leaks
from orderloom.llm.embeddings import cluster_embeddings
from orderloom.llm.languages import identify_languages, train_language_dictionaries
from orderloom.llm.pii import pseudonymize
from orderloom.llm.repeats import remove_duplicate_substrings
from orderloom.llm.simhash import cluster_by_simhash
from orderloom.llm.steps import read_table
from orderloom.llm.token_counts import count_tokens
from orderloom.llm.token_store import read_token_store, write_token_store
from orderloom.llm.tokenizer import tokenize, resolve_tokenizer_path
from orderloom.llm.urls import apply_url_rules
from orderloom.operators.combine import create_literal_df
from orderloom.storage.scratch import scratch_folder


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and by which rule."""
    rules_df = create_literal_df(
        spark, settings.URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, cluster and keep flag at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the replacement spans."""
    texts_df = pseudonymize(
        read_table(spark, data_dir, "documents"), settings.get_pseudonym_key(spark)
    )
    return texts_df.select(
        "doc_id", "text", size("spans").cast("long").alias("n_replaced"), "spans"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and cluster, linking pairs within a Hamming distance of 3."""
    return cluster_by_simhash(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and report digests of the token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path(settings.BYTE_TOKENIZER), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a token store, read them back and summarize each document."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(settings.WORD_TOKENIZER)
    tokens_df = tokenize(documents, tokenizer_path, end_id=settings.END_OF_DOCUMENT_ID)
    store_dir = f"{scratch_folder(spark)}/tokens"
    write_token_store(tokens_df, store_dir, settings.WORD_VOCABULARY_SIZE)

    # Use the same UDF type as the token store reader so both run in the same Python worker.
    @arrow_udf("n_tokens long, ids_crc32 long")
    def summarize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            id_arrays = [ids.values.to_numpy().astype("<u4") for ids in batch]
            stats = [len(ids) for ids in id_arrays], [
                zlib.crc32(ids) for ids in id_arrays
            ]
            yield pa.StructArray.from_arrays(stats, ["n_tokens", "ids_crc32"])

    stored_df = read_token_store(spark, store_dir).withColumn(
        "summary", summarize_udf("ids")
    )
    return stored_df.select("doc_id", "start", "summary.*")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes and tokens, and flag texts longer than 1,024 tokens."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(documents, resolve_tokenizer_path(settings.BYTE_TOKENIZER))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate 200-byte substrings and report per-document stats."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    documents = read_table(spark, data_dir, "documents")
    leaks_df = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return build_contamination_report(documents, leaks_df)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every text's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        documents, train_language_dictionaries(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), *predictions_df.columns[1:]
    )
