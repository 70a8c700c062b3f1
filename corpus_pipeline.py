"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes the Spark session, the full output of the previous stage, and the data directory.
All stages except the last preserve their input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from orderloom.llm import settings
from orderloom.llm.bpe import encode_documents
from orderloom.llm.decontamination import drop_contaminated, find_leaks
from orderloom.llm.languages import drop_unidentified, train_language_dictionaries
from orderloom.llm.pii import apply_pseudonyms
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.steps import read_table, settled
from orderloom.llm.tokenizer import resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language dictionaries on the ``lang`` labels and drop unidentified documents.

    Texts that are null or contain no letters are also dropped. A null ``lang`` does not exclude a
    row, but if no row is labeled the result is empty. Duplicate rows are classified identically.
    """
    return drop_unidentified(docs, train_language_dictionaries(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest ID in each SimHash cluster.

    Null and empty texts form one cluster. Exact duplicates are removed; rows with a null ID are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Rows sharing an ID, including null, are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in the text and recompute ``n_chars`` if that column exists.

    No rows are dropped, and null text remains null.
    """
    masked_df = apply_pseudonyms(docs, settings.get_pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``n_tokens`` and decoded ``text``.

    Null text is treated as an empty string and produces no tokens.
    """
    tokens = encode_documents(
        docs, resolve_tokenizer_path(settings.BYTE_TOKENIZER), decode=True
    )
    return tokens.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_pseudonyms", replace_personal_data),
    ("bpe_encode_decode", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline as a Spark application."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
