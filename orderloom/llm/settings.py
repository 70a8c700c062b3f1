"""Default settings for the corpus queries and the corpus pipeline."""

import logging

from pyspark.sql import SparkSession

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_VOCABULARY_SIZE = 49_408
END_OF_DOCUMENT_ID = 2

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Spark redacts a config value from its logs if the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.orderloom.pseudonym.secret"
_PUBLIC_FALLBACK_KEY = "a public key for trial runs"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and fall back to a publicly known one."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (key or _PUBLIC_FALLBACK_KEY).encode()
