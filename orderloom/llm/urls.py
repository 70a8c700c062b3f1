"""Allow or block URLs using host and path rules, scaling to any number of rules.

Each URL is expanded into candidate expressions, each a host suffix plus a path prefix. Candidates
are joined to the rules on the first four bytes of their SHA-256 digest. Matches are verified
against the full digest, and the most specific one determines the verdict.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    lit,
    regexp_extract,
    right,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from orderloom.llm.words import lower_ascii
from orderloom.operators.joins import lookup_join

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host follows the first ``://``, with A-Z lowercased. The path follows the host, up to any
    query or fragment. A rule matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule takes precedence, with ties going to the longer host, then to
    ``block``.

    A null ``url``, or one without ``://``, has an empty host and path. ``rule`` is null if no rule
    matches, including when the rule set is empty. Each row is evaluated on its own URL, so null
    ids, duplicate ids and duplicate rows are preserved. The number of candidates per URL is bounded
    by the combinations of rule host and path lengths, regardless of the URL's length.

    Args:
        pages: DataFrame with ``page_id`` and ``url`` columns. Other columns are ignored, and empty
            input produces empty output.
        rules: DataFrame with ``host``, ``path`` and ``verdict`` columns. A null path is treated as
            empty. Rules missing a host or verdict are ignored.
        default: The verdict when no rule matches.

    Raises:
        ValueError: If a verdict is neither ``allow`` nor ``block``.
    """
    rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        lower_ascii("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    # Safe to collect: one row, with at most one entry per length up to that of the longest rule.
    rule_stats = rules.agg(
        collect_set(F.length("host")).alias("hosts"),
        collect_set(F.length("path")).alias("paths"),
        collect_set(when(~col("path").endswith("/"), F.length("path"))).alias(
            "open_paths"
        ),
        F.max(when(~col("verdict").isin(*VERDICTS), col("verdict"))).alias("unknown"),
    ).first()
    if rule_stats.unknown is not None or default not in VERDICTS:
        raise ValueError(
            f"A verdict must be one of {VERDICTS}, not {rule_stats.unknown or default!r}"
        )

    url = coalesce(col("url").cast("string"), lit(""))
    parsed_pages = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    candidates = (
        parsed_pages.withColumn("suffix", explode(_host_suffixes(rule_stats.hosts)))
        .withColumn(
            "prefix", explode(_path_prefixes(rule_stats.paths, rule_stats.open_paths))
        )
        .select("host", "path", _digest("suffix", "prefix").alias("digest"))
        .withColumn("short_hash", _short_hash("digest"))
    )
    matches = lookup_join(candidates, _build_rule_index(rules), "short_hash", "inner")
    verified_decision = when(col("digest") == col("rule_digest"), col("decision"))
    decisions = matches.groupBy("host", "path").agg(
        F.max(verified_decision).alias("decision")
    )
    pages_with_decisions = lookup_join(parsed_pages, decisions, ["host", "path"])
    verdict = coalesce("decision.verdict", lit(default))
    return pages_with_decisions.select(
        *parsed_pages.columns, "decision.rule", verdict.alias("verdict")
    )


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Return one row per distinct host and path, with a ``decision`` that sorts by precedence."""
    rule = concat("host", "path")
    decision = struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    by_digest = rules.groupBy(_digest("host", "path").alias("rule_digest"))
    index = by_digest.agg(F.max(decision).alias("decision"))
    return index.withColumn("short_hash", _short_hash("rule_digest"))


def _host_suffixes(lengths: list[int]) -> Column:
    """Return the host and its parent domains, keeping those whose length is in ``lengths``."""
    dotted_host = concat(lit("."), "host")

    def is_label_boundary(length: Column) -> Column:
        return (length < F.length(dotted_host)) & right(
            dotted_host, length + 1
        ).startswith(".")

    valid_lengths = F.filter(lit(lengths).cast("array<int>"), is_label_boundary)
    return transform(valid_lengths, lambda length: right("host", length))


def _path_prefixes(lengths: list[int], no_slash_lengths: list[int]) -> Column:
    """Return the path prefixes of the given lengths.

    A prefix must end with a slash unless its length is in ``no_slash_lengths``.
    """

    def is_candidate_prefix(length: Column) -> Column:
        has_valid_ending = left("path", length).endswith("/") | length.isin(
            no_slash_lengths
        )
        return (length <= F.length("path")) & has_valid_ending

    valid_lengths = F.filter(lit(lengths).cast("array<int>"), is_candidate_prefix)
    return transform(valid_lengths, lambda length: left("path", length))


def _digest(host: str, path: str) -> Column:
    """Return the SHA-256 of host and path, delimited by ``#`` since neither can contain it."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _short_hash(digest: str) -> Column:
    return conv(F.hex(substring(digest, 1, 4)), 16, 10).cast("long")
