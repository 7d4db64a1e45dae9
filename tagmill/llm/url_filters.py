"""URL allowlists and blocklists, matched with an equi-join regardless of the number of rules.

Each URL is expanded into *expressions*: every host suffix combined with every path prefix. A rule
is one such expression. The join key is the first four bytes of the SHA-256 digest. Candidate
matches are verified against the full digest, and the longest matching rule takes precedence.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmill.functions.binding import let
from tagmill.llm.corpus import text_or_empty
from tagmill.operators.distribution import lookup, can_broadcast, salted_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Per-rule overhead in the join's hash table, excluding the rule text.
_ENTRY_BYTES = 200


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a
    prefix of the URL's. The longest rule applies, with ties going to the longer host, then to
    block. If none matches, the rule is null and the verdict is ``default``. A rule without a path
    matches every path, and one without a host or a verdict is ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Each
    input row produces one output row, even with a null or duplicate id. Other columns are ignored.
    """
    host = F.col("host")
    path = F.col("path")
    expression = F.col("expression")
    rules = rules.select(
        _ascii_lower(host).alias("host"), text_or_empty("path").alias("path"), "verdict"
    )
    rules = rules.filter((host != "") & path.rlike(r"\A(/|\z)")).dropna()
    index_bytes, label_counts, dir_lengths, other_lengths = rules.agg(
        F.zeroifnull(F.sum(F.octet_length(F.concat(host, path)) + _ENTRY_BYTES)),
        F.collect_set(F.size(F.split(host, r"\."))),
        F.collect_set(F.when(path.endswith("/"), F.length(path))),
        F.collect_set(F.when(~path.endswith("/"), F.length(path))),
    ).first()

    def hash_prefix(text: Column) -> Column:
        return F.conv(F.sha2(text, 256).substr(1, 2 * prefix_bytes), 16, 10).cast(
            "bigint"
        )

    rule_text = F.concat(host, path)
    sortable_rule = F.struct(
        F.length(rule_text).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        rule_text.alias("rule"),
        F.sha2(rule_text, 256).alias("digest"),
    )
    rule_index = rules.groupBy(hash_prefix(rule_text).alias("prefix"))
    rule_index = rule_index.agg(F.collect_set(sortable_rule).alias("rules"))

    url = text_or_empty("url")
    url_parts = {
        "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
    }
    expressions = _url_lookup_expressions(label_counts, dir_lengths, other_lengths)
    probes = (
        pages.select("page_id", "url")
        .withColumns(url_parts)
        .select(
            "page_id",
            "url",
            F.posexplode_outer(expressions).alias("place", "expression"),
        )
        .withColumn("prefix", hash_prefix(expression))
    )
    if can_broadcast(pages.sparkSession, index_bytes):
        candidates = lookup(probes, F.broadcast(rule_index), ["prefix"])
    else:
        candidates = salted_lookup(
            probes, rule_index, "prefix", F.struct("page_id", "url")
        )

    matching_rules = F.filter(
        "rules", lambda rule: rule["digest"] == F.sha2(expression, 256)
    )
    best_matches = candidates.groupBy("page_id", "url").agg(
        F.max(F.array_max(matching_rules)).alias("winner"),
        F.count_if(F.zeroifnull("place") == 0).cast("int").alias("copies"),
    )
    return best_matches.withColumn(
        "winner", F.explode(F.array_repeat("winner", "copies"))
    ).select(
        "page_id",
        "url",
        *(part.alias(name) for name, part in url_parts.items()),
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _url_lookup_expressions(
    label_counts: list[int], dir_lengths: list[int], other_lengths: list[int]
) -> Column:
    """Build a URL's expressions, limiting fan-out to the rules' label counts and path lengths."""

    def to_int_array(values: list[int]) -> Column:
        return F.lit(sorted(values)).cast("array<int>")

    def path_prefixes(lengths: list[int]) -> Column:
        return F.transform(to_int_array(lengths), lambda length: F.left("path", length))

    def prepend_hosts(paths: Column) -> Column:
        return F.transform(
            hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))
        )

    def host_suffix(n_labels: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)

    hosts = F.array_distinct(F.transform(to_int_array(label_counts), host_suffix))
    dir_prefixes = F.filter(
        path_prefixes(dir_lengths), lambda prefix: prefix.endswith("/")
    )
    return F.flatten(
        let(F.array_union(dir_prefixes, path_prefixes(other_lengths)), prepend_hosts)
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
