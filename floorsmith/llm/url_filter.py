"""Classify URLs against lists of any size using a blocked Bloom filter and an exact join.

Two entry types share one filter and one join. A *blocklist URL* blocks URLs with the same canonical
form. A *rule* is a host and a path prefix; it matches URLs on that host or its subdomains whose
path starts with the prefix. Each URL is expanded into a few candidate join keys. Only keys that
pass the Bloom filter are joined, and the join removes the false positives.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.llm.arrays import to_list_array, lengths_to_offsets
from floorsmith.llm.bloom import build_filter, possible_hits
from floorsmith.llm.frames import skew_join, workspace
from floorsmith.plans.materialize import checkpoint

RULES_SCHEMA = "host string, path string, verdict string"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which do not affect the page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z.

    Returns an empty string if the URL has no ``://``.
    """
    return F.translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, default port, ``www.``, trailing slashes, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443))?\z", "")
    path = F.rtrim(url_path(url), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_key: float = 24,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` per row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``), and ``blocklist`` has
    ``url``. The longest matching rule applies; ties go to the longer host, then to ``block``. If no
    rule matches, a URL is blocked only if it is on the blocklist. Only ``page_id`` and ``url`` are
    read from ``pages``.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Long URLs are not
    truncated. Duplicate rows and rows with a null id each get their own result. Entries without a
    host or verdict are ignored, a rule's null path is treated as empty, and entries are
    deduplicated. With no entries every URL is allowed, and empty input produces an empty result.
    """
    host = F.translate("host", _UPPER, _UPPER.lower())
    path = F.nvl("path", F.lit(""))
    entries = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin("allow", "block")
    ).select(
        _rule_key(host, path).alias("key"),
        host.alias("site"),
        path.alias("prefix"),
        "verdict",
    )
    if blocklist is not None:
        blocklist_keys = blocklist.select(
            canonical_url(F.col("url")).alias("key")
        ).dropna()
        entries = entries.unionByName(blocklist_keys, allowMissingColumns=True)
    with workspace(pages.sparkSession) as store:
        entries = store(entries.distinct().withColumn("found", F.lit(True)))
        prefix_lengths, max_labels, max_key_bytes = entries.agg(
            F.collect_set(F.length("prefix")),
            F.max(F.array_size(F.split("site", r"\."))),
            F.max(F.octet_length("key")),
        ).first()
        bloom = build_filter(entries.select(F.xxhash64("key")), bits_per_key)
        url = F.col("url")
        url_parts = {"host": url_host(url), "path": url_path(url)}
        parsed = pages.select("page_id", url).withColumns(url_parts)
        prefiltered = store(
            parsed.withColumn("keys", _candidate_keys(prefix_lengths, max_labels or 1))
            .withColumn(
                "passed",
                _probe_bloom_filter(
                    bloom, F.transform("keys", lambda key: F.xxhash64(key))
                ),
            )
            .withColumn(
                "keys", F.transform("passed", lambda index: F.get("keys", index))
            )
            .select(
                *parsed.columns, "keys", F.monotonically_increasing_id().alias("row")
            )
        )
        bloom.unpersist()
        candidates = prefiltered.select(
            "row", *parsed.columns, F.explode("keys").alias("key")
        )
        row_bytes = 96 + 2 * (max_key_bytes or 0)
        joined = skew_join(candidates, entries, ["key"], "row", "left", row_bytes)
        rule = F.concat("site", "prefix").alias("rule")
        precedence = F.struct(F.length(rule), F.length("site"), "verdict", rule)
        best_matches = joined.groupBy("row", *parsed.columns).agg(
            F.max(precedence).alias("best"),
            F.bool_or(F.col("found") & F.col("site").isNull()).alias("listed"),
        )
        unmatched = prefiltered.filter(F.size("keys") == 0).select(parsed.columns)
        is_listed = F.nvl("listed", F.lit(False))
        verdict = F.nvl("best.verdict", F.when(is_listed, "block").otherwise("allow"))
        return checkpoint(
            best_matches.unionByName(unmatched, allowMissingColumns=True).select(
                *parsed.columns,
                "best.rule",
                is_listed.alias("listed"),
                verdict.alias("verdict")
            )
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.nvl(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key, unambiguous because no host, path or canonical URL contains ``#``."""
    return F.concat(host, F.lit("#"), path)


def _candidate_keys(prefix_lengths: Sequence[int], max_labels: int) -> Column:
    """Build join keys: the canonical URL and each (host suffix, path prefix) a rule could match."""
    label_counts = F.sequence(F.lit(1), F.lit(max_labels))
    host_suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    lengths = F.lit(sorted(prefix_lengths)).cast("array<int>")
    prefixes = F.transform(lengths, lambda length: F.left("path", length))
    rule_keys = F.transform(
        host_suffixes,
        lambda host: F.transform(prefixes, lambda prefix: _rule_key(host, prefix)),
    )
    keys = F.array_append(F.flatten(rule_keys), canonical_url(F.col("url")))
    return F.array_distinct(F.array_compact(keys))


def _probe_bloom_filter(bloom: Broadcast, hashes: Column) -> Column:
    """Return the indices of the hashes in each row's array that may be in the Bloom filter."""

    @F.arrow_udf("array<int>")
    def probe_filter(hash_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(hash_lists.value_lengths().to_numpy())
        hits = possible_hits(bloom.value, hash_lists.flatten().to_numpy())
        hit_offsets = np.searchsorted(hits, offsets)
        indices_in_row = hits - np.repeat(offsets[:-1], np.diff(hit_offsets))
        return to_list_array(indices_in_row.astype(np.int32), hit_offsets)

    return probe_filter(hashes)
