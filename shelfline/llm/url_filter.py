"""Allow or block pages using URL rules and a domain blocklist, without joining the pages to either."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfline.llm.arrays import segment_offsets, segment_sums
from shelfline.llm.batches import with_batch_columns
from shelfline.llm.bloom_cascade import build_cascade, cascade_contains
from shelfline.llm.columns import unique_column_name
from shelfline.sources.workspace import materialize, scratch

# Words in a host name that indicate adult content, gambling, drug spam, link farms, advertising or fraud.
SUSPECT_WORDS = (
    *("adult", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("spam", "ads", "malware", "phishing"),
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    keys_per_cascade: int = 1 << 24,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``listed_domain`` and ``verdict`` columns on every row.

    The host is the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, and the path runs from
    there to ``?`` or ``#``. Both are empty for a ``url`` that is null or has no ``://``.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest matching rule wins; ties go to the longer host, and
    then to ``block``. If no rule matches, a page is blocked if its host, without any user info, port or trailing dot,
    is a ``domain`` in ``blocklist`` or a subdomain of one, and is otherwise allowed. Entries with a null or any other
    verdict are ignored, duplicate entries and pages are harmless, and any of the three tables may be empty.

    All entries go into a Bloom filter cascade that is built against every key that these pages can produce, so the
    verdicts are exact. One cascade takes about 4 bytes for each of at most ``keys_per_cascade`` entries. Longer
    lists are sharded across several cascades, which are applied sequentially.
    """
    parsed = _with_host_and_path(pages)
    hits_col = unique_column_name(parsed, "hits")
    with_hits = parsed.withColumn(hits_col, array().cast("array<string>"))
    with scratch(pages.sparkSession, "url-entries") as store:
        entries = store(_build_rule_entries(rules, blocklist))
        keys = _build_lookup_keys(
            entries.select("kind", "labels", "path_length").distinct().collect()
        )
        n_shards = -(-entries.count() // keys_per_cascade)
        for shard in range(n_shards):
            with_hits = _add_hits(
                materialize(with_hits, "urls") if shard else with_hits,
                hits_col,
                keys,
                entries,
                shard,
                n_shards,
            )

    best_rule = array_max(
        transform(
            F.filter(hits_col, lambda key: ~key.startswith("domain ")), _match_priority
        )
    )
    domain = array_max(
        transform(
            F.filter(hits_col, lambda key: key.startswith("domain ")), _match_priority
        )
    )["entry"]
    verdict = coalesce(
        best_rule["kind"], when(domain.isNull(), "allow").otherwise("block")
    )
    return with_hits.withColumns(
        {"rule": best_rule["entry"], "listed_domain": domain, "verdict": verdict}
    ).drop(hits_col)


def find_suspect_domains(
    pages: DataFrame, words: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Derive a blocklist from the corpus: each ``domain`` whose first label has one of ``words`` as a whole word."""
    word_pattern = "|".join(map(re.escape, words))
    sites = _with_host_and_path(pages).select(
        _normalize_host(col("host")).alias("site")
    )
    flagged = transform(
        split("site", "[.]"),
        lambda label: label.rlike(f"(?<![a-z])(?:{word_pattern})(?![a-z])"),
    )
    suspects = sites.withColumn(
        "labels", array_position(reverse(flagged), True)
    ).filter("labels > 0")
    return suspects.selectExpr(
        "substring_index(site, '.', -int(labels)) as domain"
    ).distinct()


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url, pattern = coalesce(col("url"), lit("")), "://([^/?#]*)([^?#]*)"
    return pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, pattern, 1)),
            "path": regexp_extract(url, pattern, 2),
        }
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?:[0-9]*+\z|\.\z", "")


def _build_rule_entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return each entry's ``key`` and its shape: ``kind``, number of host ``labels`` and ``path_length``."""
    rule_entries = rules.filter("verdict in ('allow', 'block')").select(
        "verdict", _ascii_lower(col("host")), "path"
    )
    domain_entries = blocklist.select(
        lit("domain"), _ascii_lower(col("domain")), lit("")
    )
    entries = (
        rule_entries.union(domain_entries)
        .toDF("kind", "host", "path")
        .dropna()
        .filter("host != ''")
        .distinct()
    )
    shape_exprs = (
        "kind",
        "size(split(host, '[.]')) as labels",
        "length(path) as path_length",
    )
    return entries.selectExpr("concat(kind, ' ', host, path) as key", *shape_exprs)


def _build_lookup_keys(shapes: Sequence[Row]) -> Column:
    """Build an array of the page's lookup keys, one for each entry shape."""
    keys = []
    for kind, n_labels, path_length in sorted(shapes):
        host = _normalize_host(col("host")) if kind == "domain" else col("host")
        host_suffix = substring_index(host, ".", -n_labels)
        path_prefix = substring("path", 1, path_length)
        keys.append(concat(lit(f"{kind} "), host_suffix, path_prefix))
    return array(*keys)


def _add_hits(
    pages: DataFrame,
    hits_col: str,
    keys: Column,
    entries: DataFrame,
    shard: int,
    n_shards: int,
) -> DataFrame:
    """Append to ``hits_col`` each page's lookup keys that match an entry in the given shard."""

    def in_shard(key: Column) -> Column:
        return pmod(xxhash64(key), lit(n_shards)) == shard

    shard_keys = F.filter(keys, in_shard)
    universe = pages.select(explode(shard_keys).alias("key"))
    cascade = build_cascade(
        entries.select("key").filter(in_shard(col("key"))), universe
    )
    broadcast = pages.sparkSession.sparkContext.broadcast(cascade)

    def find_matching_keys(key_lists: pa.Array) -> list:
        encoded = (flat_keys := key_lists.flatten()).dictionary_encode()
        is_match = cascade_contains(encoded.dictionary, broadcast.value)[
            encoded.indices.to_numpy()
        ]
        counts = segment_sums(is_match, key_lists.value_lengths().to_numpy())
        return [
            pa.ListArray.from_arrays(
                segment_offsets(counts), flat_keys.filter(is_match)
            )
        ]

    new_hits_col = unique_column_name(pages, "more_hits")
    probed = with_batch_columns(
        pages, [shard_keys], find_matching_keys, f"{new_hits_col} array<string>"
    )
    return probed.withColumn(hits_col, concat(hits_col, new_hits_col)).drop(
        new_hits_col
    )


def _match_priority(key: Column) -> Column:
    """Convert a matched key to a sortable struct, where a greater value means higher precedence."""
    kind = substring_index(key, " ", 1)
    entry = substr(key, length(kind) + 2)
    host_length = length(substring_index(entry, "/", 1))
    return struct(length(entry), host_length, kind.alias("kind"), entry.alias("entry"))
