"""Allow or block web pages by URL rules, falling back to link-based host reputation when no rule matches.

Trust propagates from good hosts along their links, as personalised PageRank (Gyöngyi et al., VLDB 2004). Distrust
propagates backwards from bad hosts to the hosts that link to them (Krishnan and Raj, AIRWeb 2006). Everything here is
built from DataFrame functions, and the HTML is read once and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.columns import ColumnOrName, column
from tablelearn.llm.texts import ascii_lower
from tablelearn.operators.joins import lookup_join
from tablelearn.runtime import materialize, materialize_with_stats

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """A verdict for paths with the prefix ``path``, on a lower-case host and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for reputation propagation. Scores are scaled so that a seed of weight 1 starts at 1.

    Attributes:
        damping: The fraction of its incoming mass that a host propagates, split evenly among its neighbours.
        tolerance: Iteration stops once the total mass still to propagate is at most this, which bounds any host's error.
        min_distrust: A host is blocked if its distrust reaches this and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.5

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "The damping must be at least 0 and below 1, and the tolerance above 0."
            )


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lower-cased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(column(url), F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no host."""
    return F.regexp_extract(
        F.coalesce(column(url), F.lit("")), _HOST_AND_PATH_PATTERN, 2
    )


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""
    cases = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Extract the distinct (``source``, ``target``) host pairs from the pages' anchors, excluding self-links."""
    linked_host = F.explode(
        F.array_distinct(
            F.regexp_extract_all(column(html), F.lit(_LINKED_HOST_PATTERN), 1)
        )
    )
    links = pages.select(url_host(url).alias("source"), linked_host.alias("target"))
    links = links.withColumn("target", ascii_lower(F.col("target")))
    return links.filter(
        (F.col("source") != "") & (F.col("source") != F.col("target"))
    ).distinct()


def host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``blocked`` for the seeds and all hosts reachable from them.

    Args:
        links: Distinct pairs of ``source`` and ``target``.
        seeds: ``host``, ``verdict`` and ``weight``. Duplicate seeds are summed, and rows with a null are ignored.
    """
    forward_edges = links.select(
        F.lit(ALLOW).alias("verdict"),
        F.col("source").alias("host"),
        F.col("target").alias("next"),
    )
    reverse_edges = links.select(
        F.lit(BLOCK).alias("verdict"),
        F.col("target").alias("host"),
        F.col("source").alias("next"),
    )
    node_keys = ["verdict", "host"]
    edges = forward_edges.unionByName(reverse_edges)
    edge_weights = edges.groupBy(*node_keys).agg(
        (settings.damping / F.count("*")).alias("share")
    )
    edges = materialize(
        lookup_join(edges, edge_weights, node_keys, "inner", keys_from=edges)
    )

    frontiers = [
        materialize_with_stats(
            seeds.dropna(subset=[*node_keys, "weight"])
            .groupBy(*node_keys)
            .agg(F.sum("weight").alias("mass"))
        )
    ]
    residual_bound = F.sum(F.abs("mass")) * (settings.damping / (1 - settings.damping))
    while (
        frontiers[-1].size
        and frontiers[-1].rows.agg(residual_bound).first()[0] > settings.tolerance
    ):
        contributions = lookup_join(
            edges,
            frontiers[-1].rows,
            node_keys,
            "inner",
            frontiers[-1].small,
            keys_from=edges,
        )
        by_target = contributions.groupBy("verdict", F.col("next").alias("host"))
        frontiers.append(
            materialize_with_stats(
                by_target.agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
            )
        )

    def sum_mass(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0))

    all_mass = reduce(
        lambda acc, df: acc.unionByName(df), (frontier.rows for frontier in frontiers)
    )
    scores = all_mass.groupBy("host").agg(
        sum_mass(ALLOW).alias("trust"), sum_mass(BLOCK).alias("distrust")
    )
    distrust = F.col("distrust")
    return scores.withColumn(
        "blocked", (distrust >= settings.min_distrust) & (distrust > F.col("trust"))
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    settings: PropagationSettings = PropagationSettings(),
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the key, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each row of ``pages``.

    The verdict comes from the matching rule, or from the host's reputation if none matches. Each host is seeded with
    trust equal to the fraction of its pages that the rules allow, and distrust equal to the fraction that they block.

    A URL that is null or has no ``://`` has an empty host and path and is allowed, as is a host that is unreachable
    from the seeds or has equal trust and distrust. Null HTML has no links, and long HTML is not truncated. Keys are
    passed through, so they may be null or duplicated. Duplicate rows are preserved and each counts towards its host's
    seed weights, but links are deduplicated. Other columns are ignored, and empty input gives an empty result.

    Args:
        rules: Up to a few hundred rules, which are compiled into one expression. Pass long host lists as ``seeds``.
        seeds: Additional seeds, as for :func:`host_reputation`.
    """
    parsed_urls = pages.select(
        column(key).alias("id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    with_rules = parsed_urls.withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules)
    )
    seed_weights = [
        F.avg(F.col("rule.verdict").eqNullSafe(verdict).cast("int")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    all_seeds = (
        with_rules.groupBy("host")
        .agg(*seed_weights)
        .unpivot("host", [ALLOW, BLOCK], "verdict", "weight")
    )
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select(*all_seeds.columns))

    links = materialize(host_links(pages, url, html))
    reputation = host_reputation(
        links, all_seeds.filter((F.col("weight") > 0) & (F.col("host") != "")), settings
    )
    return lookup_join(with_rules, reputation, "host", keys_from=parsed_urls).select(
        F.col("id").alias(key),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce(
            "rule.verdict", F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        *[
            F.coalesce(score, F.lit(0.0)).alias(score)
            for score in ("trust", "distrust")
        ],
    )
