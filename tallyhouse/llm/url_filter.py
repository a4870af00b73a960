"""URL filtering by allow and block rules, falling back to trust and distrust propagated over the host link graph.

Trust is a personalised PageRank that propagates from trusted hosts along links (Gyöngyi et al., "Combating Web Spam
with TrustRank", 2004). Distrust propagates from blocked hosts along reversed links, since a host controls its
outbound links but not its inbound ones (Krishnan and Raj, 2006). Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import with_lookup
from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Comments and scripts also match, without capturing a host, so that links inside them are skipped.
_LINKED_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|a(?=\s)(?![^<>]*\srel\s*=\s*[\"']?[\w ]*\b(?:nofollow|ugc|sponsored)\b)"
    r"[^<>]*?\shref\s*+=\s*+[\"']?\s*+(?:https?:)?//([^/?#\"'\s<>]+))"
)
_HOPS_PER_STAGE = 4
_LINKS_PER_SALT_BUCKET = 50_000


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {self}"
            )

    @property
    def text(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `trust`, `distrust` and `verdict` to `pages` (`url`, `html`).

    The longest matching rule applies; ties go to block rules, then to the longer host. If no rule matches, a page is
    blocked when its host's distrust exceeds its trust by at least `threshold`. A fully blocked seed starts at 1.

    A url that is null or has no `://` gets an empty host and path, is excluded from the graph and is allowed. Null
    html has no links. Each input row, including duplicates, produces one output row. Existing columns with the same
    names as the added ones are overwritten.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    matched_rule = _match_rule(rules)
    pages_with_rules = parsed_pages.withColumns(
        {"rule": matched_rule["text"], "verdict": matched_rule["verdict"]}
    )
    scores = propagate_trust(
        compute_seed_scores(pages_with_rules, blocked_words),
        extract_host_links(parsed_pages),
    )
    scored = with_lookup(
        pages_with_rules,
        F.col("host"),
        scores.withColumnRenamed("host", "key"),
        spread_by=F.col("path"),
    )
    scored = scored.withColumns(
        {name: F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust")}
    )
    link_verdict = F.when(
        F.col("distrust") - F.col("trust") >= threshold, BLOCK
    ).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", link_verdict))


def compute_seed_scores(
    pages_with_rules: DataFrame, blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Return each `host`'s seed `trust` and `distrust`: the fractions of its pages that rules allow and block.

    A host is a fully blocked seed if its name, split on dots and hyphens, contains one of `blocked_words`.
    """
    rates = [
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("double")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    has_blocked_word = F.arrays_overlap(
        F.split("host", "[.-]"), F.lit(list(blocked_words)).cast("array<string>")
    )
    hosts = pages_with_rules.filter("host != ''").groupBy("host").agg(*rates)
    return hosts.select(
        "host",
        F.when(has_blocked_word, 0.0).otherwise(F.col(ALLOW)).alias("trust"),
        F.when(has_blocked_word, 1.0).otherwise(F.col(BLOCK)).alias("distrust"),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct cross-host (`source`, `target`) links from `html`, skipping nofollow, ugc and sponsored ones."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        F.col("host").alias("source"), F.explode(targets).alias("target")
    )
    links = links.withColumn("target", _ascii_lower(F.col("target")))
    return links.filter("source != '' AND target != '' AND source != target").distinct()


def propagate_trust(
    seeds: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    links_per_bucket: int = _LINKS_PER_SALT_BUCKET,
) -> DataFrame:
    """Propagate seed scores over the links and return `trust` and `distrust` for each `host` with a non-zero score.

    A host keeps its seed value and distributes `damping` times its score evenly: trust over its outbound links,
    distrust over its inbound links. Scores are not normalised by the number of seeds, so one threshold suits any
    crawl. They never decrease, and iteration stops when a stage of hops adds less than `tolerance` of their sum.
    """
    unpivoted_seeds = seeds.selectExpr(
        "host", "stack(2, true, trust, false, distrust) AS (trusted, score)"
    )
    scores = unpivoted_seeds.filter("score > 0")
    links = materialize(links, "host-links")
    if not links.isEmpty():
        scores = _iterate(
            materialize(scores, "host-seeds"),
            links,
            damping,
            tolerance,
            links_per_bucket,
        )
    return scores.groupBy("host").agg(
        F.expr("sum(if(trusted, score, 0)) AS trust"),
        F.expr("sum(if(trusted, 0, score)) AS distrust"),
    )


def _iterate(
    seeds: DataFrame,
    links: DataFrame,
    damping: float,
    tolerance: float,
    links_per_bucket: int,
) -> DataFrame:
    """Iterate both scores to convergence in shared joins. `trusted` edges follow the links; the rest are reversed."""
    edges = links.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (trusted, host, neighbour)"
    )
    degrees = edges.groupBy("trusted", "host").agg(F.count("*").alias("degree"))
    degrees = materialize(
        degrees.withColumn("lanes", F.ceil(F.col("degree") / links_per_bucket)),
        "host-degrees",
    )
    salted_edges = materialize(_salt_skewed_edges(edges, degrees), "host-moves")

    scores = seeds
    previous_total = 0.0
    total = _sum_scores(seeds)
    while total - previous_total > tolerance * total:
        for _ in range(_HOPS_PER_STAGE):
            contribs = scores.join(degrees, ["trusted", "host"]).selectExpr(
                "trusted",
                "host",
                f"{damping}D * score / degree AS score",
                "explode(sequence(0, lanes - 1)) AS lane",
            )
            incoming = salted_edges.join(
                contribs, ["trusted", "host", "lane"]
            ).selectExpr("neighbour AS host", "trusted", "score")
            scores = (
                seeds.unionByName(incoming)
                .groupBy("trusted", "host")
                .agg(F.sum("score").alias("score"))
            )
        scores = materialize(scores, "host-scores")
        previous_total, total = total, _sum_scores(scores)
    return scores


def _salt_skewed_edges(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Split the edges of high-degree hosts into salt buckets, each of which gets a copy of the host's score."""
    join_key = F.struct("trusted", "host")
    skewed_hosts = degrees.filter("lanes > 1").select(
        F.to_json(join_key).alias("side"), "lanes"
    )
    joined = salted_join(
        edges.withColumn("side", F.to_json(join_key)),
        skewed_hosts,
        "side",
        spread_by="neighbour",
        how="left",
    )
    return joined.selectExpr(
        "trusted",
        "host",
        "neighbour",
        "pmod(xxhash64(neighbour), coalesce(lanes, 1)) AS lane",
    )


def _sum_scores(scores: DataFrame) -> float:
    return scores.select(F.sum("score")).first()[0] or 0.0


def _match_rule(rules: Sequence[Rule]) -> Column:
    dot_prefixed_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dot_prefixed_host.endswith(_ascii_lower(F.lit("." + rule.host)))
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.text), rule.verdict != BLOCK, -len(rule.host)),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<text: string, verdict: string>")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
