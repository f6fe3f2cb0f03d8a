"""Judge pages by their address: fixed rules first, then the reputation of their host.

A host's share of good pages is estimated from labelled outcomes.  With few
of them it leans on the host's registered domain, which leans on its public
suffix, which leans on all pages; how strongly at each level follows from
how much the shares there differ.  A host is blocked only if even the upper
bound of its share is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Addresses (host and path) with their verdicts.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Second-level names that belong to the suffix of a country's domains, as in co.uk.
SHARED_LABELS = "ac|co|com|edu|gov|net|org"
#: Hosts whose share of good pages is surely below this are blocked; the bound is so many deviations above the mean.
LEAST_GOOD, DEVIATIONS = 0.5, 1.64

SUFFIX = rf"(?:(?:{SHARED_LABELS})\.[a-z]{{2}}|[^.]+)$"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case, and the path up to a query or fragment; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host``, or a domain it belongs to, and the start of ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at, slash, path = rule.partition("/")
        host = (F.col("host") == at) | F.col("host").endswith(f".{at}")
        found = F.when(host & F.col("path").startswith(slash + path), rule).otherwise(found)
    return found


def _strength(units: DataFrame, prior: str) -> float:
    """How many outcomes the prior mean is worth, from how far the units' good pages stray from it."""
    row = units.filter("n > 0").agg(
        F.sum(F.expr(f"pow(good - n * {prior}, 2) / ({prior} * (1 - {prior}))")).alias("spread"),
        F.sum("n").alias("n"), F.sum(F.expr("double(n) * n")).alias("squares")).first()
    if not row["n"] or row["squares"] <= row["n"]:
        return 10.0
    alike = min(max((row["spread"] - row["n"]) / (row["squares"] - row["n"]), 0.001), 0.9)
    return 1 / alike - 1


def host_reputation(hosts: DataFrame) -> DataFrame:
    """host with the mean and upper bound of its share of good pages.

    ``hosts`` has one row per host: host, n (labelled pages) and good.  A
    number address, or a name without a dot, is a domain of its own; ports
    don't count.
    """
    name = F.regexp_replace("host", ":[0-9]*$", "")
    part = lambda pattern: F.when(name.rlike(r"^[0-9.]+$"), "").otherwise(F.regexp_extract(name, rf"(?:^|\.)({pattern})", 1))
    domain = part(rf"[^.]+\.{SUFFIX}")
    hosts = hosts.withColumn("suffix", part(SUFFIX)).withColumn("domain", F.when(domain == "", name).otherwise(domain))
    total = hosts.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    units = hosts.withColumn("prior", F.lit((total[0] + 1) / (total[1] + 2)))
    for level in ("suffix", "domain"):
        sums = units.groupBy(level).agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.first("prior").alias("prior"))
        weight = _strength(sums, "prior")
        means = sums.select(level, F.expr(f"(good + {weight} * prior) / (n + {weight})").alias("prior"))
        units = units.drop("prior").join(means, level)
    weight = _strength(units, "prior")
    return (units.withColumn("mean", F.expr(f"(good + {weight} * prior) / (n + {weight})"))
            .withColumn("upper", F.expr(f"mean + {DEVIATIONS} * sqrt(mean * (1 - mean) / (n + {weight} + 1))"))
            .select("host", "mean", "upper"))


def judged_pages(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's share of good pages for every page.

    ``pages`` has page_id, url and ``good``: 1 or 0 where the outcome is
    known, else null.  A null url, or one without ``://``, has an empty host,
    which is judged like any other.  Repeated rows give repeated rows; other
    columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("good").cast("int").alias("good"))
    hosts = pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    known = pages.drop("good").join(host_reputation(hosts), "host").withColumn("rule", fitting_rule(rules))
    verdict = F.when(F.col("upper") < LEAST_GOOD, "block").otherwise("allow")
    for given in set(rules.values()):
        verdict = F.when(F.col("rule").isin([r for r, v in rules.items() if v == given]), given).otherwise(verdict)
    return known.select("page_id", "host", "path", "rule", verdict.alias("verdict"), F.col("mean").alias("good_share"))
