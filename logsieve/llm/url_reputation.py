"""URL filters: explicit rules first, then the reputation of the host learned from labelled pages.

Most hosts have few labelled pages or none. Their share of good pages is
therefore shrunk: a host's counts are added to a beta prior around its
registered domain's share, which is shrunk towards its suffix's share, and
that towards the share of all pages. How strong the priors are is estimated
from how much hosts really differ. A host is blocked when even the upper bound
of its posterior share is too low, so hosts nobody has looked at are not.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common suffixes of two labels under which anyone can register a domain; pass a full list for production crawls.
LONG_SUFFIXES = tuple(
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz co.jp ne.jp or.jp co.kr co.in co.id co.il co.za com.ar com.br com.cn "
    "com.hk com.mx com.sg com.tr com.tw com.ua blogspot.com github.io".split()
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def domain_of(host: Column, suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """The registered domain of a host: its longest suffix and the label before that.

    Suffixes are the last label of any host, and ``suffixes`` of several labels.
    """
    known = "|".join(suffix.replace(".", r"\.") for suffix in sorted(suffixes))
    return F.regexp_extract(host, rf"(?s)(?:^|\.)((?:[^.]*\.)?(?:{known}|[^.]*))$" if known else r"(?s)(?:^|\.)((?:[^.]*\.)?[^.]*)$", 1)


def suffix_of(domain: Column) -> Column:
    """The suffix of a registered domain: all but its first label."""
    return F.regexp_replace(domain, r"(?s)^[^.]*\.", "")


def longest_rule(rules: Sequence[str], host: Column, path: Column) -> Column:
    """The longest rule, such as ``example.net/en/``, that fits a host and path; NULL if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _prior(hosts: DataFrame) -> tuple[float, float]:
    """The share of good pages over all hosts, and how many pages the priors weigh.

    The weight follows from how much the hosts' shares spread beyond chance (analysis of variance).
    """
    share = F.col("good") / F.col("n")
    seen = hosts.filter(F.col("n") > 0).agg(
        F.count(F.lit(1)), F.sum("n"), F.sum("good"), F.sum(F.col("n") * F.col("n")),
        F.sum(F.col("n") * share * share), F.sum(F.col("n") * share * (1 - share)),
    ).first()
    k, n = seen[0], seen[1] or 0
    if not n:
        return 0.5, 1.0
    good, squares, between, within = map(float, seen[2:])
    mean = good / n
    between = (between - n * mean * mean) / max(k - 1, 1)
    within = within / max(n - k, 1)
    typical = (n - squares / n) / max(k - 1, 1)
    scale = between + (typical - 1) * within
    alike = (between - within) / scale if scale > 0 else 0.0
    return mean, min(1000.0, max(1.0, 1 / max(alike, 1e-6) - 1))


def host_reputation(pages: DataFrame, bound: float = 1.645, suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """Posterior share of good pages for every ``host`` of ``pages`` (``host``, ``good``: 1, 0 or NULL if unlabelled).

    Returned: ``host``, ``n`` labelled pages, ``share`` and the bounds ``low``
    and ``high``, ``bound`` posterior standard deviations away. A host without
    labelled pages has its domain's share. Without any label all shares are
    one half, with wide bounds. Rows with a NULL host are left out. For
    ``suffixes`` see ``domain_of``.
    """
    hosts = pages.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")
    ).withColumn("domain", domain_of(F.col("host"), suffixes)).checkpoint()
    overall, weight = _prior(hosts)
    domains = hosts.groupBy("domain").agg(F.sum("n").alias("domain_n"), F.sum("good").alias("domain_good"))
    domains = domains.withColumn("suffix", suffix_of(F.col("domain")))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"), F.sum("domain_good").alias("suffix_good"))

    def shrunk(good: Column, n: Column, towards: Column) -> Column:
        return (good + weight * towards) / (n + weight)

    # A prior leaves out the pages of the host or domain it is for, so that none counts twice.
    c = F.col
    from_suffix = shrunk(c("suffix_good") - c("domain_good"), c("suffix_n") - c("domain_n"), F.lit(overall))
    from_domain = shrunk(c("domain_good") - c("good"), c("domain_n") - c("n"), c("from_suffix"))
    domains = domains.join(suffixes, "suffix").select("domain", "domain_n", "domain_good", from_suffix.alias("from_suffix"))
    posterior = hosts.join(domains, "domain").select("host", "n", shrunk(c("good"), c("n"), from_domain).alias("share"))
    spread = bound * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + weight + 1))
    return posterior.select("*", (F.col("share") - spread).alias("low"), (F.col("share") + spread).alias("high"))


def judge_urls(pages: DataFrame, rules: dict[str, str], least_share: float = 0.5, suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """A verdict, ``allow`` or ``block``, for the ``url`` of every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``good``: 1 or 0 for labelled pages,
    else NULL. ``rules`` maps rules such as ``example.net/en/`` to verdicts;
    the longest fitting rule decides. Elsewhere a host is blocked if the upper
    bound of its posterior share of good pages is under ``least_share``. A NULL
    or malformed url has an empty host and path; such urls are judged together.
    Repeated rows stay repeated, and other columns are ignored. Returned:
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``share``.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "good")
    ruled = parts.withColumn("rule", longest_rule(list(rules), F.col("host"), F.col("path")))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    by_host = F.when(F.col("high") < least_share, "block").otherwise("allow")
    return ruled.join(host_reputation(parts, suffixes=suffixes), "host").select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "share"
    )
