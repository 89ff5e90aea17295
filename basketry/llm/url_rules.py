"""URL filtering by explicit rules, and by association rules mined from the URLs they judge.

Explicit rules name a host and a path.  The URLs they fit are labelled examples: FP-growth
finds combinations of URL tokens that go with a verdict, and those of enough support and
confidence judge the URLs that no explicit rule fits.  Everything is DataFrame and MLlib
work inside the JVM.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import broadcast_if_small, materialize

_VERDICT = "verdict="


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def url_tokens(url: str, host: str, path: str) -> Column:
    """Distinct tokens of a URL: labels of the host, steps of the path, names of parameters."""
    query = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)\?([^#]*)", 1)

    def tagged(tag: str, parts: Column) -> Column:
        return F.transform(F.array_remove(parts, ""), lambda x: F.concat(F.lit(tag), x))
    return F.array_distinct(F.concat(
        tagged("host:", F.split(F.col(host), r"\.")), tagged("path:", F.split(F.col(path), "/")),
        tagged("query:", F.transform(F.split(query, "&"), lambda x: F.split(x, "=")[0]))))


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` for every row of ``urls`` (url, host, path) that a rule fits.

    A rule (host, path, verdict) fits its host and all subdomains if the URL's path starts
    with the rule's; the longest rule wins.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict")
    fits = (urls.select("url", "path", F.explode(domains).alias("domain")).join(broadcast_if_small(named), "domain")
            .where(F.col("path").startswith(F.col("start"))))
    rule = F.concat("domain", "start")
    return fits.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), "verdict"))
                                   .alias("best")).select("url", "best.rule", "best.verdict")


def mine_rules(examples: DataFrame, support: float, confidence: float) -> DataFrame:
    """``rule_id, antecedent, verdict, confidence, support`` from ``examples`` (tokens, verdict).

    A rule is dropped if it has a token more than another of the same verdict and is no
    more confident.
    """
    baskets = examples.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = materialize(found.where(F.col("consequent")[0].startswith(_VERDICT) & ~F.exists(
        "antecedent", lambda x: x.startswith(_VERDICT))).select(
            F.array_sort("antecedent").alias("antecedent"),
            F.substring(F.col("consequent")[0], len(_VERDICT) + 1, 1 << 20).alias("verdict"), "confidence", "support"))
    shorter = rules.select(F.col("antecedent").alias("fewer"), "verdict", F.col("confidence").alias("as_sure"))
    steps = rules.select("*", F.explode("antecedent").alias("left")).withColumn(
        "fewer", F.array_remove("antecedent", F.col("left")))
    beaten = steps.join(shorter, ["fewer", "verdict"]).where("as_sure >= confidence").select("antecedent", "verdict")
    return materialize(rules.join(beaten.distinct(), ["antecedent", "verdict"], "left_anti")
                       .withColumn("rule_id", F.xxhash64("antecedent", "verdict")))


def merge_companions(known: DataFrame, examples: DataFrame, support: float) -> DataFrame:
    """``known`` (url, tokens) with one token for each set of tokens that always occur together.

    Tokens in the very same ``examples`` (url, tokens) would multiply item sets without telling
    more than one of them does.  A URL has the common token if it has any of the set, which
    is what a rule for each of them would say.  Tokens too rare for a rule are left out.
    """
    least = support * examples.count()
    uses = examples.select("url", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("url")).alias("x"), F.bit_xor(F.xxhash64(F.reverse("url"))).alias("y"))
    uses = materialize(uses.where(F.col("n") >= least))
    common = uses.groupBy("n", "x", "y").agg(F.min("token").alias("common"))
    named = materialize(uses.join(common, ["n", "x", "y"]).select("token", "common"))
    return (known.select("url", F.explode("tokens").alias("token")).join(broadcast_if_small(named), "token")
            .groupBy("url").agg(F.collect_set("common").alias("tokens")))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, verdict`` by the surest mined rule whose tokens all occur in the URL.

    The inverted index lists each rule under its rarest token only, so that frequent
    tokens bring few candidates; the other tokens are checked in place.
    """
    tokens = urls.select("url", "tokens", F.explode("tokens").alias("token"))
    listed = rules.select("*", F.explode("antecedent").alias("token"))
    uses = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    index = (listed.join(uses, "token").groupBy("rule_id").agg(F.min(F.struct("uses", "token")).alias("rarest"))
             .join(rules, "rule_id").select(F.col("rarest.token").alias("token"), "antecedent", "verdict",
                                            "confidence", "support"))
    fits = tokens.join(broadcast_if_small(materialize(index)), "token").where(
        F.size(F.array_except("antecedent", "tokens")) == 0)
    surest = F.max(F.struct("confidence", "support", "verdict"))
    return fits.groupBy("url").agg(surest.alias("best")).select("url", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, support: float = 0.005, confidence: float = 0.7,
               otherwise: str = "allow") -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, the explicit ``rule`` that fits or null,
    and the ``verdict`` of that rule, else of the mined ones, else ``otherwise``.

    A null URL counts as empty.  Each distinct URL is judged once.
    """
    host, path = url_parts()
    url = F.coalesce("url", F.lit(""))
    known = pages.select(url.alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    known = materialize(known.withColumn("tokens", url_tokens("url", "host", "path")))
    ruled = materialize(longest_rules(known, rules))
    merged = materialize(merge_companions(known, known.join(ruled, "url", "left_semi"), support))
    examples = ruled.join(merged, "url", "left").select(F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"), "verdict")
    mined = mine_rules(examples, support, confidence)
    guessed = match_rules(merged.join(ruled, "url", "left_anti"), mined)
    verdicts = ruled.unionByName(guessed.withColumn("rule", F.lit(None).cast("string")))
    own = pages.select("page_id", url.alias("url")).select("page_id", "url", host.alias("host"), path.alias("path"))
    return own.join(verdicts, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
