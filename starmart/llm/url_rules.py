"""Blocking and allowing web addresses by given and by mined rules."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import materialize
from starmart.sources.tables import read_table

#: Share of the labelled addresses that a token combination must occur in.
MIN_SUPPORT = 0.005
#: Number of labelled addresses that it must occur in at least.
MIN_COUNT = 10
#: Share of the addresses with a combination that must have the rule's verdict.
MIN_CONFIDENCE = 0.6
#: Standard deviations by which a token's verdicts must differ from those of all labelled addresses.
MIN_DEVIATION = 3.0

#: Verdict, host and path. The longest rule that fits an address decides.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def url_host(url: str) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[tuple[str, str, str]], host: str = "host", path: str = "path") -> Column:
    """The longest of a short list of rules that fits, as a struct of ``rule`` and ``verdict``, or NULL.

    A rule fits its host and all subdomains if the path starts with its own.
    """
    by_length = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1])))
    fits = [
        F.when(
            ((F.col(host) == h) | F.endswith(F.col(host), F.lit(f".{h}"))) & F.startswith(F.col(path), F.lit(p)),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in by_length
    ]
    return F.coalesce(*fits)


def url_tokens(url: str, host: str = "host", path: str = "path") -> Column:
    """Distinct tokens of an address: labels of the host from the top down, segments of the path, names of parameters."""
    query = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"\?([^#]*)", 1)

    def marked(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda t: t != ""), lambda t: F.concat(F.lit(kind), t))

    return F.array_distinct(
        F.concat(
            marked("host:", F.reverse(F.split(host, r"\."))),
            marked("path:", F.split(path, "/")),
            marked("query:", F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))),
        )
    )


def frequent_tokens(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_deviation: float = MIN_DEVIATION
) -> DataFrame:
    """The tokens that are frequent enough for a rule, over all tokens of all rows.

    ``labelled`` has ``tokens`` and ``verdict``. Returns ``token``, ``item``,
    ``verdicts`` and ``alone``. Tokens that occur in exactly the same rows
    share one ``item``, named after the smallest of them. ``verdicts`` holds
    each verdict of these rows with its ``confidence`` and ``support``.

    ``alone`` marks tokens that need not be combined with others. Either all
    their rows have one verdict, so that no longer rule is surer, or they tell
    nothing: no verdict is more or less frequent among their rows than among
    as many rows drawn at random, by ``min_deviation`` standard deviations.
    Each such parameter that most addresses carry would double the combinations.
    """
    rows = labelled.withColumn("row", F.xxhash64(F.monotonically_increasing_id()).cast("decimal(20,0)"))
    totals = labelled.groupBy("verdict").agg(F.count("*").alias("of"))
    total = labelled.agg(F.count("*")).scalar()
    counted = (
        rows.select("row", "verdict", F.explode("tokens").alias("token"))
        .groupBy("token", "verdict")
        .agg(F.count("*").alias("with"), F.sum("row").alias("row"))
        .join(totals, "verdict")
        .groupBy("token")
        .agg(
            F.sum("with").alias("n"), F.sum("row").alias("rows"),
            F.collect_list(F.struct("verdict", "with", "of")).alias("verdicts"),
        )
        .where((F.col("n") >= MIN_COUNT) & (F.col("n") >= total * min_support))
        .withColumn("total", total)
    )
    counted = materialize(counted, "url-rules")
    drawn, total = F.col("n"), F.col("total")

    def telling(v: Column) -> Column:
        share = v["of"] / total
        variance = drawn * share * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1))
        return F.pow(v["with"] - drawn * share, F.lit(2)) > min_deviation**2 * variance

    rates = F.transform(
        "verdicts", lambda v: F.struct(v["verdict"].alias("verdict"), (v["with"] / drawn).alias("confidence"), (v["with"] / total).alias("support"))
    )
    items = counted.groupBy("n", "rows").agg(F.min("token").alias("item"))
    return counted.join(items, ["n", "rows"]).select(
        "token", "item", rates.alias("verdicts"), ((F.size("verdicts") == 1) | ~F.exists("verdicts", telling)).alias("alone")
    )


def token_items(frequent: DataFrame) -> Column:
    """A map from every frequent token to its item.

    A row holds few tokens and each of them needs a share of all rows, so
    their number does not grow with the rows.
    """
    return frequent.agg(F.map_from_entries(F.collect_list(F.struct("token", "item")))).scalar()


def as_items(tokens: str, items: str) -> Column:
    """The distinct items of an array of tokens; tokens that are not frequent have none."""
    return F.array_distinct(F.array_compact(F.transform(tokens, lambda t: F.try_element_at(items, t))))


def mine_rules(
    labelled: DataFrame, frequent: DataFrame, *, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Association rules from combinations of items to verdicts.

    ``labelled`` has ``tokens`` and ``verdict``, and ``frequent`` comes from
    :func:`frequent_tokens`. A rule stays if its items occur in
    ``min_support`` of the rows, and in ``MIN_COUNT`` rows, and at least
    ``min_confidence`` of those have its verdict, and if no shorter rule on
    some of its items is as sure of the same verdict. Returns ``tokens`` (the
    items), ``verdict``, ``confidence`` and ``support``; without rows there
    are no rules.

    Items that need not be combined are rules by themselves. The number of
    combinations can double with every other item of an address.
    """
    alone = frequent.where("alone and token = item").select(F.array("item").alias("tokens"), F.inline("verdicts"))
    verdict = F.concat(F.lit("verdict:"), F.col("verdict"))
    baskets = labelled.withColumn("known", token_items(frequent.where("not alone"))).select(
        F.array_append(as_items("tokens", "known"), verdict).alias("items")
    )
    baskets = materialize(baskets, "url-rules")
    min_support = max(min_support, min(1.0, MIN_COUNT / max(1, baskets.count())))
    alone = alone.where((F.col("confidence") >= min_confidence) & (F.col("support") >= min_support))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    rules = mined.where(F.startswith(F.col("consequent")[0], F.lit("verdict:"))).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
        "confidence",
        "support",
    )
    rules = materialize(rules.union(alone), "url-rules")
    token = F.explode("tokens").alias("token")
    shorter = rules.select(
        F.col("tokens").alias("part"), F.col("verdict"), F.col("confidence").alias("part_confidence"), token
    )
    beaten = (
        rules.select("tokens", "verdict", "confidence", token)
        .join(shorter, ["verdict", "token"])
        .where("size(part) < size(tokens) and part_confidence >= confidence and size(array_except(part, tokens)) = 0")
        .select("tokens", "verdict")
    )
    return rules.join(beaten, ["tokens", "verdict"], "left_anti")


def rule_index(rules: DataFrame) -> Column:
    """All rules as one map from a rule's first token to the rules listed under it.

    The number of rules follows from the support they need, not from the
    number of addresses, so the map stays small.
    """
    rule = F.struct("confidence", "support", F.col("tokens").alias("needs"), "verdict")
    lists = rules.groupBy(F.col("tokens")[0].alias("token")).agg(F.collect_list(rule).alias("rules"))
    return lists.agg(F.map_from_entries(F.collect_list(F.struct("token", "rules")))).scalar()


def surest_verdict(index: str, tokens: str = "tokens") -> Column:
    """The verdict of the surest rule whose tokens an address has all of, or NULL.

    An address looks its tokens up in the index and compares only what it finds.
    """
    found = F.flatten(F.filter(F.transform(tokens, lambda t: F.try_element_at(index, t)), lambda r: r.isNotNull()))
    fitting = F.filter(found, lambda r: F.size(F.array_except(r["needs"], F.col(tokens))) == 0)
    return F.array_max(fitting)["verdict"]


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, *,
    id_col: str = "page_id", url_col: str = "url", default: str = "allow",
) -> DataFrame:
    """Judge every address by the given rules, and by what they have in common where none fits.

    Addresses that a given rule decides are the labelled examples from which
    further rules are mined; ``default`` holds where neither kind fits. One
    row comes back per input row: the id, ``host``, ``path``, ``rule`` (the
    given rule or NULL) and ``verdict``. A NULL address, or one without
    ``://``, has an empty host and path. Other columns are ignored.
    """
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select(
        "id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    judged = parts.select(
        "id", "host", "path", fitting_rule(rules).alias("given"), url_tokens("url").alias("tokens")
    )
    judged = materialize(judged, "url-rules")
    labelled = judged.where("given is not null").select("tokens", "given.verdict")
    frequent = materialize(frequent_tokens(labelled), "url-rules")
    mined = materialize(mine_rules(labelled, frequent), "url-rules")
    known = judged.withColumn("known", token_items(frequent)).withColumn("tokens", as_items("tokens", "known"))
    return known.withColumn("index", rule_index(mined)).select(
        F.col("id").alias(id_col), "host", "path", "given.rule",
        F.coalesce("given.verdict", surest_verdict("index"), F.lit(default)).alias("verdict"),
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to block or allow the address of every page."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
