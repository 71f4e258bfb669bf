"""URL verdicts: written rules first, then a ratio of two character language models.

Two smoothed Markov models of variable order, one of accepted and one of rejected URLs, give
each character a probability after its last characters; a context never seen falls back to
shorter ones. A URL is blocked if the mean log ratio over its characters exceeds a threshold
calibrated on the labelled URLs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitlake.llm.common import ascii_lower, saved

#: Words that mark a host as rejected, for labelling training URLs. Hosts without one are accepted.
UNWANTED = ("adult", "bets", "casino", "loans", "pills", "poker", "porn", "replica", "slots", "xxx")

ORDER = 4  # characters in the longest n-gram
SMOOTHING = 2.0  # weight of the shorter context's estimate, in characters
ALPHABET = 64  # characters that the estimate without any context shares its mass among


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str  # this host and all its subdomains
    path: str  # URLs whose path starts so

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule], value) -> Column:
    """`value(rule)` of the longest rule that fits, null if none does."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(value(r)))
        for r in sorted(rules, key=lambda r: -len(r.text))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _ngrams(names: DataFrame) -> DataFrame:
    """A row for each character of `name` and for its end, with the characters before it as `gram`."""
    padded = F.concat(F.lit("^" * (ORDER - 1)), "name", F.lit("$"))
    return (
        names.withColumn("padded", padded)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("name") + 1)))
        .withColumn("gram", F.col("padded").substr(F.col("at"), F.lit(ORDER)))
        .drop("padded", "at")
    )


def gram_ratios(grams: DataFrame) -> DataFrame:
    """gram, ratio: log of its last character's probability among rejected over accepted URLs.

    `grams` has a row for each n-gram occurrence with `rejected` (0 or 1). The counts of every
    shorter order come from the distinct n-grams, so each order is a small aggregate.
    """
    counted = saved(
        grams.groupBy("gram").agg(F.sum(1 - F.col("rejected")).alias("ok"), F.sum("rejected").alias("bad"))
    )
    judged = counted.select("gram", F.lit(1 / ALPHABET).alias("p_ok"), F.lit(1 / ALPHABET).alias("p_bad"))
    for n in range(1, ORDER + 1):
        tail = F.col("gram").substr(ORDER - n + 1, n)
        level = counted.groupBy(tail.alias("tail")).agg(F.sum("ok").alias("ok"), F.sum("bad").alias("bad"))
        contexts = level.groupBy(F.col("tail").substr(1, n - 1).alias("context")).agg(
            F.sum("ok").alias("all_ok"), F.sum("bad").alias("all_bad")
        )
        judged = (
            judged.withColumn("tail", tail)
            .join(level, "tail")
            .withColumn("context", F.col("tail").substr(1, n - 1))
            .join(contexts, "context")
            .select(
                "gram",
                *(
                    ((F.col(k) + SMOOTHING * F.col(f"p_{k}")) / (F.col(f"all_{k}") + SMOOTHING)).alias(f"p_{k}")
                    for k in ("ok", "bad")
                ),
            )
        )
    return judged.select("gram", F.log(F.col("p_bad") / F.col("p_ok")).alias("ratio"))


def _threshold(scores: DataFrame) -> DataFrame:
    """One row: the score as many deviations above the accepted mean as below the rejected one.

    Null if either class is missing, so that nothing is blocked without examples of both.
    """
    of = lambda label, f: f(F.when(F.col("rejected") == label, F.col("score")))
    found = scores.agg(
        of(0, F.avg).alias("ok"), of(1, F.avg).alias("bad"),
        (of(0, F.stddev_pop) + 1e-6).alias("ok_sd"), (of(1, F.stddev_pop) + 1e-6).alias("bad_sd"),
    )
    middle = (F.col("ok") * F.col("bad_sd") + F.col("bad") * F.col("ok_sd")) / (F.col("ok_sd") + F.col("bad_sd"))
    return found.select(middle.alias("threshold"))


def judge_urls(urls: DataFrame, id_col: str, url_col: str, rules: list[Rule], unwanted: tuple = UNWANTED) -> DataFrame:
    """The id with host, path, rule, score, threshold and verdict (allow or block) of every row.

    The longest rule that fits decides. Where none does, a URL is blocked if its score exceeds
    the threshold. Training URLs are the distinct host and path pairs of the table itself,
    with numbers masked, so that a site with a third of all pages counts by its variety;
    those whose host holds one of the `unwanted` words are the rejected ones. A null URL or
    one without :// has an empty host and path. Repeated rows are judged one by one.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    rows = urls.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn(
        "name", F.regexp_replace(F.concat("host", ascii_lower(F.col("path"))), "[0-9]+", "0")
    )
    names = rows.select("name", F.col("host").rlike("|".join(unwanted)).cast("int").alias("rejected"))
    names = names.groupBy("name").agg(F.max("rejected").alias("rejected"))
    grams = saved(_ngrams(names))
    scores = saved(
        grams.join(gram_ratios(grams), "gram").groupBy("name", "rejected").agg(F.avg("ratio").alias("score"))
    )
    rule = longest_rule(F.col("host"), F.col("path"), rules, lambda r: r.text)
    written = longest_rule(F.col("host"), F.col("path"), rules, lambda r: r.verdict)
    learned = F.when(F.col("score") > F.col("threshold"), "block").otherwise("allow")
    return (
        rows.join(scores.select("name", "score"), "name")
        .join(F.broadcast(_threshold(scores)))  # one row
        .select(
            F.col("id").alias(id_col), "host", "path", rule.alias("rule"), "score", "threshold",
            F.coalesce(written, learned).alias("verdict"),
        )
    )
