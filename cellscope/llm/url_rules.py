"""Judge URLs by allow and block rules for hosts and paths.

Each rule is filed under its rarest literal token: the host label or path word
that the fewest URLs contain. A URL looks up the rules under its own tokens, and
only those few run their regular expression. Thousands of rules then cost a URL
no more than the handful that could fit it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RULE = "rule string, host string, path string, verdict string"


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """Rules like ``{"example.net/en/": "allow"}`` as a table: a host, then the start of a path.

    A rule that names no host, such as ``/``, is an error.
    """
    if nameless := [rule for rule in rules if not _split(rule)[0]]:
        raise ValueError(f"rules without a host: {nameless}")
    rows = [(rule, *_split(rule), verdict) for rule, verdict in rules.items()]
    return spark.createDataFrame(rows, _RULE)


def _split(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host.lower(), slash + path


def _with_tokens(df: DataFrame, path_end: str) -> DataFrame:
    """The literal tokens of host and path; a path's last word may go on beyond a rule's end."""
    whole = F.regexp_replace("path", path_end, "")
    tokens = F.concat(F.split("host", r"\."), F.transform(F.split(whole, "/"), lambda w: F.concat(F.lit("/"), w)))
    return df.withColumn("tokens", F.array_distinct(F.filter(tokens, lambda w: ~w.isin("", "/"))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on each row of ``pages`` (page_id, url).

    ``rules`` has rule, host, path and verdict (see :func:`rule_table`). A rule
    fits its host and all subdomains when the URL's path starts with the rule's path.
    The longest fitting rule wins, of equally long ones the first by code point;
    without one the verdict is ``default`` and rule is null. Returns page_id, host,
    path, rule and verdict for every row. The host is lower-cased (A-Z) and runs
    from the first ``://`` to ``/``, ``?``, ``#`` or the end, the path from there to
    ``?``, ``#`` or the end. Both are empty for a URL that is null or has no ``://``.
    A page_id that occurs again is judged by its own URL each time.
    """
    rest = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    urls = pages.select("page_id", rest.alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), upper, lower).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    places = urls.select("host", "path").distinct()  # a host and path is judged once, however many pages have it

    tokens = _with_tokens(places, "^$").select("host", "path", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("urls"))
    filed = _with_tokens(rules, "[^/]*$").select(*rules.columns, F.explode("tokens").alias("token")).join(counts, "token", "left")
    rarest = Window.partitionBy("rule").orderBy(F.coalesce("urls", F.lit(0)), "token")
    index = filed.withColumn("nth", F.row_number().over(rarest)).where("nth = 1").select(
        "token",
        "rule",
        "verdict",
        F.concat(F.lit(r"(?s)^(?:[^/]*\.)?\Q"), "host", F.lit(r"\E(?=/|\z)\Q"), F.coalesce("path", F.lit("")), F.lit(r"\E")).alias("pattern"),
    )
    fits = F.regexp_like(F.concat("host", "path"), F.col("pattern"))
    best = F.min_by(F.struct("rule", "verdict"), F.struct(-F.length("rule"), "rule"))
    judged = tokens.join(index, "token").where(fits).groupBy("host", "path").agg(best.alias("best"))
    return urls.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
