"""Allow and block urls by pattern rules, each tried only on urls that can match it.

Every rule is stored under its rarest literal word (the one that fewest urls
hold). A url's own words fetch its candidate rules, and only those run their
regular expression.

A rule is a pattern over host and path. ``*`` stands for any characters, before the
first slash for those of the host, and ``^`` for the edge of a word, so that
``*^casino^*`` fits ``my-casino.com`` but not ``casinoworld.com``. With ``suffix`` a
rule holds for the host and all subdomains and for every path that starts like it,
as in ``example.com/de/``. Words between edges or other signs are literal and fetch
the rule; one that touches ``*`` may be part of a longer word and can't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.llm.texts import lower_ascii
from cobble.sources.tables import read_table

RULE_SCHEMA = "rule string, verdict string, suffix boolean"

# Rules for whole sites and their sections; the longest that fits decides.
SITE_RULES = [("net/", "block", True), ("example.net/en/", "allow", True), ("example.com/de/", "block", True), ("org/fr/", "allow", True)]

# Words that mark unwanted hosts, for urls that no site rule fits.
UNWANTED = {
    "gambling": "casino poker bets betting bookmaker sportsbook slots jackpot roulette blackjack baccarat bingo lottery",
    "adult": "porn porno xxx sex adult-x hentai escort escorts camgirls nudes milf",
    "medicine": "viagra cialis levitra tramadol xanax cheap-pills diet-pills online-pharmacy",
    "spam": "spam-farm link-farm buy-backlinks replica-watches payday-loans fast-cash get-rich essay-writing free-followers",
    "piracy": "warez keygen keygens serialz cracked nulled torrents free-movies",
    "advertising": "ads adserver adserving popads popunder clickbank doubleclick",
}
PATTERN_RULES = [(f"*^{word}^*", "block", False) for words in UNWANTED.values() for word in words.split()]

# Rules are sent to every task below this number, else joined by shuffle.
BROADCAST_RULES = 200_000

# Rules without a literal word meet every url; urls are dealt over this many keys for them.
ANY_KEYS = 64

# Between a letter or digit and anything else.
EDGE = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


def compiled(rules: DataFrame) -> DataFrame:
    """``rules`` with ``pattern``, a regular expression, and ``words``, which every match holds whole."""
    text = F.regexp_replace(F.regexp_replace("rule", r"([^\p{L}\p{N}*])", r"\\$1"), r"\\\^", EDGE)
    # Wildcards before the first slash stay within the host; without a slash, one at the end also covers the path.
    host = F.regexp_extract(text, r"(?s)^(?:[^/]*/|[^/]*?(?=\**$))", 0)
    path = text.substr(F.length(host) + 1, F.length(text))
    text = F.concat(F.regexp_replace(host, r"\*+", "[^/]*"), F.regexp_replace(path, r"\*+", ".*"))
    pattern = F.when(F.col("suffix"), F.concat(F.lit(r"(?s)^([^/]*\.)?"), text)).otherwise(F.concat(F.lit("(?s)^"), text, F.lit("$")))
    # A word that touches a wildcard or an open end may be part of a longer one.
    ends = F.when(F.col("suffix"), F.concat(F.lit("."), "rule", F.lit("*"))).otherwise(F.concat(F.lit("."), "rule", F.lit(".")))
    words = F.regexp_extract_all(lower_ascii(ends), F.lit(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"), F.lit(0))
    return rules.filter("rule is not null and verdict is not null").distinct().withColumns({"pattern": pattern, "words": F.array_distinct(words)})


def candidate_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct ``(host, path)`` of ``urls`` with the rules that its words fetch, before any pattern runs."""
    address = F.concat("host", "path")
    own = F.array_distinct(F.regexp_extract_all(lower_ascii(address), F.lit("[a-z0-9]+"), F.lit(0)))
    any_key = F.concat(F.lit("*"), F.pmod(F.xxhash64("host", "path"), F.lit(ANY_KEYS)))
    words = urls.select("host", "path").distinct().select("host", "path", address.alias("address"), F.explode(F.array_append(own, any_key)).alias("word"))

    rules = compiled(rules)
    needed = rules.select(F.explode("words").alias("word")).distinct()
    hint = F.broadcast if rules.count() <= BROADCAST_RULES else (lambda df: df)
    seen = words.select("word").join(hint(needed), "word").groupBy("word").agg(F.count("*").alias("urls"))
    rarest = F.min(F.when(F.col("word").isNotNull(), F.struct(F.coalesce("urls", F.lit(0)), "word")))["word"]
    any_keys = F.array(*(F.lit(f"*{i}") for i in range(ANY_KEYS)))
    filed = (rules.select("rule", "verdict", "suffix", "pattern", F.explode_outer("words").alias("word")).join(seen, "word", "left")
             .groupBy("rule", "verdict", "suffix", "pattern").agg(rarest.alias("rarest"))
             .withColumn("word", F.explode(F.when(F.col("rarest").isNull(), any_keys).otherwise(F.array("rarest")))))
    return words.join(hint(filed), "word")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id_col, host, path, rule, verdict, matched)`` for each row of ``pages``.

    The host is what follows the first ``://``, with A-Z in lower case; the path
    goes on to ``?``, ``#`` or the end. Both are empty for NULL and for urls
    without ``://``. ``matched`` is the deciding rule: suffix rules go before
    patterns, longer before shorter, block before allow, then by text. ``rule``
    is ``matched`` if it is a suffix rule. Urls that no rule fits are allowed.
    Repeated rows and NULL keys give one row each; other columns are ignored.
    """
    part = lambda i: F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    urls = pages.select(F.col(id_col), lower_ascii(part(1)).alias("host"), part(2).alias("path"))
    # Rows are judged once per distinct address, so popular ones cost nothing extra.
    order = F.struct("suffix", F.length("rule").alias("size"), (F.col("verdict") == "block").alias("block"), "rule", "verdict")
    best = (candidate_rules(urls, rules).filter(F.expr("address rlike pattern"))
            .groupBy("host", "path").agg(F.max(order).alias("best")))
    return urls.join(best, ["host", "path"], "left").select(
        F.col(id_col), "host", "path", F.when(F.col("best.suffix"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"), F.col("best.rule").alias("matched"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used, by site rules and then by patterns of unwanted hosts."""
    rules = spark.createDataFrame(SITE_RULES + PATTERN_RULES, RULE_SCHEMA)
    return judge_urls(read_table(spark, sf_dir, "pages"), rules)
