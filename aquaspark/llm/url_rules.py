"""Allow and block rules for page addresses, found through each rule's rarest word.

Every rule is a regular expression over host and path with the literal words that a match must
hold. Rules are filed under the word that the fewest pages have; an address looks up its own words
and runs only the rules filed under them. All of it is Spark SQL expressions: no shuffle but the
small count of rule words.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: (verdict, host and path). A rule holds for its host and all subdomains, where the path starts as the rule's.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Words that tell a host of betting, advertising or adult pages, alone or between hyphens.
HOST_WORDS = ("bet bets betting bookie bookies bookmaker bookmakers casinos gambling jackpot jackpots lotto poker roulette sportsbook wager wagers "
              "ads adserver adservers adserving advert adverts adtracker adtracking clicktrack clicktracker popunder popunders "
              "camgirl camgirls escorts hentai milf milfs nude nudes porn porno xxx").split()
#: Words that tell it only as a whole label: ``track.`` counts clicks, but ``race-track.`` is a place.
HOST_LABELS = "ad adult analytics clicks sex slots telemetry track tracking".split()

#: Patterns that block what no site rule decides: (words that a match holds, pattern over host and path).
BLOCK_PATTERNS = (
    (("cheap", "pills"), r"(^|[.-])cheap-pills[.-]"),
    (("spam", "farm"), r"(^|[.-])spam-farm[.-]"),
    (("casino",), r"(^|[./-])casino([./-]|$)"),
    (("free", "download"), r"/free-download([/.-]|$)"),
    (("wp", "login"), r"/wp-login[.]php$"),
    *(((word,), rf"^([^/]*[.-])?{word}([.:/-]|$)") for word in HOST_WORDS),
    *(((word,), rf"^([^/]*[.])?{word}([.:/]|$)") for word in HOST_LABELS),
)

NO_WORD = r"[^a-z0-9]+"


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), NO_WORD))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, site_rules=SITE_RULES, block_patterns=BLOCK_PATTERNS) -> DataFrame:
    """(page_id, host, path, rule, verdict, pattern) for every row of ``pages(page_id, url)``.

    The longest fitting site rule decides and is named in ``rule``. Where none fits, ``rule`` is null
    and the page is blocked if a pattern matches (then named in ``pattern``), else allowed. A null
    url, or one without ``://``, has empty host and path and is allowed. Repeated rows each get theirs; an empty table gives an empty result.
    """
    rules = [(w, name, r"^([^/]*[.])?" + re.escape(name), tuple(re.findall(r"[a-z0-9]+", name.lower()))) for w, name in site_rules]
    rules += [("pattern", pattern, pattern, words) for words, pattern in block_patterns]

    url = F.col("url")
    host, path = address_parts(url)
    parts = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    target = F.concat("host", "path")

    known = sorted({w for *_, words in rules for w in words})
    counted = (parts.select(F.explode(F.filter(_words(target), lambda w: w.isin(known))).alias("word"))
                    .groupBy("word").count().collect())  # a row for each rule word at most
    pages_with = {row["word"]: row["count"] for row in counted}
    filed: dict[str, list] = {}
    for n, (*_, words) in enumerate(rules):
        filed.setdefault(min(words, key=lambda w: (pages_with.get(w, 0), w)), []).append(n)

    index = F.create_map(*[x for word, some in filed.items() for x in (F.lit(word), F.array(*map(F.lit, some)))])
    table = F.array(*[F.struct(F.length(F.lit(name)).alias("size"), F.lit(name).alias("name"), F.lit(verdict).alias("verdict"),
                               F.lit(regex).alias("regex")) for verdict, name, regex, _ in rules])
    fetched = F.flatten(F.filter(F.transform(_words(target), lambda w: index[w]), lambda some: some.isNotNull()))
    fitting = F.filter(F.transform(fetched, lambda n: table[n]), lambda r: F.regexp_like(target, r["regex"]))
    site = F.array_max(F.filter("fitting", lambda r: r["verdict"] != "pattern"))
    pattern = F.array_max(F.filter("fitting", lambda r: r["verdict"] == "pattern"))
    return (parts.withColumn("fitting", fitting).withColumns({"site": site, "match": pattern})
                 .select("page_id", "host", "path", F.col("site.name").alias("rule"),
                         F.coalesce("site.verdict", F.when(F.col("match").isNotNull(), "block").otherwise("allow")).alias("verdict"),
                         F.when(F.col("site").isNull(), F.col("match.name")).alias("pattern")))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which crawled pages may enter the corpus, by their address."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))
