"""Filtering URLs by host and path rules, and by a character model where no rule fits.

URLs that a rule allows or blocks train two character models of up to two letters of context. A
URL without a rule is blocked when its log-likelihood ratio per character is lower than a threshold
calibrated on accepted URLs that the models have not seen. The models do not read the host's last
part, such as ``com``: rules often cover some of these wholesale, which says nothing about the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.plans.catalog import load_table

#: (host and its subdomains, start of the path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Character classes of the model: these, with all digits as 0, and one class for everything else.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_"
SIZE = len(ALPHABET) + 1
#: One in this many labelled URLs calibrates the threshold; the others train the models.
HELD_OUT = 5
#: Pseudo-counts given to the model with one letter less of context.
SMOOTHING = 2.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule for this host and path, or null; of equal ones the first."""
    found = [F.when(F.concat(F.lit("."), host).endswith("." + suffix) & path.startswith(start),
                    F.struct(F.lit(suffix + start).alias("rule"), F.lit(verdict).alias("verdict")))
             for suffix, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def character_codes(url: Column) -> Column:
    """The model's class of each character, 0 for those outside its alphabet, without the host's last part."""
    read = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^(.*?://[^/?#]*)\.[^./?#]*", "$1")
    plain = F.translate(F.lower(read), "123456789", "000000000")
    return F.transform(F.filter(F.split(plain, ""), lambda c: c != ""),
                       lambda c: F.position(c, F.lit(ALPHABET)))


def fit_log_ratio(labelled: DataFrame) -> DataFrame:
    """Log-likelihood ratio, accepted against rejected, of every character after every two.

    ``labelled`` has (codes, accepted). The result is one row with one array of SIZE**3 numbers.
    Each order of the model is smoothed with the next lower one.
    """
    def before(i, steps):
        return F.coalesce(F.get("codes", i - steps), F.lit(0))

    triples = labelled.select("accepted", F.explode(F.transform(
        "codes", lambda c, i: F.when(i > 1, before(i, 2)).otherwise(0) * SIZE * SIZE
        + F.when(i > 0, before(i, 1)).otherwise(0) * SIZE + c)).alias("triple"))
    counts = triples.groupBy("triple").agg(F.count_if("accepted").alias("n1"), F.count_if(~F.col("accepted")).alias("n0"))
    grid = labelled.sparkSession.range(SIZE ** 3).withColumnRenamed("id", "triple").join(counts, "triple", "left")

    letter, pair = F.col("triple") % SIZE, F.col("triple") % (SIZE * SIZE)
    middle, context = F.floor(pair / SIZE), F.floor(F.col("triple") / SIZE)

    def chance(n):
        def total(*keys):
            return F.sum(F.coalesce(n, F.lit(0))).over(Window.partitionBy(*keys))

        zero = (total(letter) + 1) / (total(F.lit(0)) + SIZE)
        one = (total(pair) + SMOOTHING * zero) / (total(middle) + SMOOTHING)
        return (F.coalesce(n, F.lit(0)) + SMOOTHING * one) / (total(context) + SMOOTHING)

    ratio = grid.select("triple", F.log(chance(F.col("n1")) / chance(F.col("n0"))).alias("ratio"))
    return ratio.agg(F.transform(F.array_sort(F.collect_list(F.struct("triple", "ratio"))),
                                 lambda x: x["ratio"]).alias("ratios"))


def mean_log_ratio(codes: Column, ratios: Column) -> Column:
    """Log-likelihood ratio per character; 0 for an empty URL."""
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("context"))
    return F.aggregate(codes, start, lambda a, c: F.struct(
        (a["total"] + F.get(ratios, a["context"] * SIZE + c)).alias("total"),
        ((a["context"] * SIZE + c) % (SIZE * SIZE)).alias("context")),
        lambda a: a["total"] / F.greatest(F.size(codes), F.lit(1)))


def judge_urls(pages: DataFrame, url_column: str = "url", id_column: str = "page_id", rules=RULES,
               false_rejects: float = 0.05) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every URL; ``rule`` is null where none fits.

    Without a rule a URL is blocked if the model of rejected URLs explains it better and its score
    is lower than that of all but a share of ``false_rejects`` of the held-out URLs that rules accept. Null and empty
    URLs score 0. Rows are judged one by one, so repeated ones agree.
    """
    url = pages[url_column].cast("string")
    host, path = split_url(url)
    judged = pages.select(pages[id_column].alias("page_id"), host.alias("host"), path.alias("path"),
                          fitting_rule(host, path, rules).alias("fits"), character_codes(url).alias("codes"))
    labelled = judged.where("fits is not null").select("codes", (F.col("fits.verdict") == "allow").alias("accepted"),
                                                         (F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0).alias("held_out"))
    ratios = fit_log_ratio(labelled.where("not held_out")).scalar()

    def scored(urls: DataFrame) -> DataFrame:
        return urls.withColumn("ratios", ratios).withColumn(
            "score", mean_log_ratio(F.col("codes"), F.col("ratios"))).drop("codes", "ratios")

    least = scored(labelled.where("accepted and held_out")).agg(
        F.least(F.percentile_approx("score", false_rejects), F.lit(0.0))).scalar()
    own = F.when(F.col("score") < least, "block").otherwise("allow")
    return scored(judged).select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                         F.coalesce("fits.verdict", own).alias("verdict"), "score")


def url_filter_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL, with the rule behind it if there is one."""
    return judge_urls(load_table(spark, tables_dir, "pages"))
