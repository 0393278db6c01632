"""Dropping lines whose template recurs across many documents.

Lines are sorted into a fixed-depth tree: first by their number of tokens, then by their leading
tokens. In a leaf, the tokens that many documents hold at the same place are fixed, the others are
variable fields. A line's template consists of its most frequent tokens, as many as make up most of
the line. Variable fields need a few fixed words beside them: rows of numbers and short statements
that differ in one word are content. A line that fits no template is one of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.catalog import load_table
from quarry.session import scratch_path

LEADING_TOKENS = 3
#: Share of a line's tokens that its template fixes.
AGREEMENT = 0.7
#: Words without digits that a line with numbers must have for these to be masked, and that a
#: template with other variable fields must have behind its leading tokens.
FIXED_WORDS = 2
WORD = r"(?<![^ ])[^ 0-9\p{L}]*+\p{L}[^ 0-9]*+(?![^ ])"
#: Documents from which a template counts as boilerplate.
MIN_DOCUMENTS = 10
#: Tokens from which an unchanged line counts from the second document on. Its numbers are not masked.
LONG_LINE = 20
#: Parts into which the lines that hold one frequent token are dealt.
SALTS = 16


def _templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """(leaf, key, template) of the lines whose template ``min_documents`` documents hold.

    ``lines`` has (leaf, key, documents, line).
    """
    tokens = lines.select("leaf", "key", "documents", F.posexplode(F.split("line", " ")).alias("at", "token"),
                          (F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("size")
                          ).where(F.col("at") >= LEADING_TOKENS).select(
        "leaf", "key", "documents", "size", "at", F.xxhash64("token").alias("token"),
        F.col("token").rlike(f"^{WORD}$").alias("is_word"), F.pmod("key", F.lit(SALTS)).cast("int").alias("salt"))
    frequent = tokens.groupBy("leaf", "at", "token").agg(F.sum("documents").alias("held")).where(
        F.col("held") >= min_documents).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    # the leading tokens are fixed anyway
    needed = F.greatest(F.ceil(AGREEMENT * F.col("size")) - LEADING_TOKENS, F.lit(FIXED_WORDS)).cast("int")
    least = F.get(F.sort_array(F.transform("found", lambda t: t["held"]), asc=False), needed - 1)
    fixed = F.filter("found", lambda t: t["held"] >= least)
    members = tokens.join(frequent, ["leaf", "at", "token", "salt"]).groupBy("leaf", "key", "documents", "size").agg(
        F.sort_array(F.collect_list(F.struct("at", "token", "held", "is_word"))).alias("found")).where(
        F.size("found") >= needed).withColumn("fixed", fixed).where(
        F.size(F.filter("fixed", lambda t: t["is_word"])) >= FIXED_WORDS).select(
        "leaf", "key", "documents", F.xxhash64("leaf", F.transform("fixed", lambda t: F.struct(t["at"], t["token"]))).alias("template"))
    path = scratch_path(lines.sparkSession, "templates")
    members.write.parquet(path)
    members = lines.sparkSession.read.parquet(path)
    common = members.groupBy("template").agg(F.sum("documents").alias("n")).where(F.col("n") >= min_documents)
    return members.join(common, "template", "left_semi").select("leaf", "key", "template")


def drop_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keep only the first line of every template that at least ``min_documents`` documents hold.

    An unchanged line of 20 tokens or more counts from the second document on.
    The first is that of the smallest id, then the highest up; rows without an id count as id -1.
    Returns all columns with the text reduced, and ``n_lines`` and ``n_dropped`` (replacing columns of
    these names). Blank lines stay. A null text stays null and has no lines. Rows equal in id and
    text are treated alike.
    """
    # columns go by their place, so no name can clash
    place = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    rows = docs.select(*[docs[c].alias(place[c]) for c in docs.columns])
    text = F.col(place[text_column]).cast("string")
    row_id = F.coalesce(F.col(place[id_column]), F.lit(-1))
    rows = rows.withColumn("row", F.xxhash64(row_id, text))

    def is_long(line):
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) >= LONG_LINE - 1

    def masked(line):
        few_words = line.rlike("[0-9]") & ~line.rlike("(?s)" + ".*?".join([WORD] * FIXED_WORDS))
        return F.when(is_long(line) | few_words, line).otherwise(F.regexp_replace(line, "[0-9]+", "0"))

    def of_row(found):
        return (row_id == found["of_id"]) & (F.col("row") == found["of_row"])

    lines = rows.select(row_id.alias("id"), "row", F.posexplode(F.split(text, "\n")).alias("n", "line")).where(
        F.trim("line") != "").withColumn("line", masked(F.col("line")))
    spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    leaf = F.xxhash64(spaces, F.substring_index("line", " ", LEADING_TOKENS))
    path = scratch_path(docs.sparkSession, "lines")
    lines.select("id", "row", "n", F.xxhash64("line").alias("key"), leaf.alias("leaf"), F.when(
        is_long(F.col("line")), 2).otherwise(min_documents).alias("enough")).write.parquet(path)
    keys = docs.sparkSession.read.parquet(path)

    # most lines stand in leaves that too few lines share; they go no further
    shared = keys.groupBy("leaf", "enough").agg(F.count("*").alias("lines")).where("lines >= enough")
    path = scratch_path(docs.sparkSession, "lines")
    keys.join(shared, "leaf", "left_semi").write.parquet(path)
    keys = docs.sparkSession.read.parquet(path)

    # a document's copies of one line count once
    distinct = keys.groupBy("leaf", "key", "enough", "row").agg(F.min(F.struct("id", "n", "row")).alias("first"))
    per_line = distinct.groupBy("leaf", "key", "enough").agg(F.count("*").alias("documents"), F.min("first").alias("first"))
    busy = per_line.groupBy("leaf").agg(F.sum("documents").alias("documents"), F.count("*").alias("variants")).where(
        (F.col("documents") >= min_documents) & (F.col("variants") > 1))

    # the lines of leaves with several different ones, each read from its first document
    wanted = per_line.join(busy, "leaf", "left_semi").groupBy(
        F.col("first.id").alias("of_id"), F.col("first.row").alias("of_row")).agg(F.collect_list(F.struct("first.n", "leaf", "key", "documents")).alias("wanted"))
    parts = F.split(text, "\n")
    varied = rows.join(wanted, of_row(wanted)).select(F.inline(F.transform("wanted", lambda w: F.struct(
        w["leaf"].alias("leaf"), w["key"].alias("key"), w["documents"].alias("documents"),
        masked(F.get(parts, w["n"])).alias("line")))))

    known = per_line.join(_templates(varied, min_documents), ["leaf", "key"], "left").select(
        "leaf", "key", "enough", "documents", "first", F.coalesce("template", "key").alias("template"))
    recurring = known.groupBy("leaf", "template", "enough").agg(
        F.sum("documents").alias("documents"), F.min("first").alias("first")).where("documents >= enough")
    dropped = known.select("leaf", "key", "template").join(recurring, ["leaf", "template"]).select(
        "leaf", "key", F.col("first.row").alias("first_row"), F.col("first.n").alias("first_n"))
    gone = keys.join(dropped, ["leaf", "key"]).where(
        (F.col("row") != F.col("first_row")) | (F.col("n") != F.col("first_n"))).groupBy(
        F.col("id").alias("of_id"), F.col("row").alias("of_row")).agg(F.collect_set("n").alias("gone"))

    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "gone")
    reduced = F.when(F.col("gone").isNull(), text).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n"))
    return rows.join(gone, of_row(gone), "left").select(
        *[(reduced if c == text_column else F.col(place[c])).alias(c)
          for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.when(text.isNull(), 0).otherwise(F.size(parts)).cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"))


def recurring_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, as counts and a digest."""
    kept = drop_recurring_lines(load_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
