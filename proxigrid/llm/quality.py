"""Reject junk documents by rules whose cutoffs limit, with statistical guarantee, how much good text they cost.

Rules score a document from 0 to 100, for instance by its share of symbols.  In fixed proportions, their
cutoffs are lowered together for each stratum (language) and tried on labelled documents.  A step passes while
an exact binomial test shows that all rules together reject good documents at less than the allowed rate; the
first that fails ends the sequence, so trying many steps costs no confidence.  The error level is shared
between strata only (Bonferroni), so some hundred good labels are enough for one.  Of the steps that passed,
the one that parts good from bad best is used.

Everything here is built of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxigrid.llm.workspace import Workspace

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!?;:=+~^_{}[]()/\\@\"'`"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What a percent counts under each rule: prose has few marks and capitals, but refrains and lists repeat a lot.
RULES = {"symbols": 10, "capitals": 5, "repeated_words": 1, "repeated_lines": 1}
REPEAT = 8
RISK = 0.02
ERROR = 0.05


def count_of(text: Column, letters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, letters, ""))).cast("long")


def bind(value: Column, use) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column, width: int = REPEAT) -> Column:
    """How many words lie in runs of `width` words that the text has twice or more."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)), lambda i: F.xxhash64(F.slice(words, i, width)))

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(ordered, lambda s: F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        gains = bind(starts, lambda s: F.transform(s, lambda p, k: F.least(F.lit(width), F.coalesce(F.get(s, k + 1), p + width) - p)))
        return F.aggregate(gains, F.lit(0), lambda a, b: a + b)

    some = bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))
    return F.when(F.size(words) >= width, some).otherwise(0).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """docs with a struct `quality` of counts and, per rule, a score from 0 to 100; one of that name is replaced.

    base_failed tells documents of under 20 words, or with over 30 % of their words in repeated runs.
    A null text has no words.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACE, "") != "")
    counts = F.struct(
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"), count_of(text, MARKS).alias("n_marks"), count_of(text, CAPITALS).alias("n_capitals"),
        bind(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))).alias("lines"),
        bind(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("all"), repeated_words(w).alias("repeated"))).alias("words"),
    )

    def scored(c: Column) -> Column:
        share = lambda part, whole: F.when(whole > 0, F.floor(100 * part / whole)).otherwise(0).cast("int")
        return F.struct(
            c["words"]["all"].alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
            c["lines"]["repeated"].alias("n_dup_lines"), c["words"]["repeated"].alias("n_repeat_words"),
            ((c["words"]["all"] < 20) | (100 * c["words"]["repeated"] > 30 * c["words"]["all"])).alias("base_failed"),
            share(c["n_marks"], c["word_chars"]).alias("symbols"), share(c["n_capitals"], c["word_chars"]).alias("capitals"),
            share(c["words"]["repeated"], c["words"]["all"]).alias("repeated_words"), share(c["lines"]["repeated"], c["lines"]["all"]).alias("repeated_lines"))

    return docs.drop("quality").withColumn("quality", bind(counts, scored))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X of n trials at `rate`, summed exactly in logarithms; 1 where k is no less than expected."""
    none = n * F.log(F.lit(1 - rate))

    def add(state: Column, j: Column) -> Column:
        term = state["term"] + F.log((n - j + 1) / j * (rate / (1 - rate)))
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    start = F.struct(none.alias("term"), none.alias("total"))
    some = F.exp(F.aggregate(F.sequence(F.lit(1).cast("long"), k), start, add, lambda s: s["total"]))
    return F.when(k >= n * rate, 1.0).when(k == 0, F.exp(none)).otherwise(some)


def suspicion() -> Column:
    """The highest of a measured document's scores, each times what it counts."""
    return F.greatest(*[F.col(f"quality.{rule}") * weight for rule, weight in RULES.items()])


def find_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Per stratum, the suspicion from which documents are rejected.

    This rejects at most `risk` of a stratum's good documents, for all strata at once with confidence
    1 - error.  labels has doc_id and quality (1 good, 0 bad); rows without either don't count, nor do
    documents that fail the base rule.  Strata with too few labels get no cutoff.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label")).distinct()
    scores = measured.where("not quality.base_failed").select("doc_id", F.col(stratum).alias("stratum"), suspicion().alias("score"))
    at = (scores.join(known, F.col("doc_id") == F.col("labelled_id")).groupBy("stratum", "score")
          .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")))
    group = Window.partitionBy("stratum")
    down = group.orderBy(F.desc("score"))
    strata = at.groupBy("stratum").agg(F.sum("good").alias("n")).where("n > 0").agg(F.count("*").alias("strata"))
    tried = at.crossJoin(F.broadcast(strata)).select(
        "stratum", "score", "strata", F.sum("good").over(group).alias("all_good"), F.sum("bad").over(group).alias("all_bad"),
        F.sum("good").over(down).alias("lost"), F.sum("bad").over(down).alias("caught"))
    passed = binomial_tail(F.col("lost"), F.col("all_good"), risk) <= error / F.col("strata")
    certain = tried.withColumn("failed", F.max(~passed).over(down)).where("not failed and score > 0 and caught > 0")
    gain = F.col("caught") / F.col("all_bad") - F.col("lost") / F.greatest("all_good", F.lit(1))
    return certain.groupBy("stratum").agg(F.max_by("score", F.struct(gain, "score")).alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """measured with quality.kept: false if the base rule fails, or the suspicion reaches its stratum's cutoff."""
    limits = cutoffs.select(F.struct("*").alias("quality_cutoffs"))
    joined = measured.join(limits, measured[stratum].eqNullSafe(F.col("quality_cutoffs.stratum")), "left")
    rejected = F.coalesce(suspicion() >= F.col("quality_cutoffs.cutoff"), F.lit(False))
    return joined.withColumn("quality", F.col("quality").withField("kept", ~(F.col("quality.base_failed") | rejected))).drop("quality_cutoffs")


def rate_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """docs with a struct `quality`: counts, scores and the verdict `kept`.  Texts are measured once."""
    work = Workspace(spark, "quality")
    measured = work.save(measure(docs), "measured")
    return judge(measured, work.save(find_cutoffs(measured, labels, stratum), "cutoffs"), stratum)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of words, symbols and repeats, and whether the quality rules keep it."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    work = Workspace(spark, "quality")
    measured = work.save(measure(docs).select("doc_id", "lang", "quality"), "measured")
    judged = judge(measured, work.save(find_cutoffs(measured, labels), "cutoffs"))
    return judged.select("doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])
