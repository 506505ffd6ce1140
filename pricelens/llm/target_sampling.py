"""Draws documents that resemble a target collection, by importance resampling.

Both collections are described by how often their features (runs of words) fall into each of
a fixed number of hash buckets. A bucket's gain says how much likelier it is in the target; a
document's weight is the mean gain of its features. With Gumbel noise added, the
highest scores are a random draw in which a document's chance grows with its weight.

Texts repeat lines, and newlines separate words. So a text's features are those of its lines and the
runs that cross lines. Every distinct line is split into words once, and its counts are multiplied by
how often it occurs; crossing runs are added separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.catalogue import positions
from pricelens.session import stored
from pricelens.sources.tables import read_table

BUCKETS = 10_000
SEED = 2024

#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 10

#: What separates words once A-Z are in lower case: all of ASCII but digits and small letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATOR), "")


def runs_of(words: Column, longest: int) -> Column:
    """All runs of 1 to ``longest`` neighbouring words, joined by spaces."""
    runs = [words]
    for size in range(2, longest + 1):
        # One word longer than the runs before; null, and left out, where the words end.
        runs.append(F.zip_with(runs[-1], F.slice(words, size, 1 << 30), lambda run, word: F.concat(run, F.lit(" "), word)))
    return F.array_compact(F.concat(*runs)) if longest > 1 else words


def crossing_runs(text: Column, longest: int) -> Column:
    """Runs of up to ``longest`` words that start and end in different lines of a text.

    Only the first and last words of a line can be part of one; a null stands for those between.
    """
    edge = longest - 1

    def edges(line: Column, at: Column) -> Column:
        words = words_of(line)
        ends = F.concat(F.slice(words, 1, edge), F.array(F.lit(None).cast("string")), F.slice(words, -edge, edge))
        kept = F.when(F.size(words) <= 2 * edge, words).otherwise(ends)
        return F.transform(kept, lambda word: F.struct(word.alias("text"), at.alias("first"), at.alias("last")))

    words = F.flatten(F.transform(F.split(text, "\n"), edges))
    runs = [words]
    for size in range(2, longest + 1):
        runs.append(
            F.zip_with(
                runs[-1],
                F.slice(words, size, 1 << 30),
                lambda run, word: F.struct(
                    F.concat(run["text"], F.lit(" "), word["text"]).alias("text"), run["first"].alias("first"), word["last"].alias("last")
                ),
            )
        )
    crossing = F.filter(F.concat(*runs), lambda run: run["text"].isNotNull() & (run["first"] != run["last"]))
    return F.transform(crossing, lambda run: run["text"])


def buckets_of(features: Column, buckets: int) -> Column:
    """The bucket of each feature, from the checksum of its UTF-8 bytes."""
    return F.transform(features, lambda f: F.pmod(F.crc32(f.cast("binary")), F.lit(buckets)).cast("int"))


def line_key(line: Column) -> Column:
    """128 bits that stand for a line in joins."""
    return F.unhex(F.md5(line))


def distinct_lines(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Every distinct line of ``text`` with its occurrences, number of words and its features' buckets."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    # The words are read more than once, so they get a column of their own.
    return lines.select("line", "times", words_of(F.col("line")).alias("words")).select(
        line_key(F.col("line")).alias("line"),
        "times",
        F.size("words").alias("words"),
        buckets_of(runs_of(F.col("words"), longest), buckets).alias("buckets"),
    )


def bucket_counts(lines: DataFrame, crossing: DataFrame | None) -> DataFrame:
    """How many features of a collection fall into each bucket."""
    features = lines.select("times", F.explode("buckets").alias("bucket"))
    if crossing is not None:
        features = features.unionByName(crossing.select(F.lit(1).cast("bigint").alias("times"), F.explode("buckets").alias("bucket")))
    return features.groupBy("bucket").agg(F.sum("times").alias("features"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> list[int]:
    """Per bucket, 1000 times the log of how much likelier it is in the target, rounded down."""
    s, t = "coalesce(corpus.features, 0L)", "coalesce(target.features, 0L)"
    rows = corpus.alias("corpus").join(target.alias("target"), "bucket", "full")
    totals = rows.selectExpr(f"sum({s}) AS s", f"sum({t}) AS t").first()
    s_all, t_all = (totals["s"] or 0) + buckets, (totals["t"] or 0) + buckets

    def gain(s: str, t: str) -> Column:
        return F.expr(f"floor(1000 * ln(double({t} + 1) * {s_all}D / (double({s} + 1) * {t_all}D)))")

    unseen = corpus.sparkSession.range(1).select(gain("0", "0")).first()[0]
    gains = [unseen] * buckets
    for row in rows.select("bucket", gain(s, t).alias("gain")).collect():
        gains[row["bucket"]] = row["gain"]
    return gains


def resample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = SEED,
    least_words: int = LEAST_WORDS,
    percent: int = DRAWN_PERCENT,
    id_col: str = "doc_id",
) -> DataFrame:
    """Every document's number of features, weight and score, and its rank if it is drawn.

    Both tables have ``text``; a null one has no words. Rows of ``docs`` that share an id, also a null
    one, are parts of one document. Of the documents with ``least_words`` words, ``percent`` percent
    are drawn. Other columns are not looked at.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    goal = target.select(F.coalesce(F.col("text"), F.lit("")).alias("text"))

    def crossing(rows: DataFrame) -> DataFrame | None:
        return rows.select("*", buckets_of(crossing_runs(F.col("text"), longest), buckets).alias("buckets")) if longest > 1 else None

    lines = stored(distinct_lines(texts, longest, buckets))
    gains = bucket_gains(
        stored(bucket_counts(lines, crossing(texts))),
        stored(bucket_counts(distinct_lines(goal, longest, buckets), crossing(goal))),
        buckets,
    )
    # One number per bucket, as a constant array.
    gain_of = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<int>")

    def figures(words: Column) -> list[Column]:
        gain = F.aggregate("buckets", F.lit(0).cast("bigint"), lambda total, bucket: total + gain_of[bucket])
        return [words.cast("bigint").alias("words"), F.size("buckets").cast("bigint").alias("features"), gain.alias("gain")]

    values = stored(lines.select("line", *figures(F.col("words"))))
    places = texts.select("id", F.explode(F.split("text", "\n")).alias("line")).select("id", line_key(F.col("line")).alias("line"))
    parts = places.join(values, "line").select("id", "words", "features", "gain")
    if longest > 1:
        parts = parts.unionByName(crossing(texts).select("id", *figures(F.lit(0))))
    sums = parts.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("words", "features", "gain")])

    weight = F.when(F.col("features") == 0, F.lit(0).cast("bigint")).otherwise(
        F.expr("(gain - pmod(gain, features)) div features")
    )
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(
        sums.select("id", "words", F.col("features").alias("n_features"), weight.alias("weight")).select(
            "*", (F.col("weight") + noise).alias("score")
        )
    )
    able = scored.where(F.col("words") >= least_words)
    drawn = able.count() * percent // 100
    ranked = positions(able, [F.desc("score"), F.asc("id")], "rank").withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank"))
    )
    others = scored.where(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of a folder's documents that resembles its benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
