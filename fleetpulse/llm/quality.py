"""Quality rules: base statistics of texts, and robust outlier detection per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.text import written
from fleetpulse.sources.tables import read_table

SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The estimate rests on this share of each group, its most central documents.
CENTRAL_SHARE = 0.75
CONCENTRATION_STEPS = 3
# The rows of a group are spread over so many keys wherever they meet the group's figures. One in four of these parts also
# gives the estimate a second start.
PARTS, START_PARTS = 32, 8
# Groups with fewer documents take the estimate of their language, and such languages that of all documents.
MIN_GROUP = 10
# A statistic that hardly varies within a group still gets this standard deviation.
LEAST_DEVIATION = {"length": 0.08, "symbols": 0.06, "repeats": 0.15}
# Squared distance that one in 10,000 documents exceeds, and the median one, if the statistics are normal (3 degrees of freedom).
MAX_DISTANCE, MEDIAN_DISTANCE = 21.11, 2.366
# Words at which half of a text's deviation from the usual word length counts as its own and half as chance.
STEADY_WORDS = 200


def _count_without(text: str, dropped: str) -> Column:
    """Characters of a text other than those in ``dropped``."""
    return F.length(F.translate(text, dropped, "")).cast("long")


def _same_window(window: Column, k: Column) -> Column:
    """Whether number ``k`` of the sorted windows exists and equals ``window``."""
    return F.coalesce(F.get("windows", k)["hash"] == window["hash"], F.lit(False))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Base statistics of every whole text, next to ``doc_id``, ``lang`` and ``source``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words inside runs of eight words that occur at least
    twice in the text). All are 0 for null and empty texts.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate("text", SPACE_CHARS[1:], " " * (len(SPACE_CHARS) - 1))
    hashes = F.transform(F.filter(F.split(spaced, " "), lambda w: w != ""), lambda w: F.xxhash64(w))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE_CHARS}]"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", text.alias("text"))
    rows = rows.select(
        "doc_id",
        "lang",
        "source",
        _count_without("text", SPACE_CHARS).alias("word_chars"),
        (F.length("text") - _count_without("text", SYMBOLS)).alias("n_symbols"),
        hashes.alias("words"),
        lines.alias("lines"),
    )
    starts = F.when(F.size("words") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1))
    windows = F.transform(starts, lambda k: F.xxhash64(F.slice("words", k, WINDOW_WORDS)))
    rows = rows.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    ).drop("words", "lines")
    # Sorted by hash, equal windows are neighbours; texts without any skip this.
    placed = F.array_sort(F.transform("windows", lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
    rows = rows.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    repeated = F.filter("windows", lambda x, k: _same_window(x, k - 1) | _same_window(x, k + 1))
    rows = rows.withColumn("windows", F.array_sort(F.transform(repeated, lambda x: x["at"])))
    following = F.slice("windows", F.lit(2), F.size("windows"))
    covered = F.zip_with("windows", following, lambda at, after: F.coalesce(F.least(after - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("windows")


OWN = ["lang", "source"]
# A group that an estimate is made for; level 0 is the narrowest.
GROUP = ["level", *OWN]
WIDEST = 2
VECTOR = [*LEAST_DEVIATION]
PAIRS = [(a, b) for k, a in enumerate(VECTOR) for b in VECTOR[k:]]


def _distance() -> Column:
    """Squared Mahalanobis distance of a document from the centre of its group, by the inverse covariance."""
    parts = [(1 if a == b else 2) * F.col(f"inverse_{a}_{b}") * (F.col(a) - F.col(f"centre_{a}")) * (F.col(b) - F.col(f"centre_{b}")) for a, b in PAIRS]
    return sum(parts[1:], parts[0])


def _groups() -> Column:
    """The groups of a document: its language and source, its language over all sources, and all documents."""
    names = [(F.col("lang"), F.col("source")), (F.col("lang"), F.lit("")), (F.lit(""), F.lit(""))]
    return F.array(*(F.struct(F.lit(k).alias("level"), lang.alias("lang"), source.alias("source")) for k, (lang, source) in enumerate(names)))


def _joined(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Rows with the figures of their group. Each part of a group meets a copy of them, so no task gets a whole group."""
    return rows.join(groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), [*keys, "part"], how)


def _estimate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Centre, inverse covariance and its determinant of each group's rows."""
    moments = [F.avg(a).alias(f"centre_{a}") for a in VECTOR] + [F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in PAIRS]
    groups = rows.groupBy(*keys).agg(*moments)
    a, b, c = VECTOR
    m = {(x, y): F.col(f"{x}_{y}") + (LEAST_DEVIATION[x] ** 2 if x == y else 0) for x, y in PAIRS}
    minors = {
        (a, a): m[b, b] * m[c, c] - m[b, c] * m[b, c],
        (a, b): m[a, c] * m[b, c] - m[a, b] * m[c, c],
        (a, c): m[a, b] * m[b, c] - m[a, c] * m[b, b],
        (b, b): m[a, a] * m[c, c] - m[a, c] * m[a, c],
        (b, c): m[a, b] * m[a, c] - m[a, a] * m[b, c],
        (c, c): m[a, a] * m[b, b] - m[a, b] * m[a, b],
    }
    determinant = m[a, a] * minors[a, a] + m[a, b] * minors[a, b] + m[a, c] * minors[a, c]
    centres = [f"centre_{x}" for x in VECTOR]
    return groups.select(*keys, determinant.alias("determinant"), *centres, *((minors[x] / determinant).alias(f"inverse_{x[0]}_{x[1]}") for x in PAIRS))


def _with_vectors(rows: DataFrame) -> DataFrame:
    """Transformed statistics: word length against the group's median (``usual``), and the shares of symbols and repeated words."""
    own = F.sqrt(F.col("n_words") / (F.col("n_words") + STEADY_WORDS))
    vector = {
        "length": (F.col("log_length") - F.col("usual")) * own,
        "symbols": F.sqrt(F.try_divide(F.col("n_symbols"), F.col("word_chars"))),
        "repeats": F.sqrt(F.try_divide(F.col("n_repeat_words"), F.col("n_words"))),
    }
    return rows.withColumns(vector)


def _central_estimates(passed: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate per group, with its usual word length and the factor that makes its distances comparable.

    All groups of all levels, and both starts of each, take every step together.
    """
    members = passed.select(F.inline(_groups()), "part", "log_length", "n_words", "word_chars", "n_symbols", "n_repeat_words")
    usual = members.groupBy(*GROUP).agg(F.percentile_approx("log_length", 0.5).alias("usual"), F.count("*").alias("n_group"))
    usual = written(usual.filter((F.col("n_group") >= MIN_GROUP) | (F.col("level") == WIDEST)).drop("n_group"), "groups")
    vectors = written(_with_vectors(_joined(members, usual, GROUP)).select(*GROUP, "part", *VECTOR), "vectors")

    medians = [F.percentile_approx(name, 0.5).alias(f"centre_{name}") for name in VECTOR]
    spheres = [F.lit(LEAST_DEVIATION[a] ** -2 if a == b else 0.0).alias(f"inverse_{a}_{b}") for a, b in PAIRS]
    of_medians = vectors.groupBy(*GROUP).agg(*medians).select("*", *spheres, F.lit("medians").alias("start"))
    of_part = _estimate(vectors.where(F.col("part") < START_PARTS), GROUP).drop("determinant").withColumn("start", F.lit("part"))
    estimates = written(of_medians.unionByName(of_part), "estimates")

    # The estimate of the most central rows, as seen from the estimate before, again and again.
    runs = [*GROUP, "start"]
    for _ in range(CONCENTRATION_STEPS):
        distances = _joined(vectors, estimates, GROUP).select(*runs, _distance().alias("distance"))
        limits = distances.groupBy(*runs).agg(F.percentile_approx("distance", CENTRAL_SHARE).alias("limit"))
        limited = written(estimates.join(limits, runs), "limits")
        estimates = written(_estimate(_joined(vectors, limited, GROUP).where(_distance() <= F.col("limit")), runs), "estimates")

    figures = F.struct(*(name for name in estimates.columns if name not in {*runs, "determinant"}))
    least = written(estimates.groupBy(*GROUP).agg(F.min_by(figures, "determinant").alias("least")).select(*GROUP, "least.*"), "estimates")
    median = F.percentile_approx(_distance(), 0.5)
    factors = _joined(vectors, least, GROUP).groupBy(*GROUP).agg(F.greatest(F.lit(1.0), median / MEDIAN_DISTANCE).alias("factor"))
    return least.join(factors, GROUP).join(usual, GROUP)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Base statistics, base rules and the verdict of robust outlier detection for every document.

    Texts of fewer than 20 words, or with over 30 % of their words in repeated runs, fail the base rules. The others
    are described by a vector of transformed statistics. For each language and source the minimum-covariance-
    determinant estimate is approached by concentration steps: centre and covariance are taken from the 75 % of
    documents nearest to the last estimate. Of two starts, the medians and a part of the documents, the one that ends in
    the smaller determinant counts. A document far from its group's centre by Mahalanobis distance is
    rejected. Groups of fewer than ten documents past the base rules are too small for an estimate: their documents
    are measured against their language over all sources or, where that is as small, against all documents.

    Returns ``doc_id``, ``n_words``, the statistics, ``base_failed``, ``distance`` (squared; null where the base
    rules fail) and ``kept``. A null language or source counts as an empty one. Repeated rows each get a result;
    other columns are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    names = {name: F.coalesce(name, F.lit("")) for name in OWN}
    log_length = F.log(F.try_divide(F.col("word_chars"), F.col("n_words")))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    rows = written(text_statistics(docs).withColumns({"base_failed": failed, "log_length": log_length, "part": part, **names}), "statistics")
    estimates = _central_estimates(rows.filter(~F.col("base_failed")))
    pairs = rows.select(*OWN).distinct().select(*(F.col(name).alias(f"own_{name}") for name in OWN), F.inline(_groups()))
    figures = F.struct(*(name for name in estimates.columns if name not in GROUP))
    narrowest = pairs.join(estimates, GROUP).groupBy("own_lang", "own_source").agg(F.min_by(figures, "level").alias("figures"))
    narrowest = written(narrowest.select(*(F.col(f"own_{name}").alias(name) for name in OWN), "figures.*"), "narrowest")
    measured = _with_vectors(_joined(rows, narrowest, OWN, "left"))
    distance = F.when(~F.col("base_failed"), _distance() / F.col("factor"))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        distance.alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= MAX_DISTANCE, F.lit(True))).alias("kept"),
    )


def quality_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics and verdicts of all documents."""
    return quality_verdicts(read_table(spark, base_dir, "documents"))
