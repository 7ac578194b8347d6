"""Quality rules: statistics of whole texts, and robust outliers among them.

The statistics are built-in expressions over a text's words. Documents that pass two plain limits are then compared with
others of their language and source: a minimum-covariance-determinant estimate describes the bulk of each group, and a
document whose statistics lie too far from it, by Mahalanobis distance, is rejected. Documents of a group too small for an
estimate are compared with all of their language, or with all documents if these are too few as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.stored import stored

#: White space between words, other than the blank.
BLANKS = "\t\n\x0b\x0c\r"

SYMBOLS = "#*$%&|<>"

#: A text needs so many words, and at most this percentage of them in repeated windows of three.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: The share of a group that its estimate is drawn from, and how often that half is chosen anew.
CORE, STEPS = 0.5, 3

#: Documents that an estimate needs; a table with fewer that pass the plain limits loses none to it.
LEAST_GROUP = 30

#: Median of the chi-squared distribution with as many degrees of freedom as there are measures.
CHI_SQUARED_MEDIAN = 3.357

#: Each measure, and the least spread that a group is taken to have in it, so that a group of equal texts rejects no near one.
MEASURES = {
    "word_length": (F.log, ("word_chars", "n_words"), 0.06),
    "repeated": (F.sqrt, ("n_repeat_words", "n_words"), 0.15),
    "symbols": (F.sqrt, ("n_symbols", "word_chars"), 0.035),
    "same_lines": (F.sqrt, ("n_dup_lines", "n_lines"), 0.2),
}

#: Distance, in standard deviations of the group's bulk, from which a document is an outlier.
FURTHEST = 6.5

GROUP = ["lang", "source"]

#: What a document is judged with: its language and source (level 0), its language (1) or all documents (2).
PEERS = ["level", "of_lang", "of_source"]


def count_of(text: Column, characters: str) -> Column:
    """How often any of some ASCII characters occurs."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0))


def statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """The rows without their text, with n_words, word_chars, n_symbols, n_dup_lines, n_lines and n_repeat_words.

    A null text has no words. Windows of three words are found by their hashes: these are sorted together with their places,
    so that equal ones are neighbours, and the words under windows that occur twice or more are counted once each.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = whole
    for blank in BLANKS:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS + " "))) > 0)
    kept = [column for column in documents.columns if column != text]
    split = documents.select(
        *kept,
        F.array_remove(F.split(spaced, " "), "").alias("_words"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("_lines"),
        (F.length(whole) - count_of(whole, BLANKS + " ")).cast("bigint").alias("word_chars"),
        count_of(whole, SYMBOLS).cast("bigint").alias("n_symbols"),
    )
    # The low bits of a window's code are its place; the mask covers them.
    mask = F.expr("shiftleft(1L, length(bin(size(_words)))) - 1")
    window = lambda word, k: F.xxhash64(word, F.get("_words", k + 1), F.get("_words", k + 2))
    hashed = split.select(
        *kept, "word_chars", "n_symbols",
        F.size("_words").cast("bigint").alias("n_words"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        mask.alias("_mask"),
        F.slice(F.transform("_words", window), 1, F.greatest(F.size("_words") - 2, F.lit(0))).alias("_windows"),
    )
    codes = F.sort_array(F.transform("_windows", lambda code, k: code.bitwiseAND(F.bitwise_not("_mask")).bitwiseOR(k.cast("bigint"))))
    coded = hashed.withColumn("_codes", codes)
    same = lambda code, k: F.coalesce(code.bitwiseXOR(F.get("_codes", k)).between(0, F.col("_mask")), F.lit(False))
    twice = F.filter("_codes", lambda code, k: same(code, k + 1) | same(code, k - 1))
    found = coded.withColumn("_places", F.sort_array(F.transform(twice, lambda code: code.bitwiseAND(F.col("_mask")))))
    three = F.lit(3).cast("bigint")
    covered = F.transform("_places", lambda place, k: F.least(three, F.coalesce(F.get("_places", k + 1) - place, three)))
    repeated = F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, words: total + words)
    return found.select(*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", repeated.alias("n_repeat_words"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def joined(rows: DataFrame, groups: DataFrame, keys: list[str] = PEERS) -> DataFrame:
    """Rows with what is known of their group; null is a value like any other, and rows without a group stay."""
    named = groups.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [rows[key].eqNullSafe(named[f"_{key}"]) for key in keys]
    return rows.join(named, same, "left").drop(*(f"_{key}" for key in keys))


def with_peers(rows: DataFrame, level: Column) -> DataFrame:
    """Rows with the group that they belong to on a level."""
    rows = rows.withColumn("level", level)
    return rows.withColumns({"of_lang": F.when(F.col("level") < 2, F.col("lang")), "of_source": F.when(F.col("level") < 1, F.col("source"))})


def levels(good: DataFrame) -> DataFrame:
    """The first level on which each language and source has enough documents."""
    sizes = good.groupBy(*GROUP).agg(F.count("*").alias("n"))
    sizes = joined(sizes, sizes.groupBy("lang").agg(F.sum("n").alias("n_lang")), ["lang"])
    return sizes.select(*GROUP, F.when(F.col("n") >= LEAST_GROUP, 0).when(F.col("n_lang") >= LEAST_GROUP, 1).otherwise(2).alias("first_level"))


def with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """The squared Mahalanobis distance of each row from its group's estimate, solved forwards through the root of the covariance."""
    rows, names = joined(rows, estimates), list(MEASURES)
    for i, name in enumerate(names):
        done = sum((F.col(f"root_{i}_{j}") * F.col(f"_z{j}") for j in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"_z{i}", (F.col(name) - F.col(f"mean_{i}") - done) / F.col(f"root_{i}_{i}"))
    distance = sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(len(names))), F.lit(0.0))
    return rows.withColumn("distance", distance).drop(*(c for c in rows.columns if c.startswith(("_z", "mean_", "root_"))))


def estimate(core: DataFrame) -> DataFrame:
    """Mean and lower root (Cholesky) of the covariance of each group, with the least spreads added."""
    names = list(MEASURES)
    means = [F.avg(name).alias(f"mean_{i}") for i, name in enumerate(names)]
    spreads = [F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i in range(len(names)) for j in range(i + 1)]
    found = core.groupBy(*PEERS).agg(*means, *spreads)
    for i, name in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}") - sum((F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}") for k in range(j)), F.lit(0.0))
            least = F.lit(MEASURES[name][2] ** 2)
            # Rounding can't take the diagonal below the least spread.
            root = F.sqrt(F.greatest(rest + least, least)) if i == j else rest / F.col(f"root_{j}_{j}")
            found = found.withColumn(f"root_{i}_{j}", root)
    return found.drop(*(f"cov_{i}_{j}" for i in range(len(names)) for j in range(i + 1)))


def medians(rows: DataFrame) -> DataFrame:
    """The distance that the core of each group lies within."""
    return rows.groupBy(*PEERS).agg(F.percentile_approx("distance", CORE, 1000).alias("reach"), F.count("*").alias("members"))


def verdicts(rows: DataFrame) -> DataFrame:
    """Rows of `statistics` with base_failed, distance (null without an estimate) and kept.

    The estimate of each language and source starts from the half nearest to the group's medians; then the half nearest to
    the last estimate makes the next one, which never has a larger determinant. Only sums and quantile sketches per group
    are gathered. The rows are read several times, so store them first.
    """
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    measured = rows.withColumn("base_failed", base_failed()).withColumns(
        {name: F.coalesce(shape(ratio(*parts)), F.lit(0.0)) for name, (shape, parts, _) in MEASURES.items()}
    )
    good = measured.where(~F.col("base_failed")).select(*GROUP, *MEASURES)
    first = stored(levels(good), "levels")
    used = sorted(row.first_level for row in first.select("first_level").distinct().collect()) or [0]
    good = with_peers(good, F.explode(F.array(*map(F.lit, used)))).select(*PEERS, *MEASURES)
    measured = joined(measured, first, GROUP)
    measured = with_peers(measured, F.coalesce("first_level", F.lit(used[-1]))).drop("first_level")
    centres = stored(good.groupBy(*PEERS).agg(*(F.percentile_approx(name, 0.5, 1000).alias(f"_{name}") for name in MEASURES)), "centres")
    apart = sum((F.pow((F.col(name) - F.col(f"_{name}")) / least, 2) for name, (_, _, least) in MEASURES.items()), F.lit(0.0))
    near = joined(good, centres).withColumn("distance", apart).select(*PEERS, *MEASURES, "distance")
    for _ in range(STEPS):
        reach = stored(medians(near), "reach")
        estimates = stored(estimate(joined(near, reach).where("distance <= reach")), "estimates")
        near = with_distance(good, estimates)
    reach = stored(medians(near), "reach")
    judged = joined(with_distance(measured, estimates), reach)
    # The core's spread is less than the whole bulk's; its median distance tells by how much.
    scaled = F.when(F.col("members") >= LEAST_GROUP, F.col("distance") / F.greatest(F.col("reach") / CHI_SQUARED_MEDIAN, F.lit(1.0)))
    kept = ~F.col("base_failed") & F.coalesce(scaled <= FURTHEST**2, F.lit(True))
    return judged.withColumns({"distance": F.sqrt(scaled), "kept": kept}).drop("reach", "members", *PEERS, *MEASURES)


def passing(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns. Repeated rows share one verdict."""
    mark = F.xxhash64("text").alias("_text")
    found = stored(statistics(documents.select("doc_id", *GROUP, "text", mark)), "statistics")
    rejected = stored(verdicts(found).where(~F.col("kept")).select("doc_id", "_text").distinct(), "rejected")
    same = documents["doc_id"].eqNullSafe(rejected["doc_id"]) & (F.xxhash64(documents["text"]) == rejected["_text"])
    return documents.join(rejected, same, "left_anti")
