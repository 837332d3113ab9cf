"""Rule statistics of documents, and robust outlier tests on them per language and source.

Simple counts fail the worst documents outright.  The rest are judged by how far
their statistics lie from what is usual where they come from: the minimum
covariance determinant method finds the centre and spread of the tightest part
of each group, so outliers do not hide themselves by widening the spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.staging import staged

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
SYMBOLS, CAPITALS = b"#*$%&|<>", bytes(range(65, 91))
WINDOW = 8
#: Number of statistics, and the spread added to each so that a group without any variation still has an inverse.
SIZE, RIDGE = 5, 0.001
#: A group's estimate is blended with that of its language, and a language's with that of the corpus, which weighs as many documents.
PRIOR_ROWS = 200
#: Share of a group (its upper quartile) that its estimate rests on first, and concentration steps (each lowers the determinant).
CORE, STEPS = 0.75, 4
#: Steps after these take in all documents within the cut-off, so that rare but ordinary features count as spread.
WIDER_STEPS = 3
#: The cut-off lies this many interquartile ranges above the upper quartile of the logarithmic distances,
FENCE = 3.0
#: and at least at the 99.99th percentile for five normal statistics.
LEAST_LIMIT = 25.7


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    names = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    for size in (1, 2, 4):  # names of doubled windows: equal names, equal words
        if len(names) > size:
            pairs = names[:-size] * (int(names.max()) + 1) + names[size:]
            found, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            if len(found) == len(pairs):
                return 0
    starts = np.flatnonzero(counts[names] > 1)
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + WINDOW, -1)
    return int((np.cumsum(cover) > 0).sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The COUNTS of one UTF-8 text. Words are what ASCII white space separates."""
    words = text.split()
    solid = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(solid.decode()), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(text) - len(text.translate(None, CAPITALS)))


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``counts``; all zero for null and empty texts."""
    @F.arrow_udf(f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = zip(*(text_counts(t.as_py() or b"") for t in batch))
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * len(COUNTS),
                                             names=list(COUNTS))

    return docs.withColumn("counts", count(F.col(f"`{text}`").cast("string").cast("binary")))


def statistics() -> list[Column]:
    """Transformed shares that hardly vary with length: short texts are drawn towards ordinary values."""
    return [F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)), F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 200)),
            F.col("n_dup_lines") / (F.col("n_lines") + 5), F.col("n_repeat_words") / (F.col("n_words") + 50),
            F.sqrt(F.col("n_capitals") / (F.col("word_chars") + 100))]


def inverse_covariance(moments: Column) -> Column:
    """Precision matrix (row by row) from the means of the statistics and of their products."""
    @F.arrow_udf("array<double>")
    def invert(rows: pa.Array) -> pa.Array:
        found = []
        for row in rows.to_pylist():
            mean, products = np.array(row[:SIZE]), np.array(row[SIZE:]).reshape(SIZE, SIZE)
            found.append(np.linalg.inv(products - np.outer(mean, mean) + np.eye(SIZE) * RIDGE ** 2).ravel().tolist())
        return pa.array(found, pa.list_(pa.float64()))

    return invert(moments)


def unpacked(estimates: DataFrame) -> DataFrame:
    """Each number of ``centre`` and ``precision`` in a column of its own, as ``distance`` takes them.

    Reading that many array elements for every document makes methods of over
    8,000 bytes, which the JVM interprets instead of compiling them.
    """
    numbers = [F.col(name)[i].alias(f"{name}_{i}") for name, n in (("centre", SIZE), ("precision", SIZE * SIZE)) for i in range(n)]
    return estimates.select("*", *numbers).drop("centre", "precision")


def distance(values: list[Column]) -> Column:
    """Squared Mahalanobis distance of the row's statistics from its group's centre, for rows joined with ``unpacked`` estimates."""
    off = [v - F.col(f"centre_{i}") for i, v in enumerate(values)]
    return sum(off[i] * off[j] * F.col(f"precision_{i * len(off) + j}") for i in range(len(off)) for j in range(len(off)))


def blended(found: DataFrame) -> DataFrame:
    """Draw ``values`` (an array) of each level towards those of its parent, the more the fewer ``rows`` it has."""
    found = staged(found, "rules-levels")
    above = found.where("parent is null")
    levels = [above]
    for children in (found.where("parent = '{}'"), found.where("parent != '{}'")):
        drawn = F.zip_with("values", "above", lambda own, up: (own * F.col("rows") + up * PRIOR_ROWS) / (F.col("rows") + PRIOR_ROWS))
        above = children.join(above.select(F.col("level").alias("parent"), F.col("values").alias("above")), "parent").select(
            "level", "parent", "rows", drawn.alias("values"))
        levels.append(above)
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre, precision and cut-off of each ``level`` from all its rows (columns parent, v0, v1, ...)."""
    values = [F.col(f"v{i}") for i in range(SIZE)]
    first = blended(rows.groupBy("level", "parent").agg(F.count("*").alias("rows"), F.array(
        *(F.percentile_approx(v, 0.5, 1000) for v in values), *(F.var_pop(v) for v in values)).alias("values")))
    scales = F.array(*(1 / (F.col("values")[SIZE + i] + RIDGE ** 2) if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)))
    estimates = staged(first.select("level", F.slice("values", 1, SIZE).alias("centre"), scales.alias("precision")), "rules-estimates")

    def placed() -> DataFrame:
        return rows.join(unpacked(estimates), "level").select("level", "parent", *values, distance(values).alias("d"))

    def limits(core: bool = False) -> DataFrame:
        quartiles = F.transform(F.percentile_approx("d", [0.25, CORE], 1000), lambda q: F.log(F.greatest(q, F.lit(0.01))))
        logs = blended(placed().groupBy("level", "parent").agg(F.count("*").alias("rows"), quartiles.alias("values")))
        low, high = F.col("values")[0], F.col("values")[1]
        edge = F.exp(high) if core else F.greatest(F.exp(high + FENCE * (high - low)), F.lit(LEAST_LIMIT))
        return staged(logs.select("level", edge.alias("edge")), "rules-edges")

    for step in range(STEPS + WIDER_STEPS):
        edges = limits(core=step < STEPS)
        moments = placed().join(edges, "level").where("d <= edge").groupBy("level", "parent").agg(
            F.count("*").alias("rows"), F.array(*(F.avg(v) for v in values), *(F.avg(a * b) for a in values for b in values)).alias("values"))
        estimates = staged(blended(moments).select("level", F.slice("values", 1, SIZE).alias("centre"),
                                                   inverse_covariance(F.col("values")).alias("precision")), "rules-estimates")
    return staged(estimates.join(limits(), "level"), "rules-estimates")


def judged_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                     source: str = "source") -> DataFrame:
    """One row per input row: the key, the counts, base_failed, the squared distance and kept.

    A document fails at once with under 20 words, or with over 30 % of them in
    repeated windows.  Estimates rest on the others.  Null and empty texts count
    as no words; a null language or source is a group of its own.
    """
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    names = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"))]
    counted = with_text_counts(docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"), *names))
    rows = counted.select("id", "lang", "source", "counts.*").withColumn("base_failed", base_failed)
    rows = staged(rows.select("*", *(v.alias(f"v{i}") for i, v in enumerate(statistics()))), "rules-statistics")
    levels = [F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang")), F.lit("{}")]
    within = F.array(*(F.struct(level.alias("level"), parent.alias("parent")) for level, parent in zip(levels, [*levels[1:], F.lit(None).cast("string")])))
    estimates = robust_estimates(rows.where("not base_failed").select(F.inline(within), *(f"v{i}" for i in range(SIZE))))
    pairs = rows.select("lang", "source").distinct().select("lang", "source", F.posexplode(F.array(*levels)).alias("at", "level"))
    nearest = staged(pairs.join(estimates, "level").groupBy("lang", "source")
                     .agg(F.min_by(F.struct("centre", "precision", "edge"), "at").alias("e")).select("lang", "source", "e.*"), "rules-groups")
    far = distance([F.col(f"v{i}") for i in range(SIZE)])
    return rows.join(unpacked(nearest), ["lang", "source"], "left").select(
        F.col("id").alias(key), *COUNTS, "base_failed", far.alias("distance"),
        (~F.col("base_failed") & F.coalesce(far <= F.col("edge"), F.lit(True))).alias("kept"))
