"""Find credentials in texts, and link the parts of multipart credentials.

Assignments, access key ids and long hexadecimal strings count on their own.
A bare random-looking string, a login name or an address is only a weak
candidate: it is reported when the parts that complete a credential stand near
it.  Everything runs as DataFrame expressions; matches leave the text scan as
lengths, so no secret is ever written to intermediate storage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.staging import staged


@dataclass(frozen=True)
class Part:
    """One kind of credential part. ``value_group`` must hold ``least`` characters; ``needs`` are roles nearby.

    A text without any of the strings in ``signs`` has no match, which spares the pattern.
    """

    kind: str
    role: str
    pattern: str
    value_group: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()
    signs: tuple[str, ...] = ()


PARTS = (
    Part("assign", "secret",
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
         signs=(":", "=")),
    Part("access", "identifier", r"AKIA[A-Z0-9]{14,}", signs=("AKIA",)),
    Part("hex", "secret", r"[0-9a-f]{16,}"),
    Part("blob", "secret", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{24,}+",
         needs=("identifier",)),
    Part("login", "identifier",
         r"""(?i:username|user|login|client_?id)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9_.@-]{3,}""",
         needs=("secret", "endpoint"), signs=(":", "=")),
    Part("endpoint", "endpoint",
         r"""(?i:https?|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""",
         needs=("secret", "identifier"), signs=("://",)),
)
BASE_KINDS = ("assign", "access", "hex")
#: At most this many characters lie between parts of one credential, not counting other parts.
SCOPE_CHARS = 200


def match_lengths(text: Column, part: Part) -> Column:
    """For each match in order: characters since the match before, its length, and that of its value."""
    pattern = F.lit(part.pattern)
    gaps = F.transform(F.split(text, part.pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(part.value_group)), F.length) if part.value_group else sizes
    found = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), values.alias("value"))
    lengths = F.filter(found, lambda m: m["size"].isNotNull())  # the last gap has no match behind it
    possible = reduce(or_, (F.contains(text, F.lit(sign)) for sign in part.signs), F.lit(not part.signs))
    return F.when(possible & F.regexp_like(text, pattern), lengths)


def found_parts(scans: DataFrame) -> DataFrame:
    """The matches of every kind that are long enough: row, kind, role, start and stop (characters, stop exclusive)."""
    kinds = F.filter(F.array(*(F.struct(F.lit(p.kind).alias("kind"), F.lit(p.role).alias("role"), F.lit(p.least).alias("least"),
                                        F.col(p.kind).alias("matches")) for p in PARTS)), lambda k: k["matches"].isNotNull())
    rows = (scans.select("row", F.inline(kinds)).select("row", "kind", "role", "least", F.posexplode("matches").alias("at", "m"))
            .select("row", "kind", "role", "least", "at", "m.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("gap").cast("long") + F.col("size")).over(so_far)
    return rows.withColumn("stop", stop).where("value >= least").select(
        "row", "kind", "role", (F.col("stop") - F.col("size")).alias("start"), "stop")


def supported_parts(parts: DataFrame) -> DataFrame:
    """The weak parts whose complements stand within the scope, by an interval join on scope-sized cells.

    Places count only the characters outside parts, so a long part does not use up
    the scope.  Matches of a kind do not touch, so a cell holds a bounded number of them.
    """
    needs = {p.kind: p.needs for p in PARTS if p.needs}
    order = Window.partitionBy("row").orderBy("start", "stop", "kind")
    covered = F.coalesce(F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.withColumn("gap", F.greatest(F.col("start") - covered, F.lit(0))).withColumn(
        "place", F.sum("gap").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("gap")
    cell = F.floor(F.col("place") / SCOPE_CHARS)
    weak = parts.where(F.col("kind").isin(*needs)).withColumn("cell", cell)
    others = parts.select(F.col("row").alias("other_row"), F.col("role").alias("other_role"), F.col("place").alias("other_place"),
                          F.explode(F.array(cell - 1, cell, cell + 1)).alias("other_cell"))
    near = weak.join(others, (F.col("row") == F.col("other_row")) & (F.col("cell") == F.col("other_cell"))
                     & (F.abs(F.col("place") - F.col("other_place")) <= SCOPE_CHARS))
    roles = near.groupBy("row", "kind", "role", "start", "stop").agg(F.collect_set("other_role").alias("near"))
    complete = [(F.col("kind") == kind) & (F.size(F.array_except(F.array(*map(F.lit, wanted)), "near")) == 0)
                for kind, wanted in needs.items()]
    return roles.where(complete[0] | complete[1] | complete[2]).drop("near")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key and ``spans``, an array of (start, stop, kind) by start, then kind as listed.

    Positions count characters.  Null and empty texts have no spans.  Repeated
    rows and null keys are scanned row by row; other columns are not read.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    scans = staged(docs.select(F.col(f"`{key}`").alias("id"), body.alias("body")).select(
        "id", F.monotonically_increasing_id().alias("row"), *(match_lengths(F.col("body"), p).alias(p.kind) for p in PARTS)),
        "secret-matches")
    parts = staged(found_parts(scans), "secret-parts")
    kept = parts.where(F.col("kind").isin(*BASE_KINDS)).unionByName(supported_parts(parts))
    order = F.array_position(F.array(*(F.lit(p.kind) for p in PARTS)), F.col("kind"))
    spans = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "stop", "kind"))).alias("spans"))
    named = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(s["start"], s["stop"], s["kind"]))
    return scans.select("id", "row").join(spans, "row", "left").select(F.col("id").alias(key), named.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans written as kind:start:stop, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def without_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span replaced by ``mark``.

    Overlapping spans become one mark.  A column n_chars is brought up to date.
    Rows are told apart by their text as well, so keys may be missing or repeated.
    """
    given, body = [F.col(f"`{c}`") for c in docs.columns], F.col(f"`{text}`").cast("string")
    rows = docs.select(F.struct(*given).alias("doc"), body.alias("body"),
                       F.struct(F.col(f"`{key}`").alias("key"), F.xxhash64(body).alias("hash"), F.hash(body).alias("other_hash")).alias("row_key"))
    found = find_secrets(rows, "row_key", "body").where(F.size("spans") > 0).groupBy("row_key").agg(F.max("spans").alias("spans"))
    spans = found.select(F.col("row_key").alias("found_key"), F.inline("spans"))
    before = Window.partitionBy("found_key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (spans.withColumn("covered", F.max("stop").over(before)).where("covered is null or stop > covered")
            .withColumn("joined", F.coalesce(F.col("start") <= F.col("covered"), F.lit(False))))
    cuts = gaps.groupBy("found_key").agg(F.sort_array(F.collect_list(F.struct("start", "stop", "joined"))).alias("cuts"))
    cuts = staged(cuts, "secret-cuts")
    pieces = F.transform("cuts", lambda c, i: F.when(c["joined"], F.lit("")).otherwise(F.concat(
        F.substring("body", F.coalesce(F.get("cuts", i - 1)["stop"], F.lit(0)).cast("int") + 1,
                    (c["start"] - F.coalesce(F.get("cuts", i - 1)["stop"], F.lit(0))).cast("int")), F.lit(mark))))
    tail = F.substring("body", F.element_at("cuts", -1)["stop"].cast("int") + 1, F.length("body"))
    joined = rows.join(cuts, F.col("row_key").eqNullSafe(F.col("found_key")), "left").withColumn("clean", F.concat(F.array_join(pieces, ""), tail))
    changed = {text: F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return joined.select(*(
        (F.when(F.col("cuts").isNotNull(), changed[c]).otherwise(F.col("doc")[c]) if c in changed else F.col("doc")[c]).alias(c)
        for c in docs.columns))
