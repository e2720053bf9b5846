"""Finding credentials in text, including weak ones that only count beside their other parts.

Some secrets show by themselves: an assignment to a name like ``password``, an access key id, a
long hexadecimal run. Others look like any long token, user name or address. Such weak candidates
are reported only when their complementary parts stand nearby: a token or a user name needs the
other one within ``SCOPE`` characters, an endpoint needs both. Distances count from the nearer end of
a part, so a long token has the same reach on both sides.

The parts are tied by an interval join. Both ends of every part fall into cells of ``SCOPE`` characters of
its document; per cell and role only the first and last position are kept, which is all that a
part in the same or a neighbouring cell needs in order to know whether a partner is in reach. A
text with thousands of parts therefore joins in proportion to its parts, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.keys import KEY_COLUMNS, document_key

SCOPE = 300
ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
#: kind: (pattern, role, pattern that a whole match must also satisfy). Strong kinds first.
STRONG = {
    "assign": (rf"(?i)(password|passwd|secret|token|api_?key){ASSIGNED}([A-Za-z0-9+/_.=-]+)", "secret",
               rf"(?i)^(password|passwd|secret|token|api_?key){ASSIGNED}[A-Za-z0-9+/_.=-]{{6,}}$"),
    "access": (r"AKIA[A-Z0-9]{16,}", "identity", None),
    "hex": (r"[0-9a-f]{24,}", "secret", None),
}
TOKEN = "[A-Za-z0-9+/_-]"
WEAK = {
    "key": (rf"(?<!{TOKEN})(?={TOKEN}*[0-9])(?={TOKEN}*[A-Z])(?={TOKEN}*[a-z]){TOKEN}{{20,}}(?!{TOKEN})",
            "secret", None),
    "user": (rf"(?i)\b(?:client_id|account|username|user|login){ASSIGNED}[\w.@-]{{3,}}", "identity", None),
    "endpoint": (r"(?i)\b(?:https?|ftp|ssh|amqp|redis|mysql|mongodb|postgres(?:ql)?)://[^\s\"'<>]+", "endpoint", None),
}
KINDS = [*STRONG, *WEAK]
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sum or maximum of an array of numbers from 0 up.

    Each pass combines every number with the one 1, 2, 4, ... places before it, so the work grows with
    the length times its logarithm. Appending to an array in a fold would copy it for every element.
    """
    def one_pass(sums: Column, k: Column) -> Column:
        shifted = F.concat(F.array_repeat(F.lit(0), F.pow(F.lit(2), k).cast("int")), sums)
        return F.zip_with(sums, F.slice(shifted, F.lit(1), F.size(sums)), lambda a, b: combine(a, b))

    passes = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(passes, values, one_pass)


def _spans(text: Column, kind: str) -> Column:
    """Places of a kind in code points, end exclusive, in order of their start.

    The text between matches comes from splitting at the pattern; the lengths of both add up to
    the positions.
    """
    pattern, _, whole = (STRONG | WEAK)[kind]
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                     F.transform(F.split(text, pattern), lambda piece: F.length(piece)).alias("gaps"))

    def span(end: Column, match: Column) -> Column:
        place = F.struct((end - F.length(match)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.when(match.rlike(whole), place) if whole else place

    def place_all(p: Column) -> Column:
        steps = F.zip_with(F.slice(p["gaps"], F.lit(1), F.size(p["found"])), p["found"], lambda gap, m: gap + F.length(m))
        return F.array_compact(F.zip_with(_running(steps, lambda a, b: a + b), p["found"], span))

    return F.when(text.rlike(pattern), _let(parts, place_all).cast(SPAN)).otherwise(F.array().cast(SPAN))


def _linked(parts: DataFrame) -> DataFrame:
    """Weak parts with their partners in reach, as (key, linked spans)."""
    roles = F.array(*(F.lit((STRONG | WEAK)[k][1]) for k in KINDS))
    placed = (parts.select(*KEY_COLUMNS, F.explode("_parts").alias("_part")).distinct()
              .withColumn("_at", F.explode(F.array("_part.start", "_part.end")))
              .withColumn("_role", F.get(roles, F.col("_part.kind")))
              .withColumn("_cell", F.floor(F.col("_at") / SCOPE)))
    held = placed.groupBy(*KEY_COLUMNS, "_cell", F.col("_role").alias("_other")).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    weak = placed.where(F.col("_part.kind") >= len(STRONG)).withColumnRenamed("_cell", "_own")
    reach = weak.withColumn("_cell", F.explode(F.array(*(F.col("_own") + i for i in (-1, 0, 1)))))
    near = (F.col("_other") != F.col("_role")) & F.when(
        F.col("_cell") == F.col("_own"), True).when(
        F.col("_cell") < F.col("_own"), F.col("_at") - F.col("_last") <= SCOPE).otherwise(
        F.col("_first") - F.col("_at") <= SCOPE)
    partners = (reach.join(held, [*KEY_COLUMNS, "_cell"]).where(near)
                .groupBy(*KEY_COLUMNS, "_part", "_role")
                .agg(F.max(F.col("_other") == "secret").alias("_secret"),
                     F.max(F.col("_other") == "identity").alias("_identity")))
    complete = (F.when(F.col("_role") == "secret", F.col("_identity"))
                .when(F.col("_role") == "identity", F.col("_secret"))
                .otherwise(F.col("_secret") & F.col("_identity")))
    return partners.where(complete).groupBy(*KEY_COLUMNS).agg(F.collect_list("_part").alias("_links"))


def find_credentials(documents: DataFrame) -> DataFrame:
    """(row, spans) for every document: ``row`` is a struct of all its columns, ``spans`` an array
    of (start, kind, end) by start, then kind; ``kind`` indexes ``KINDS``.

    Strong kinds are always reported; weak ones when complete, unless a strong span covers them.
    Null and empty texts have no spans, equal rows have equal spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    weak = F.concat(*(_spans(text, kind) for kind in WEAK))
    strong = F.concat(*(_spans(text, kind) for kind in STRONG))
    # Only texts with a weak candidate and one more part take part in the join.
    parts = documents.select(*document_key(), weak.alias("_weak"), strong.alias("_strong")).where(
        (F.size("_weak") > 0) & (F.size("_weak") + F.size("_strong") > 1)).select(
        *KEY_COLUMNS, F.concat("_weak", "_strong").alias("_parts"))
    own = documents.select(F.struct("*").alias("row"), *document_key(), strong.alias("_strong"))
    joined = own.join(_linked(parts), KEY_COLUMNS, "left")

    def bare(spans: Column) -> Column:
        """Without weak spans inside strong ones. At an equal start, strong ones are sorted first."""
        reach = _running(F.transform(spans, lambda s: F.when(is_strong(s), s["end"]).otherwise(0)), F.greatest)
        return F.array_compact(F.zip_with(spans, reach, lambda s, r: F.when(is_strong(s) | (s["end"] > r), s)))

    return joined.select("row", F.when(F.col("_links").isNull(), F.array_sort("_strong")).otherwise(
        _let(F.array_sort(F.concat("_strong", "_links")), bare)).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def is_strong(span: Column) -> Column:
    return span["kind"] < len(STRONG)


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one.

    Pieces are cut from the text in UTF-32, where the place of a character is known without reading
    the text up to it.
    """
    def piece(wide: Column, start: Column, end: Column) -> Column:
        return F.decode(F.substring(wide, start * 4 + 1, (end - start) * 4), "UTF-32")

    def replace(p: Column) -> Column:
        ends = F.transform(p["spans"], lambda s: s["end"])
        reach = F.concat(F.array(F.lit(0)), _running(ends, F.greatest))
        return _let(F.struct(p["wide"].alias("wide"), p["spans"].alias("spans"), reach.alias("reach")), join)

    def join(p: Column) -> Column:
        pieces = F.zip_with(p["spans"], F.slice(p["reach"], F.lit(1), F.size(p["spans"])), lambda s, done: F.when(
            s["start"] >= done, F.concat(piece(p["wide"], done, s["start"]), F.lit(mark))).otherwise(""))
        rest = piece(p["wide"], F.element_at(p["reach"], -1), F.shiftright(F.length(p["wide"]), 2))
        return F.concat(F.array_join(pieces, ""), rest)

    parts = F.struct(F.encode(text, "UTF-32").alias("wide"), spans.alias("spans"))
    return F.when(F.size(spans) > 0, _let(parts, replace)).otherwise(text)


def redact_credentials(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with credentials in ``text`` replaced."""
    columns = [redact(F.col("row.text"), F.col("spans")).alias("text") if c == "text"
               else F.col("row")[c].alias(c) for c in documents.columns]
    return find_credentials(documents).select(*columns)
