"""Personal identifiers in texts, by form and by learned context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. These seeds then teach lexical patterns: the two words in front of
an identifier, the one word in front of it, and the word behind it. Patterns and
identifiers make a two-sided graph, scored in turns. A pattern is as reliable as
the share of its distinct identifiers that are believed to be of one kind; an
identifier is believed as much as its patterns of one shape suggest together, by
the shape that suggests most, as the shapes of one place aren't independent.
Identifiers of unknown form beside reliable patterns are reported with the kind
of the most reliable one, and teach further patterns in their turn.

All work is done by Spark SQL expressions, joins and map-side combined sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scratch import materialize

# Possessive repeats and the look-behinds keep matching linear in the text's
# length; \G lets a match begin right after the one before.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
MARKS = {"email": "@", "ip": ".", "phone": "+"}
# Groups of digits joined by single blanks, brackets or dashes, or else one word with a digit.
GROUP = r"[0-9]++(?:[./-][0-9]++)*+"
GROUPS = rf"\(?+[A-Z]{{0,2}}+{GROUP}(?:(?:\)[ -]?+|[ -]\(?+|\(){GROUP}(?![A-Za-z@_]))++"
UNKNOWN = rf"(?<![A-Za-z0-9@_./+-])(?:{GROUPS}|(?=[A-Za-z@_./+-]*+[0-9])[A-Za-z0-9@_./+-]++)"
CONTEXT_CHARS = 48
PAGE = 256
SPANS = "array<struct<kind:string,start:int,stop:int,value:string>>"
ROUNDS = 5
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.9
MIN_DIGITS = 5


def _running(items: Column, item_type: str, value: Callable[[Column], Column], combine: Callable[[Column, Column], Column]) -> Column:
    """Array of ``(item, before)``, where ``before`` combines the values of all items in
    front, beginning with 0. Blocks as long as their number keep the copying of
    growing arrays small for texts with very many items."""

    def within(block: Column) -> Column:
        begin = F.struct(F.lit(0).alias("total"), F.array().cast(f"array<struct<item:{item_type},before:int>>").alias("out"))
        return F.aggregate(block, begin, lambda done, x: F.struct(
            combine(done["total"], value(x)).alias("total"),
            F.concat(done["out"], F.array(F.struct(x.alias("item"), done["total"].alias("before")))).alias("out"),
        ))

    def run(all_items: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(all_items))).cast("int"), F.lit(1))
        blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.size(all_items) / size).cast("int") - 1, F.lit(0))), lambda i: within(F.slice(all_items, i * size + 1, size)))
        begin = F.struct(F.lit(0).alias("total"), F.array().cast(f"array<struct<before:int,out:array<struct<item:{item_type},before:int>>>>").alias("out"))
        placed = F.aggregate(blocks, begin, lambda done, b: F.struct(
            combine(done["total"], b["total"]).alias("total"),
            F.concat(done["out"], F.array(F.struct(done["total"].alias("before"), b["out"].alias("out")))).alias("out"),
        ))["out"]
        return F.flatten(F.transform(placed, lambda b: F.transform(b["out"], lambda x: F.struct(x["item"].alias("item"), combine(b["before"], x["before"]).alias("before")))))

    return _with(items, run)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, kind: str | None) -> Column:
    """Leftmost non-overlapping matches with code-point positions, end exclusive."""
    parts = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    in_order = _with(parts, lambda p: F.filter(F.arrays_zip(p["between"], p["found"]), lambda x: x["found"].isNotNull()))
    placed = _running(in_order, "struct<between:string,found:string>", lambda x: F.length(x["between"]) + F.length(x["found"]), lambda a, b: a + b)

    def span(x: Column) -> Column:
        start = x["before"] + F.length(x["item"]["between"])
        return F.struct(F.lit(kind).cast("string").alias("kind"), start.alias("start"), (start + F.length(x["item"]["found"])).alias("stop"), x["item"]["found"].alias("value"))

    return F.transform(placed, span)


def _pages(text: Column) -> Column:
    """``text`` in pieces of ``PAGE`` characters, so that a place far behind is reached at once."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))


def _piece(pages: Column, start: Column, stop: Column) -> Column:
    """Characters ``start`` to ``stop`` (exclusive) of a text given as pages."""
    first = F.floor(start / PAGE).cast("int")
    near = F.array_join(F.slice(pages, first + 1, F.floor(stop / PAGE).cast("int") - first + 1), "")
    return F.when(stop > start, F.substring(near, start - first * PAGE + 1, stop - start)).otherwise("")


def _replaced(text: Column, spans: Column, new: Callable[[Column, Column], Column]) -> Column:
    """``text`` with spans replaced by ``new(span, before)``, where ``before`` is the end of
    all spans that begin earlier."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    placed = _running(by_place, "struct<start:int,stop:int,kind:string>", lambda s: s["stop"], F.greatest)

    def build(pages: Column) -> Column:
        parts = F.transform(placed, lambda x: F.concat(_piece(pages, x["before"], x["item"]["start"]), new(x["item"], x["before"])))
        return F.concat(F.array_join(parts, ""), _piece(pages, F.array_max(F.transform(spans, lambda s: s["stop"])), F.length(text)))

    return F.when(F.size(spans) > 0, _with(_pages(text), build)).otherwise(text)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def add(total: Column, i: Column, digits: Column) -> Column:
        doubled = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    sums = F.transform(F.array(_digits(value)), lambda d: F.aggregate(F.sequence(F.lit(1), F.length(d)), F.lit(0), lambda t, i: add(t, i, d)))
    return sums[0] % 10 == 0


def _is_ip(value: Column) -> Column:
    plain = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return F.forall(plain, lambda p: F.when(F.length(p) > 3, False).otherwise(F.concat(F.lit("0"), p).cast("int") <= 255))


VALID = {
    "email": lambda value: F.lit(True),
    "ip": _is_ip,
    "card": _passes_luhn,
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _only(spans: Column, valid: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda s: valid(s["value"]))


def identifiers_by_form(text: Column) -> Column:
    """Valid e-mail, IP, card and phone spans, in that order and then by place."""
    found = []
    for kind, pattern in FORMS.items():
        worth = F.contains(text, F.lit(MARKS[kind])) if kind in MARKS else F.lit(True)
        worth = worth if kind == "email" else worth & text.rlike("[0-9]")
        spans = _only(matches(text, pattern, kind), VALID[kind])
        found.append(F.when(worth, spans).otherwise(F.array().cast(SPANS)))
    return F.concat(*found)


def _covered(text: Column, spans: Column) -> Column:
    """``text`` with the characters of ``spans`` replaced by as many ``@``, so
    that numbers beside them aren't taken for a part of them."""
    return _replaced(text, spans, lambda s, before: F.repeat(F.lit("@"), s["stop"] - F.greatest(s["start"], before)))


def _unknown(text: Column, known: Column) -> Column:
    """Spans outside the ``known`` ones that may be identifiers of unknown form."""
    found = F.filter(matches(_covered(text, known), UNKNOWN, None), lambda s: F.length(_digits(s["value"])) >= MIN_DIGITS)
    # A match that touches a known span holds all of it, as a row of @ in place of its characters.
    apart = _with(_pages(text), lambda pages: F.filter(found, lambda s: s["value"] == _piece(pages, s["start"], s["stop"])))
    return F.when(text.rlike("[0-9]{2}"), apart).otherwise(F.array().cast(SPANS))


def _with_contexts(text: Column, spans: Column) -> Column:
    """Spans with the patterns around them in lower case. The first character
    tells the shape: ``2`` or ``1`` words in front, or ``+`` for the word behind."""

    def contexts(pages: Column, span: Column) -> Column:
        before = _piece(pages, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"])
        behind = _piece(pages, span["stop"], span["stop"] + CONTEXT_CHARS)
        found = F.array(
            F.concat(F.lit("2"), F.regexp_extract(before, r"(?:^|\s)(\S+\s+\S+)\s*$", 1)),
            F.concat(F.lit("1"), F.regexp_extract(before, r"(?:^|\s)(\S+)\s*$", 1)),
            F.concat(F.lit("+"), F.regexp_extract(behind, r"^\s*(\S+)", 1)),
        )
        return F.transform(F.filter(found, lambda c: F.length(c) > 1), F.lower)

    def add(pages: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "stop", "value")), contexts(pages, s).alias("contexts")))

    return _with(_pages(F.when(F.size(spans) > 0, text).otherwise("")), add)


def reliable_patterns(seen: DataFrame) -> DataFrame:
    """Reliable contexts with the kind they announce and their confidence, from ``seen(context,
    value, kind)`` with a NULL kind for identifiers of unknown form.

    A context takes part once ``MIN_SEEDS`` of its identifiers are known or believed with
    ``MIN_CONFIDENCE``. So identifiers found in one round teach further patterns in the next.
    """
    graph = materialize(seen.groupBy("context", "value").agg(F.max("kind").alias("kind")), "contexts")
    followers = graph.groupBy("context").agg(F.count("*").alias("followers"))
    seeds = graph.where("kind is not null").select("context", "value", "kind", F.lit(1.0).alias("belief"))
    unknown = graph.where("kind is null").select("context", "value")
    believed = seeds
    for turn in range(ROUNDS):
        taught = believed.groupBy("context", "kind").agg(F.sum("belief").alias("belief"), F.count_if(F.col("belief") >= MIN_CONFIDENCE).alias("seeds"))
        patterns = taught.where(f"seeds >= {MIN_SEEDS}").join(followers, "context").select("context", "kind", (F.col("belief") / F.col("followers")).alias("confidence"))
        patterns = materialize(patterns, "patterns")
        if turn == ROUNDS - 1 or patterns.isEmpty():
            break
        doubt = F.sum(F.log(1.0 - 0.999 * F.col("confidence")))
        shapes = unknown.join(patterns, "context").groupBy("value", "kind", F.substring("context", 1, 1).alias("shape")).agg((1.0 - F.exp(doubt)).alias("suggested"))
        values = shapes.groupBy("value", "kind").agg(F.max("suggested").alias("belief"))
        believed = seeds.unionByName(unknown.join(values, "value"))
    return patterns.where(f"confidence >= {MIN_CONFIDENCE}")


def find_identifiers(docs: DataFrame, text_col: str = "text", spans_col: str = "spans", by_form_col: str = "by_form", keep: list[str] | None = None) -> DataFrame:
    """Personal identifiers of every whole text.

    Returns the columns ``keep`` of ``docs`` (all by default) with two arrays of
    ``(kind, start, stop, value)``: ``by_form_col`` has what the four forms
    match, ``spans_col`` that and what reliable contexts add, ordered by kind
    (email, ip, card, phone) and place. Positions count code points, ends are
    exclusive. A NULL or empty text has none. Repeated rows stay repeated; the
    same identifier beside the same words counts once as evidence. Columns of
    ``docs`` with the names of the results are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in (spans_col, by_form_col)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.struct(*kept).alias("row"), text.alias("text"), identifiers_by_form(text).alias("known"))
    table = materialize(
        found.withColumn("free", _unknown(F.col("text"), F.col("known")))
        .select("row", F.monotonically_increasing_id().alias("place"), _with_contexts(F.col("text"), F.concat("known", "free")).alias("found")),
        "identifiers",
    )
    each = table.select("place", F.explode("found").alias("f")).select("place", "f.*")
    beside = each.withColumn("context", F.explode("contexts")).drop("contexts")
    patterns = reliable_patterns(beside).select("context", F.col("kind").alias("new_kind"), "confidence")
    added = (
        beside.where("kind is null").join(patterns, "context")
        .groupBy("place", "start", "stop", "value").agg(F.max_by("new_kind", F.struct("confidence", "new_kind")).alias("kind"))
        .groupBy("place").agg(F.collect_list(F.struct("kind", "start", "stop", "value")).alias("added"))
    )
    by_form = F.transform(F.filter("found", lambda s: s["kind"].isNotNull()), lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "stop", "value"))))
    both = F.concat(F.col(by_form_col), F.coalesce("added", F.array().cast(SPANS)))
    order = F.array(*map(F.lit, FORMS))
    ranked = F.array_sort(F.transform(both, lambda s: F.struct(F.array_position(order, s["kind"]).alias("order"), s["start"].alias("start"), s.alias("span"))))
    return (
        table.join(added, "place", "left").withColumn(by_form_col, by_form)
        .select("row.*", by_form_col, F.transform(ranked, lambda s: s["span"]).alias(spans_col))
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping
    spans, the first is named and all are covered."""
    name = lambda s, before: F.when(s["start"] >= before, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
    return _replaced(text, spans, name)
