"""Secrets in texts, found with column expressions only.

Three patterns name secrets by their form: values assigned to words such as "password", access
key ids, and long hexadecimal strings.  Any long string that none of these covers from end to end
is put to a battery of randomness tests under the alphabet its characters suggest.  Each test asks
how unlikely ordinary writing would come out so random: are the characters used evenly
(chi-squared), do letters and digits alternate often (runs), and is a character independent of the
one before (serial correlation)?
How many strings are reported is set by the Benjamini-Hochberg rule among strings of similar
length, since short ones tell less.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
OTHER = r"[A-Za-z0-9+/_-]{20,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Log-probability bins per power of ten, and the highest bin.
FINE, TOP = 20, 400
#: Values that are combined one by one, and characters of a text that are cut off together.
BLOCK, PIECE = 64, 4096


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """For each of ``values`` (0 or more) the combination of all before it, 0 for the first.

    Blocks are combined first, so the work for one value doesn't grow with the number before it.
    """
    def before(items: Column) -> Column:
        return F.transform(items, lambda _, k: F.aggregate(F.slice(items, 1, k), F.lit(0), combine))

    if not levels:
        return let(values, before)

    def joined(blocks: Column) -> Column:
        starts = running(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), combine)), combine, levels - 1)
        return F.flatten(F.zip_with(blocks, starts, lambda block, start: F.transform(
            before(block), lambda value: combine(start, value))))

    return let(values, lambda every: F.when(F.size(every) <= BLOCK, before(every)).otherwise(let(
        F.transform(F.sequence(F.lit(0), F.ceil((F.size(every) - 1) / BLOCK).cast("int")),
                    lambda k: F.slice(every, k * BLOCK + 1, F.lit(BLOCK))), joined)))


def matches(text: Column, pattern: str, kind: int) -> Column:
    """(start, kind, end, found) of the non-overlapping matches, in code points."""
    empty = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,found:string>>)")

    def spans(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["found"]))

        def span(pair: Column, at: Column) -> Column:
            start = at + F.length(pair["gap"])
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"),
                            (start + F.length(pair["found"])).alias("end"), pair["found"].alias("found"))

        return F.zip_with(pairs, running(lengths, lambda a, b: a + b), span)

    pairs = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.zip_with(
        found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
        lambda f, gap: F.struct(f.alias("found"), gap.alias("gap"))))
    return F.when(text.rlike(pattern), let(pairs, spans)).otherwise(empty)


def base_spans(text: Column) -> Column:
    """Spans of the three patterns, by start and kind."""
    assigned = F.filter(matches(text, ASSIGNED, 0), lambda s: F.length(
        F.regexp_extract(s["found"], ASSIGNED, 1)) >= 12)
    return F.array_sort(F.concat(assigned, matches(text, ACCESS_KEY, 1), matches(text, HEX, 2)))


def unlikeness(found: Column) -> Column:
    """-log10 of the probability that ordinary writing looks as random as ``found``."""
    n = F.length(found).cast("double")
    hexadecimal = found.rlike(r"^([0-9a-f]+|[0-9A-F]+)$")
    # The alphabet's size, and the chance that two characters of ordinary writing are equal.
    size = F.when(hexadecimal, 16).when(found.rlike("^[A-Z2-7]+$"), 32).otherwise(64)
    equal = F.when(hexadecimal, 0.11).otherwise(0.066)
    characters = F.split(found, "")
    squares = F.aggregate(
        F.array_distinct(characters), F.lit(0.0), lambda total, c: total + F.pow(
            (n - F.length(F.replace(found, c, F.lit("")))).cast("double"), F.lit(2.0)))
    excess = n * (size * equal - 1)
    even = (size - 1 + excess - (size * squares / n - n)) / F.sqrt(2 * (size - 1) + 4 * excess)
    changes = F.regexp_count(found, F.lit(r"[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+")) - 1
    runs = (changes - 0.15 * (n - 1)) / F.sqrt(0.1275 * (n - 1))
    codes = F.transform(characters, lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda total, c: total + (c - mean) * (c - mean))
    lagged = F.aggregate(
        F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)),
                   lambda a, b: (a - mean) * (b - mean)), F.lit(0.0), lambda total, c: total + c)
    serial = (0.3 - F.coalesce(F.try_divide(lagged, spread), F.lit(1.0))) * F.sqrt(n)
    z = (even + runs + serial) / F.sqrt(F.lit(3.0))
    # A close approximation of the normal distribution's upper tail.
    return F.log1p(F.exp(1.5976 * z + 0.07056 * F.pow(z, F.lit(3.0)))) / F.log(F.lit(10.0))


def length_band(span: Column) -> Column:
    """Lengths from one power of two to the next lie in one band."""
    return F.floor(F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def of_kind(spans: Column, kind: int) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def covered(span: Column, others: Column) -> Column:
    """Whether one of ``others``, which are in order and don't overlap, covers ``span`` from end to end.

    That can only be the last one that doesn't start later; it is found by halving.
    """
    def further(place: Column, step: Column) -> Column:
        there = F.get(others, place + step - 1)["start"]
        return F.when(F.coalesce(there <= span["start"], F.lit(False)), place + step).otherwise(place)

    last = F.aggregate(F.lit([1 << k for k in reversed(range(28))]), F.lit(0), further)
    return let(last, lambda k: F.coalesce(F.get(others, k - 1)["end"] >= span["end"], F.lit(False)))


def candidates(text: Column, base: Column) -> Column:
    """Long strings that no span of ``base`` covers from end to end: span, band, bin."""
    kinds = [of_kind(base, k) for k in range(3)]
    free = let(F.struct(*[k.alias(f"k{n}") for n, k in enumerate(kinds)]), lambda known: F.filter(
        matches(text, OTHER, 3), lambda s: ~(covered(s, known["k0"]) | covered(s, known["k1"]) | covered(s, known["k2"]))))
    return F.transform(free, lambda s: F.struct(
        s.alias("span"), length_band(s).alias("band"),
        F.least(F.floor(unlikeness(s["found"]) * FINE), F.lit(TOP)).cast("int").alias("bin")))


def least_bins(found: DataFrame, false_share: float) -> dict[int, int]:
    """For each length band the bin from which strings are reported.

    Benjamini-Hochberg over all candidates of the corpus: of those reported in a band, about
    ``false_share`` at most are expected to be ordinary writing.  Bins are counted in Spark;
    there are at most ``TOP`` + 1 for each of some thirty bands.
    """
    counts = (found.select(F.explode("candidates").alias("c")).groupBy("c.band", "c.bin").count())
    above = Window.partitionBy("band").orderBy(F.desc("bin"))
    passing = (counts.withColumn("rank", F.sum("count").over(above))
               .withColumn("all", F.sum("count").over(Window.partitionBy("band")))
               .where(F.pow(F.lit(10.0), -F.col("bin") / FINE) * F.col("all")
                      <= false_share * F.col("rank")))
    return {r.band: r.least for r in passing.groupBy("band").agg(F.min("bin").alias("least"))
            .collect()}


def secret_spans(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``base`` and ``spans``, arrays of start, kind, end, found.

    base holds the matches of the patterns, spans also the strings found by the tests; kind is a
    place in ``KINDS`` and ends are exclusive.  Null and empty texts have none.  Long texts are
    scanned whole; the work grows little faster than their length, however many secrets they hold.
    """
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
            .withColumn("base", base_spans(text))
            .withColumn("candidates", candidates(text, F.col("base"))))
    least = least_bins(rows, false_share)
    reported = F.expr("filter(candidates, c -> " + (" or ".join(
        f"(c.band = {band} and c.bin >= {at})" for band, at in sorted(least.items())) or "false") + ")")
    every = F.array_sort(F.concat("base", F.transform(reported, lambda c: c["span"])))
    return rows.select("row", "base", every.alias("spans"))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, mask: str = "[secret]", false_share: float = 0.01) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; nothing else changes."""
    text = F.col("row.text")
    end = F.greatest(F.length(text), F.lit(1))
    last = F.struct(end.alias("start"), end.alias("end"))

    def part(pieces: Column, start: Column, stop: Column) -> Column:
        """Characters ``start`` to ``stop``, looked up in the pieces that hold them."""
        first = F.floor(start / PIECE).cast("int")
        some = F.slice(pieces, first + 1, F.floor(stop / PIECE).cast("int") - first + 1)
        return F.substring(F.array_join(some, ""), start - first * PIECE + 1, stop - start)

    def kept(pieces: Column, spans: Column) -> Column:
        """What lies before each span and after the last; nothing where it overlaps one before."""
        ends = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return F.array_compact(F.zip_with(spans, ends, lambda s, done: F.when(
            s["start"] >= done, part(pieces, done, s["start"]))))

    spans = F.array_append(F.transform("spans", lambda s: F.struct(s["start"], s["end"])), last)
    clean = let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), lambda pieces: let(
        spans, lambda every: F.array_join(kept(pieces, every), mask)))
    found = secret_spans(docs, false_share)
    masked = F.when(F.size("spans") > 0, clean).otherwise(text)
    return found.select(*[masked.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
