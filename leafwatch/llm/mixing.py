"""Mixing overlapping sources to target weights.

A document may belong to several sources.  Documents are added up by membership pattern, and the
tokens of each pattern are routed to the sources' quotas at the lowest cost.  Every further pass
over a document costs more than the one before, so that nothing is repeated while something unseen
is left.  Seeded hashes then select the documents that make up each pattern's amount.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which the documents of a pattern and size class are dealt by their hash.
PARTS = 64
NONE = object()  # null is a source


def targets_by_weight(sizes: dict, weights: list[float], share: float, most: float) -> dict:
    """Each source's target: ``share`` of all tokens, by weight, but ``most`` times its size at most.

    ``weights`` repeat over the sources in the order of ``sizes``.  What a source can't take is
    shared among the others by weight.
    """
    weight = {source: weights[k % len(weights)] for k, source in enumerate(sizes)}
    left, targets = share * sum(sizes.values()), {}
    while len(targets) < len(sizes):
        each = left / sum(w for s, w in weight.items() if s not in targets)
        full = [s for s in sizes if s not in targets and weight[s] * each >= most * sizes[s]]
        for source in full or [s for s in sizes if s not in targets]:
            targets[source] = most * sizes[source] if full else weight[source] * each
            left -= targets[source]
    return targets


def route(amounts: dict[tuple, int], quotas: dict, passes: int) -> dict[tuple, int]:
    """How many tokens each membership pattern gives: a flow of least cost.

    Only the arcs into the patterns cost anything, more for each pass.  So the cheapest flow opens
    one pass after the other and fills up the quotas along augmenting paths each time.
    """
    flow: dict[tuple, dict] = {pattern: defaultdict(int) for pattern in amounts}
    givers: dict = defaultdict(set)  # patterns that give to a source
    open_quota, given = {s: round(q) for s, q in quotas.items()}, dict.fromkeys(amounts, 0)
    for turn in range(1, passes + 1):
        for pattern in amounts:
            while spare := turn * amounts[pattern] - given[pattern]:
                came, waiting, end = {pattern: NONE}, deque([pattern]), NONE
                while waiting and end is NONE:
                    at = waiting.popleft()
                    for source in at:
                        if ("source", source) in came:
                            continue
                        came["source", source] = at
                        if open_quota[source]:
                            end = source
                            break
                        for other in givers[source]:
                            if other not in came:
                                came[other] = source
                                waiting.append(other)
                if end is NONE:
                    break
                steps, source = [], end  # back along the path: (pattern, gets, loses)
                while source is not NONE:
                    at = came["source", source]
                    steps.append((at, source, came[at]))
                    source = came[at]
                amount = min([spare, open_quota[end], *(flow[at][loses] for at, _, loses in steps[:-1])])
                for at, gets, loses in steps:
                    flow[at][gets] += amount
                    givers[gets].add(at)
                    if at != pattern:
                        flow[at][loses] -= amount
                        if not flow[at][loses]:
                            givers[loses].discard(at)
                open_quota[end] -= amount
                given[pattern] += amount
    return given


def cuts(parts: dict[int, dict[int, int]], amount: int) -> list[tuple[int, int, int]]:
    """(size class, full passes, parts that get one more) so that about ``amount`` tokens are taken.

    ``parts`` has the tokens by size class and part.  Each class gives its share; what it misses
    or exceeds is left to the classes of smaller documents, so the last error is a small one.
    """
    total = sum(sum(tokens.values()) for tokens in parts.values())
    passes, rest = divmod(amount, total) if total else (0, 0)
    chosen, error = [], 0.0
    for size_class in sorted(parts, reverse=True):
        tokens = parts[size_class]
        wanted = rest * sum(tokens.values()) / total + error if total else 0
        sums = [0]
        for part in range(PARTS):
            sums.append(sums[-1] + tokens.get(part, 0))
        cut = min(range(PARTS + 1), key=lambda k: abs(sums[k] - wanted))
        chosen.append((size_class, passes, cut))
        error = wanted - sums[cut]
    return chosen


def mix(docs: DataFrame, sources: Column, choose_targets: Callable[[dict], dict], passes: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes every row of ``docs``, so that sources come near their targets.

    ``sources`` is an array of the sources that a document belongs to (null counts as a source);
    ``choose_targets`` makes their targets from their sizes, in words, sorted with null last.
    Returns every row as ``row``, with size (words; null texts have none), copies (0 to
    ``passes``) and shares (source, size and target of each of its sources).  Reruns choose alike.
    Rows with equal doc_id, size and sources are taken or left together.

    The driver gets sums by pattern, size class and hash: their number depends on how many
    different memberships there are, not on the documents.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(row, size.alias("size"), F.array_sort(F.array_distinct(sources)).alias("sources"))
    part = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "size"), F.lit(PARTS)).cast("int")
    rows = (rows.withColumn("size_class", F.floor(F.log2(F.col("size") + 1.0)).cast("int"))
            .withColumn("part", part))
    amounts: dict[tuple, dict] = defaultdict(lambda: defaultdict(dict))
    for r in rows.groupBy("sources", "size_class", "part").agg(F.sum("size").alias("tokens")).collect():
        amounts[tuple(r.sources)][r.size_class][r.part] = r.tokens
    totals = {p: sum(sum(t.values()) for t in parts.values()) for p, parts in amounts.items()}
    names = sorted({s for pattern in totals for s in pattern}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(t for p, t in totals.items() if s in p) for s in names}
    targets = choose_targets(sizes) if sizes else {}
    given = route(totals, targets, passes)
    plan = [(list(pattern), size_class, full, cut,
             [(s, sizes[s], float(targets[s])) for s in pattern])
            for pattern, parts in amounts.items() for size_class, full, cut in cuts(parts, given[pattern])]
    chosen = docs.sparkSession.createDataFrame(
        plan, "of array<string>, class int, full int, cut int, "
              "shares array<struct<source:string,size:long,target:double>>")
    same = (F.col("sources") == F.col("of")) & (F.col("size_class") == F.col("class"))
    return (rows.join(chosen, same).select(
        "row", "size", (F.col("full") + (F.col("part") < F.col("cut")).cast("int")).alias("copies"), "shares"))


def mixed(docs: DataFrame, sources: Column, choose_targets: Callable[[dict], dict], passes: int = 2, seed: int = 0) -> DataFrame:
    """The rows of the mix itself: those of ``docs``, each as often as it is taken."""
    taken = mix(docs, sources, choose_targets, passes, seed)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
