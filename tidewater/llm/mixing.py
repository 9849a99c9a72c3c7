"""Rates that mix documents to wanted shares of tokens per domain.

A classifier learned from a labelled table gives every document a probability
for each domain, so a document can belong to several. Each document then gets a
rate of at least zero such that the expected tokens of each domain (rate x
tokens x probability, summed) match the wanted totals. The rates solve a least-
squares problem by projected gradient steps. A step needs one number per domain
from the whole corpus, so each is a map-side combined sum; documents with equal
probabilities have equal rates and are summed up once before.

Everything is a DataFrame expression, join or aggregation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scratch import materialize

MAX_LABELLED = 4_000
TELLING_WORDS = 96
MIN_LIFT = 3
MIN_EXAMPLES = 20
PRECISION = 100
MAX_STEPS = 40
TOLERANCE = 1e-3


@dataclass(frozen=True)
class DomainWords:
    """For each domain, the log-probability of a text with none of the telling
    words, and what each word found adds to it."""

    base: dict[str, float]
    gains: dict[str, dict[str, float]]


def _words(text: Column) -> Column:
    return F.split(F.lower(F.trim(F.translate(text, "\t\n\x0b\x0c\r.,;:", " " * 9))), " +")


def learn_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], max_labelled: int = MAX_LABELLED) -> DomainWords:
    """Naive Bayes model of ``labelled(doc_id, domain)`` on the words that tell
    the domains apart best. At most ``max_labelled`` labelled documents are
    used, chosen by a hash of their id. A domain with fewer than ``MIN_EXAMPLES`` of
    them can't be told apart and gets next to no probability."""
    sample = (
        labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains)).select("doc_id", "domain")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    texts = materialize(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("domain", F.array_distinct(_words(F.coalesce("text", F.lit("")))).alias("words")),
        "labelled",
    )
    sizes = {r.domain: r["count"] for r in texts.groupBy("domain").count().collect() if r["count"] >= MIN_EXAMPLES}
    total = sum(sizes.values())
    in_domain = [F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)]
    counts = texts.select("domain", F.explode("words").alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"), *in_domain)
    # Words several times as frequent in one domain as elsewhere, the most widespread first. The largest domain needs
    # none: a text without the marks of the others is most likely of it, and few others would make any word seem to mark it.
    largest = max(domains, key=lambda d: sizes.get(d, 0))
    surplus = [
        F.when(F.col(f"n{i}") * (total - sizes.get(d, 0) + 1) >= MIN_LIFT * (F.col("n") - F.col(f"n{i}") + 1) * (sizes.get(d, 0) + 1), F.col(f"n{i}") / (sizes.get(d, 0) + 1.0)).otherwise(0.0)
        for i, d in enumerate(domains) if d != largest and d in sizes
    ]
    telling = counts.withColumn("surplus", F.array_max(F.array(F.lit(0.0), *surplus))).where("n >= 3 and surplus > 0").orderBy(F.desc("surplus"), "word").limit(TELLING_WORDS).collect()
    base, gains = {}, {}
    for i, domain in enumerate(domains):
        size = sizes.get(domain, 0)
        shares = {r.word: (r[f"n{i}"] + 0.1) / (size + 0.2) if size else 0.5 for r in telling}
        base[domain] = math.log((size + 1) / (total + len(domains))) + sum(math.log(1 - p) for p in shares.values())
        gains[domain] = {w: math.log(p / (1 - p)) for w, p in shares.items()}
    return DomainWords(base, gains)


def domain_shares(text: Column, model: DomainWords) -> Column:
    """Tokens of a text and its probability of each domain, in whole hundredths."""
    domains, words = list(model.base), sorted(next(iter(model.gains.values()), {}))
    telling = F.array(*map(F.lit, words)).cast("array<string>")
    gains = {d: F.map_from_arrays(telling, F.array(*(F.lit(model.gains[d][w]) for w in words)).cast("array<double>")) for d in domains}

    def score(found: Column, domain: str) -> Column:
        return F.aggregate(found, F.lit(model.base[domain]), lambda total, word: total + F.coalesce(F.try_element_at(gains[domain], word), F.lit(0.0)))

    def shares(scores: Column) -> Column:
        weights = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
        total = F.aggregate(weights, F.lit(0.0), lambda t, w: t + w)
        return F.transform(weights, lambda w: F.round(w / total * PRECISION).cast("int"))

    counted = F.transform(
        F.array(_words(F.coalesce(text, F.lit("")))),
        lambda w: F.struct(F.size(F.filter(w, lambda x: x != "")).cast("long").alias("tokens"), F.array_intersect(w, telling).alias("found")),
    )
    scored = F.transform(counted, lambda c: F.struct(c["tokens"].alias("tokens"), F.array(*(score(c["found"], d) for d in domains)).alias("scores")))
    return F.transform(scored, lambda s: F.struct(s["tokens"].alias("tokens"), shares(s["scores"]).alias("shares")))[0]


def _rate(shares: Column, steps: list[list[float]]) -> Column:
    """The rate after some gradient steps, each followed by a cut at zero."""
    if not steps:
        return F.lit(1.0)
    pulls = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    pull = lambda step: F.aggregate(F.zip_with(shares, step, lambda p, g: p * g / PRECISION), F.lit(0.0), lambda t, x: t + x)
    return F.aggregate(pulls, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - pull(step)))


def solve_rates(cells: DataFrame, targets: list[float], max_repeats: float = 1.0) -> list[list[float]]:
    """Gradient steps that bring the expected tokens of the domains to the wanted
    shares, from ``cells(shares, tokens)``. The total is such that the domain
    with the largest share is taken as it is, once. No domain is asked for more
    than ``max_repeats`` times what the corpus holds of it."""
    k = len(targets)
    totals = lambda rate: [F.coalesce(F.sum(rate * F.col("tokens") * F.col("shares")[i] / PRECISION), F.lit(0.0)) for i in range(k)]
    held = list(cells.agg(*totals(F.lit(1.0))).first())
    main = targets.index(max(targets))
    size = held[main] / targets[main]
    if not size:
        return []
    wanted = [max(min(t * size, h * max_repeats), 1e-6 * size) for h, t in zip(held, targets, strict=True)]
    surplus = lambda totals: [(n - w) / w if h else 0.0 for n, w, h in zip(totals, wanted, held, strict=True)]
    pace = 1.0 / max(h / w for h, w in zip(held, wanted, strict=True))
    steps: list[list[float]] = []
    gaps = surplus(held)
    while len(steps) < MAX_STEPS and max(map(abs, gaps)) > TOLERANCE:
        steps.append([pace * g for g in gaps])
        gaps = surplus(list(cells.agg(*totals(_rate(F.col("shares"), steps))).first()))
    return steps


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], keep: list[str] | None = None, max_repeats: float = 1.0) -> DataFrame:
    """Sampling rates for the wanted shares of tokens per domain.

    ``labelled(doc_id, domain)`` names a domain of ``targets`` for some
    documents; ``targets`` holds the wanted share of each. Returns the columns
    ``keep`` of ``docs`` (all by default), ``tokens`` (words), ``shares``
    (hundredths per domain, in the order of ``targets``), ``rate`` (how often
    to take the document on average) and ``draw``, a repeatable number in
    [0, 1) from the text: taking the rows with ``draw < rate`` gives the mix
    without repeats, and equal texts are taken or left together. A NULL or
    empty text has no tokens. Columns of ``docs`` named as the results are
    replaced. A domain that the corpus holds too little of is taken whole, up to
    ``max_repeats`` times, and its share stays below the target.
    """
    model = learn_domains(docs, labelled, list(targets))
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("tokens", "shares", "rate", "draw")]
    scored = materialize(
        docs.select(
            F.struct(*kept).alias("row"), domain_shares(F.col("text"), model).alias("domains"),
            (F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 30)) / F.lit(float(1 << 30))).alias("draw"),
        ),
        "domains",
    )
    cells = materialize(scored.groupBy("domains.shares").agg(F.sum("domains.tokens").alias("tokens")), "mix")
    steps = solve_rates(cells, list(targets.values()), max_repeats)
    return scored.select("row.*", "domains.tokens", "domains.shares", _rate(F.col("domains.shares"), steps).alias("rate"), "draw")
