"""Finding personal data by its form, and more of it by the wording around it (after Riloff and Jones, 1999).

The seeds are well-formed identifiers, and the values that a text assigns to a label such as "password". The one or two
words before or after a string are its patterns, which makes a graph of patterns and instances. Patterns whose instances
are mostly known identifiers vouch for their other instances, and those count towards further patterns. Everything is
computed with built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.groups import join_groups
from wearline.llm.identifiers import (
    CANDIDATE_FORMAT,
    IDENTIFIER_FORMATS,
    IdentifierFormat,
    extract_labelled_values,
)
from wearline.llm.matching import bind_once, matches
from wearline.llm.stop_words import STOP_WORDS
from wearline.operators.skew import broadcast_if_small
from wearline.sources.folders import materialize

DISCOVERED_KIND = "identifier"

_STOP_WORD_PATTERN = f"^(?:{'|'.join(sorted(STOP_WORDS))})$"


@dataclass(frozen=True)
class BootstrapSettings:
    """When a pattern is trusted, and how far trust spreads.

    A pattern needs `min_support` distinct known instances. Its confidence is the summed confidence of its instances
    over their number plus one, and must reach `min_confidence`. Seeds have confidence 1, and a new instance gets that
    of its best pattern. A pattern's words must not all be stop words, and must stand next to a possible identifier in
    `min_specificity` of all their occurrences, which rules out wording that stands next to everything.

    A value assigned to one of the `seed_labels` is a seed if it has `min_seed_chars`. Shorter ones, such as 123456,
    have too many other uses to be marked wherever they occur.
    """

    min_support: int = 3
    min_confidence: float = 0.4
    min_specificity: float = 0.1
    iterations: int = 3
    seed_labels: tuple[str, ...] = (
        "password",
        "passwd",
        "secret",
        "token",
        "api key",
        "access key",
        "iban",
    )
    min_seed_chars: int = 12


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\p{L}++"), 0)


def _extract_mentions(kind: str | None, form: IdentifierFormat) -> Column:
    """The valid matches of a form in `text`, each with its kind."""
    valid = F.filter(
        matches(F.col("text"), form.pattern),
        lambda match: form.is_valid(match["value"]),
    )
    labelled = F.transform(
        valid, lambda match: match.withField("kind", F.lit(kind).cast("string"))
    )
    return F.when(F.col("text").rlike(form.clue), labelled).otherwise(F.array())


def _context_patterns() -> Column:
    """The patterns of a mention: the `cue` words nearest to it, and on which `side` of it they stand."""

    def nearest(side: str) -> Column:
        def pattern(words: Column, count: int) -> Column:
            cue = F.slice(words, -count if side == "before" else 1, count)
            is_telling = (F.size(words) >= count) & F.exists(
                cue, lambda word: ~word.rlike(_STOP_WORD_PATTERN)
            )
            return F.when(
                is_telling,
                F.struct(
                    F.lit(side).alias("side"), F.array_join(cue, " ").alias("cue")
                ),
            )

        return bind_once(
            _words(F.lower(side)),
            lambda words: F.array(pattern(words, 1), pattern(words, 2)),
        )

    return F.array_compact(F.concat(nearest("before"), nearest("after")))


def _count_cues(documents: DataFrame, cues: DataFrame, cue_count: int) -> DataFrame:
    """How often each cue occurs anywhere in the corpus."""
    words = documents.select(_words(F.lower("text")).alias("words"))
    pairs = words.select(
        F.inline(
            F.arrays_zip(
                "words", F.slice("words", 2, F.size("words")).alias("following")
            )
        )
    )
    grams = pairs.selectExpr("stack(2, words, concat(words, ' ', following)) AS cue")
    small_cues = broadcast_if_small(cues, cue_count)
    if small_cues is cues:
        return grams.groupBy("cue").count().join(cues.distinct(), "cue")
    return grams.join(small_cues, "cue", "left_semi").groupBy("cue").count()


def _build_pattern_graph(
    documents: DataFrame, found: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """The distinct edges (pattern, value) of the patterns that are specific and have enough instances."""
    mentions = found.select(F.inline(F.concat("formed", "candidates")))
    uses = mentions.select(
        "value", "kind", F.explode(_context_patterns()).alias("pattern")
    )
    # A well-formed identifier is usually found again as a candidate, which is the same use.
    use_count = F.greatest(F.count("kind"), F.count_if(F.isnull("kind")))
    edges = materialize(uses.groupBy("pattern", "value").agg(use_count.alias("uses")))
    patterns = edges.groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("uses").alias("uses")
    )
    patterns = materialize(
        patterns.filter(F.col("instances") >= settings.min_support).select(
            "*", "pattern.cue"
        )
    )
    specific = patterns.join(
        _count_cues(documents, patterns.select("cue"), patterns.count()), "cue"
    )
    specific = materialize(
        specific.filter(
            F.col("uses") >= settings.min_specificity * F.col("count")
        ).select("pattern")
    )
    return materialize(
        edges.join(
            broadcast_if_small(specific, specific.count()), "pattern", "left_semi"
        ).drop("uses")
    )


def bootstrap_from_seeds(
    graph: DataFrame,
    seeds: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """The seed values and all that they lead to over edges (pattern, value): value, confidence and iteration."""
    known = materialize(
        seeds.select(
            "value", F.lit(1.0).alias("confidence"), F.lit(0).alias("iteration")
        ).distinct()
    )
    for iteration in range(1, settings.iterations + 1):
        edges = graph.join(known, "value", "left")
        trust = F.sum("confidence") / (F.count("*") + 1)
        is_trusted = (F.count("confidence") >= settings.min_support) & (
            trust >= settings.min_confidence
        )
        scores = edges.groupBy("pattern").agg(
            F.when(is_trusted, trust).alias("trust"), F.count("*").alias("instances")
        )
        vouched = join_groups(
            edges.filter("confidence IS NULL"),
            materialize(scores),
            "pattern",
            "instances",
        )
        new = materialize(
            vouched.filter("trust IS NOT NULL")
            .groupBy("value")
            .agg(F.max("trust").alias("confidence"))
        )
        if new.isEmpty():
            break
        known = known.union(new.withColumn("iteration", F.lit(iteration)))
    return known


def find_personal_data(
    documents: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    extra_seeds: DataFrame | None = None,
) -> DataFrame:
    """For each row of (doc_id, text): doc_id and `spans`, an array of (kind, start, end, confidence).

    Spans are in code points with an exclusive end. They are ordered by kind (email, ip, card, phone, identifier), then
    by start. The first four kinds are found by form, and may overlap one another. An identifier is any mention, clear
    of those, of a value that the patterns discovered or of another seed. `extra_seeds` lists more in a column `value`.

    A null or empty text has no spans. Every row gives one row, and copies of a text add no support to a pattern.
    """
    formed = F.concat(
        *(_extract_mentions(kind, form) for kind, form in IDENTIFIER_FORMATS.items())
    ).alias("formed")
    row = F.monotonically_increasing_id().alias("row")
    candidates = _extract_mentions(None, CANDIDATE_FORMAT).alias("candidates")
    assigned = extract_labelled_values(
        "text", settings.seed_labels, settings.min_seed_chars
    ).alias("assigned")
    found = materialize(documents.select(row, "doc_id", formed, candidates, assigned))
    formed_values = found.select(F.explode("formed.value").alias("value"))
    seeds = formed_values.union(found.select(F.explode("assigned")))
    if extra_seeds is not None:
        seeds = seeds.union(extra_seeds.select("value"))
    known = bootstrap_from_seeds(
        _build_pattern_graph(documents, found, settings), seeds, settings
    )
    others = materialize(known.join(formed_values.distinct(), "value", "left_anti"))

    mentions = found.select("row", F.inline("candidates")).join(
        broadcast_if_small(others, others.count()), "value"
    )
    span = F.struct(F.lit(DISCOVERED_KIND).alias("kind"), "start", "end", "confidence")
    discovered = mentions.groupBy("row").agg(
        F.array_sort(F.collect_list(span)).alias("discovered")
    )

    def certain(match: Column) -> Column:
        return F.struct(
            *(match[name].alias(name) for name in ("kind", "start", "end")),
            F.lit(1.0).alias("confidence"),
        )

    def is_clear(new: Column) -> Column:
        return ~F.exists(
            "formed",
            lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"]),
        )

    rows = found.select(
        "row", "doc_id", F.transform("formed", certain).alias("formed")
    ).join(discovered, "row", "left")
    added = F.filter(F.coalesce("discovered", F.array()), is_clear)
    return rows.select("doc_id", F.concat("formed", added).alias("spans"))
