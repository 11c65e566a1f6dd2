"""Detect personal data (PII) with regular expressions and bootstrapped context patterns.

Validated email addresses, IP addresses, card numbers and phone numbers serve as seeds. The words
around them form context patterns that also match other identifiers. Patterns and identifiers are
scored alternately (Agichtein and Gravano, DL 2000): a pattern has high confidence if its
identifiers are mostly of one kind, and an identifier inherits the confidence of its best pattern.
For example, "call us on" generalizes from international phone numbers to other formats.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.documents import (
    LETTER_PATTERN,
    bind,
    count_matches,
    with_document_key,
    split_words,
)
from tastegrid.plans.joins import HotKeys, lookup_join
from tastegrid.plans.scratch import Scratch, materialize

CONTEXT_CHARS = 48
MIN_IDENTIFIER_CHARS = 6


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return count_matches(value, "[0-9]").between(16, 19) & (checksum % 10 == 0)


# Regex and validator for each PII kind. Lookbehinds and possessive quantifiers do not change the
# matches; they keep matching linear and avoid stack overflows on long runs of letters or digits.
SEED_DETECTORS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: count_matches(value, "[0-9]").between(8, 15),
    ),
}
PII_KINDS = tuple(SEED_DETECTORS)

# Candidate identifier: a token containing a digit or an at sign, plus any trailing digit groups.
IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9@_.%+-])(?=[\p{L}_.%+-]*+[0-9@])[\p{L}0-9@_.%+-]*[\p{L}0-9]"
    r"(?:(?<=[0-9])[\x20()]{1,2}[0-9](?:[.-]?[0-9])*+)*+"
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a context pattern.

    A pattern's confidence is the fraction of its distinct identifiers that match its kind.
    Identifiers of other kinds count fully against it, and unclassified ones are weighted by
    ``unknown_weight``. It must reach ``min_confidence`` and match at least ``min_support``
    identifiers of its kind.
    """

    min_confidence: float = 0.75
    min_support: int = 5
    unknown_weight: float = 0.25


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted in ``PII_KINDS`` order, then by start.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive), ``learned`` and
    ``confidence``. Seeds are the leftmost matches of each kind that pass validation, and seeds of
    different kinds may overlap. Learned spans never overlap another span. Null or empty text has no
    spans. Duplicate rows are preserved, and repeating an identifier does not increase confidence.
    """
    return _spans_by_key(docs, settings).select("key.doc_id", "spans")


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each PII span in ``text`` with ``<kind>``, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the first. Text without spans is unchanged.
    """
    detected = materialize(
        _spans_by_key(docs, settings).filter(F.size("spans") > 0).distinct()
    )
    ranges = F.expr(
        "transform(spans, s -> struct(s.start AS start, s.end AS end, s.kind AS kind))"
    )
    redacted = bind(
        F.sort_array(ranges),
        lambda spans: bind(
            F.split("text", ""), lambda characters: _redact_spans(characters, spans)
        ),
    )
    text = F.when(F.isnull("spans"), F.col("row.text")).otherwise(redacted)
    joined = with_document_key(docs).join(detected, "key", "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _redact_spans(characters: Column, spans: Column) -> Column:
    def substring(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(characters, start + 1, end - start), "")

    def build_redacted_text(running_max_ends: Column) -> Column:
        def redact_span(span: Column, i: Column) -> Column:
            cursor = F.zeroifnull(F.get(running_max_ends, i - 1))
            tag = F.format_string("<%s>", span["kind"])
            return F.when(
                span["start"] >= cursor, F.concat(substring(cursor, span["start"]), tag)
            )

        suffix = substring(F.array_max(running_max_ends), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    return bind(_prefix_scan(F.greatest, spans["end"]), build_redacted_text)


def _spans_by_key(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    scanned = materialize(
        with_document_key(docs).select(
            "key", _extract_mentions(F.col("text")).alias("mentions")
        )
    )
    with Scratch(docs.sparkSession) as scratch:
        mentions = scratch.table(
            _drop_seed_overlaps(scanned.select("key", F.inline("mentions")))
        )
        identifiers = _bootstrap_identifiers(mentions, settings, scratch)
        learned_span = _build_span(
            F.struct("kind", "start", "end"), True, F.col("confidence")
        )
        learned = materialize(
            lookup_join(
                mentions.filter(F.isnull("kind")).drop("kind"),
                identifiers,
                "identifier",
            )
            .groupBy("key")
            .agg(F.collect_list(learned_span).alias("learned"))
        )
    seeds = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: _build_span(mention, False, F.lit(1.0)),
    )
    spans = F.transform(
        F.sort_array(F.concat(seeds, F.coalesce("learned", F.array()))),
        lambda span: span.withField("kind", F.lit(list(PII_KINDS))[span["kind"]]),
    )
    return scanned.join(learned, "key", "left").select("key", spans.alias("spans"))


def _build_span(mention: Column, learned: bool, confidence: Column) -> Column:
    fields = (mention[field].alias(field) for field in ("kind", "start", "end"))
    return F.struct(
        *fields, F.lit(learned).alias("learned"), confidence.alias("confidence")
    )


def _extract_mentions(text: Column) -> Column:
    """Extract seeds (``kind`` indexes ``PII_KINDS``) and candidate identifiers (null ``kind``)."""
    matches = [
        _matches(text, kind, *SEED_DETECTORS[name])
        for kind, name in enumerate(PII_KINDS)
    ]
    matches.append(
        _matches(
            text,
            None,
            IDENTIFIER_PATTERN,
            lambda v: F.length(v) >= MIN_IDENTIFIER_CHARS,
        )
    )
    return F.when(text.rlike("[0-9@]"), F.concat(*matches)).otherwise(F.array())


def _matches(
    text: Column, kind: int | None, regex: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return validated regex matches, deriving offsets from the lengths of matches and gaps."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            mention = F.struct(
                F.lit(kind).cast("int").alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.xxhash64(F.lower(values[i])).alias("identifier"),
                _context_pattern_hashes(gaps[i], gaps[i + 1]).alias("patterns"),
            )
            return F.when(is_valid(values[i]), mention)

        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.filter(
            F.transform(_prefix_scan(add, strides), build_mention),
            lambda m: m.isNotNull(),
        )

    return bind(
        F.regexp_extract_all(text, F.lit(regex), 0),
        lambda values: bind(
            F.when(F.size(values) > 0, F.split(text, regex)),
            lambda gaps: locate_matches(values, gaps),
        ),
    )


def _prefix_scan(
    combine: Callable[[Column, Column], Column], numbers: Column
) -> Column:
    """Compute running sums or maxima by doubling in O(n log n); appending would be O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(levels, values, scan_step)

    return bind(numbers, scan)


def _context_pattern_hashes(gap_before: Column, gap_after: Column) -> Column:
    """Hash four contexts: the previous word, the previous two, one on each side, the next two."""

    def hash_context(context: Column) -> Column:
        before = [F.get(context["before"], i) for i in (0, 1)]
        after = [F.get(context["after"], i) for i in (0, 1)]
        templates = (before[:1], before, [before[0], after[0]], after)
        hashes = (
            F.when(
                F.concat(*tokens).rlike(LETTER_PATTERN),
                F.xxhash64(F.lit(template_id), *tokens),
            )
            for template_id, tokens in enumerate(templates)
        )
        return F.filter(F.array(*hashes), lambda pattern: pattern.isNotNull())

    max_chars = F.lit(CONTEXT_CHARS)
    before = F.reverse(split_words(F.lower(F.right(gap_before, max_chars)))).alias(
        "before"
    )
    return bind(
        F.struct(
            before, split_words(F.lower(F.left(gap_after, max_chars))).alias("after")
        ),
        hash_context,
    )


def _drop_seed_overlaps(mentions: DataFrame) -> DataFrame:
    """Deduplicate mentions and drop candidate identifiers that overlap a seed."""
    is_seed = F.isnotnull("kind")
    doc_window = Window.partitionBy("key")
    seed_end = F.max(F.when(is_seed, F.col("end"))).over(doc_window.orderBy("start"))
    seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (seed_end > F.col("start")) | (seed_start < F.col("end")), F.lit(False)
    )
    return (
        mentions.distinct()
        .withColumn("apart", is_seed | ~overlaps)
        .filter("apart")
        .drop("apart")
    )


def _bootstrap_identifiers(
    mentions: DataFrame, settings: BootstrapSettings, scratch: Scratch
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each seed or learned ``identifier``."""
    edges = scratch.table(
        mentions.select("identifier", F.explode("patterns").alias("pattern")).distinct()
    )
    hot_keys = HotKeys(edges, "identifier", "pattern")
    seeds = mentions.filter(F.isnotnull("kind")).selectExpr(
        "identifier", "kind", "1D AS confidence"
    )
    known = scratch.table(_select_best_kind(seeds))
    # Pattern confidence can drop and cause cycles, so stop on any earlier state, not just the last.
    seen = set()
    while (state := _identifier_checksum(known)) not in seen:
        seen.add(state)
        patterns = _trusted_patterns(
            lookup_join(edges, known, "identifier", "left", hot_keys), settings
        )
        candidates = lookup_join(edges, patterns, "pattern", hot=hot_keys).select(
            seeds.columns
        )
        previous = known
        known = scratch.table(_select_best_kind(seeds.union(candidates)))
        scratch.release(previous)
    return known


def _identifier_checksum(known: DataFrame) -> tuple[int, int | None]:
    """Return the row count and an order-independent checksum of the (identifier, kind) pairs."""
    return tuple(
        known.agg(F.count("*"), F.bit_xor(F.xxhash64("identifier", "kind"))).first()
    )


def _select_best_kind(candidates: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return candidates.groupBy("identifier").agg(best).select("identifier", "best.*")


def _trusted_patterns(edges: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Score and filter patterns. Edges carry the identifier's kind and confidence, if known."""
    kind_stats = (
        F.struct(
            F.sum(F.when(F.col("kind") == kind, F.col("confidence"))).alias("mass"),
            F.count_if(F.col("kind") == kind).alias("support"),
            F.lit(kind).alias("kind"),
        )
        for kind in range(len(PII_KINDS))
    )
    total_confidence = F.sum("confidence")
    # Smooth with one negative pseudocount so low-support patterns cannot reach full confidence.
    evidence = (
        total_confidence
        + settings.unknown_weight * (F.count("*") - total_confidence)
        + 1
    )
    return (
        edges.groupBy("pattern")
        .agg(F.greatest(*kind_stats).alias("best"), evidence.alias("evidence"))
        .filter(F.col("best.support") >= settings.min_support)
        .selectExpr("pattern", "best.kind", "best.mass / evidence AS confidence")
        .filter(F.col("confidence") >= settings.min_confidence)
    )
