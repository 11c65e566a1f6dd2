"""Remove boilerplate lines, including those that differ in names, dates and other fields.

Lines are parsed with a fixed-depth tree, as in the Drain log parser (He, Zhu, Zheng and Lyu, ICWS
2017): tokens with digits are masked, and the token count and leading tokens determine the leaf.
Within a leaf, tokens that are rare at their position become wildcards. This uses aggregate counts
rather than incremental merging, so the result is independent of row order and leaves can be any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.documents import (
    LETTER_PATTERN,
    bind,
    min_id_key,
    with_document_key,
    split_words,
)
from tastegrid.plans.joins import HotKeys, lookup_join
from tastegrid.plans.scratch import Scratch, materialize
from tastegrid.plans.units import compute_num_tasks

WILDCARD = "<*>"
TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
TOKEN_WITH_LETTER = r"[^\p{L}]*+\p{L}\S*+"
# Shingles for this much text use less than 100 MB in a join.
COMPARED_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for extracting line templates and classifying them as recurring.

    A template is recurring if it matches a line in at least ``min_documents`` distinct texts. Exact
    duplicate texts count once, since removing their lines would empty every copy. A template keeps
    the ``leading_tokens``, a ``similarity`` fraction of all tokens, and at least ``min_constants``
    tokens. Fewer constant tokens suffice if proportionally more texts contain them: by default,
    three tokens in nine texts.

    A line with at least ``distinctive_words`` words, excluding those with digits, rarely repeats by
    chance, so it only needs to appear in two unrelated texts. Texts are unrelated if at most half
    of the shorter text's three-word shingles occur in the longer one.

    Near-duplicates count as distinct texts, so with enough of them all their shared lines become
    recurring and their content is lost from the corpus. ``spare_originals`` prevents this: a text
    keeps the recurring lines that appear in no document with a smaller id, provided they make up
    more than half of its bytes. Identical texts get the same result.
    """

    min_documents: int = 5
    leading_tokens: int = 3
    similarity: float = 0.6
    min_constants: int = 5
    spare_originals: bool = False
    distinctive_words: int = 4

    def __post_init__(self):
        token_counts = self.leading_tokens, self.min_constants, self.distinctive_words
        if self.min_documents < 2 or min(token_counts) < 1:
            raise ValueError(
                "min_documents must be 2 or more, and the token counts 1 or more"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")


def remove_template_lines(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove lines that match a recurring template.

    Returns ``doc_id``, the cleaned ``text``, ``n_lines`` and ``n_dropped_lines`` for every input
    row, including duplicates. Lines are split on ``\\n``, and the remaining ones keep their content
    and order. Blank lines are never removed. A null text stays null and has zero lines. A text with
    all of its lines removed becomes an empty string.
    """
    n_lines = F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0))
    n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0))
    return _with_dropped_lines(docs, settings).select(
        "doc_id",
        _remaining_text().alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        n_dropped.cast("bigint").alias("n_dropped_lines"),
    )


def strip_boilerplate(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Clean ``text`` as in :func:`remove_template_lines`, preserving all rows and other columns."""
    cleaned = _with_dropped_lines(docs, settings).select(
        "row", _remaining_text().alias("remaining")
    )
    row = F.col("row").withField("text", F.col("remaining"))
    return cleaned.select(row.alias("row")).select("row.*")


def find_recurring_templates(
    docs: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return each ``template`` whose lines would be removed, with its ``n_documents`` count."""
    with Scratch(docs.sparkSession) as scratch:
        _, templates = _mine_templates(with_document_key(docs), settings, scratch)
        return materialize(templates.select("template", "n_documents"))


def _with_dropped_lines(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the keyed documents with ``dropped``, the line numbers to remove, or null."""
    keyed_docs = with_document_key(docs)
    with Scratch(docs.sparkSession) as scratch:
        lines, templates = _mine_templates(keyed_docs, settings, scratch)
        lines = lookup_join(
            lines, templates.select("template_id"), "template_id", "semi"
        )
        if settings.spare_originals:
            dropped = _dropped_lines_except_first(lines, scratch)
        else:
            dropped = lines.groupBy("key").agg(
                F.collect_set("line_no").alias("dropped")
            )
        return keyed_docs.join(materialize(dropped), "key", "left")


def _dropped_lines_except_first(
    recurring_lines: DataFrame, scratch: Scratch
) -> DataFrame:
    """Collect the ``dropped`` line numbers of each text, preserving original content.

    A text keeps the lines whose template occurs in it first if they exceed half of its bytes.
    """
    lines = scratch.table(
        recurring_lines.select(
            "key", "text_bytes", "line_no", "line_bytes", "template_id"
        ).distinct()
    )
    first_docs = scratch.table(
        lines.groupBy("template_id").agg(min_id_key().alias("first"))
    )
    is_first = F.col("key.text_hash") == F.col("first.text_hash")
    line_no = F.col("line_no")
    is_original = 2 * F.sum(F.when(is_first, F.col("line_bytes"))) > F.max("text_bytes")
    duplicate_lines = F.collect_set(F.when(~is_first, line_no))
    dropped = F.when(is_original, duplicate_lines).otherwise(F.collect_set(line_no))
    return (
        lookup_join(lines, first_docs, "template_id")
        .groupBy("key")
        .agg(dropped.alias("dropped"))
    )


def _remaining_text() -> Column:
    def rebuild_text(lines: Column) -> Column:
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")
        )
        return F.array_join(
            F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("row.text")
    return F.when(F.isnull("dropped"), text).otherwise(
        bind(F.split(text, "\n"), rebuild_text)
    )


def _mine_templates(
    keyed_docs: DataFrame, settings: TemplateSettings, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the lines that match any template, and the recurring templates."""
    n_documents = F.count_distinct("text_hash").alias("n_documents")
    is_frequent = F.col("n_documents") >= settings.min_documents

    lines = _assign_lines_to_leaves(keyed_docs, settings.leading_tokens)
    min_words_pattern = f"^(?:{TOKEN_WITH_LETTER}){{{settings.distinctive_words}}}"
    distinctive = F.when(
        F.col("line").rlike(min_words_pattern), F.col("variant")
    ).alias("variant")
    occurrences = scratch.table(
        lines.select("leaf", "text_hash", "text_bytes", distinctive)
    )
    shared_variants = scratch.table(
        _find_rare_shared_variants(
            occurrences, keyed_docs, settings.min_documents, scratch
        )
    )

    # Any other recurring template must be in a leaf with at least min_documents distinct texts.
    candidate_leaves = (
        occurrences.groupBy("leaf").agg(n_documents).filter(is_frequent).select("leaf")
    )
    candidate_leaves = scratch.table(
        candidate_leaves.union(shared_variants.select("leaf")).distinct()
    )
    lines = scratch.table(
        lookup_join(
            lines, candidate_leaves, "leaf", "semi", HotKeys(occurrences, "leaf")
        )
    )

    variants = scratch.table(lines.groupBy("variant", "leaf", "line").agg(n_documents))
    templates = scratch.table(_derive_templates(variants, settings))
    parsed_lines = scratch.table(
        lookup_join(lines.drop("leaf", "line"), templates, "variant")
    )
    frequent_templates = scratch.table(
        parsed_lines.groupBy("template_id", "template")
        .agg(n_documents)
        .filter(is_frequent)
    )

    # A shared line that matches no frequent template becomes its own template.
    matched = lookup_join(
        templates, frequent_templates.select("template_id"), "template_id", "semi"
    )
    unmatched = scratch.table(
        shared_variants.select("variant").join(matched, "variant", "anti")
    )
    template_cols = {"template_id": F.col("variant"), "template": F.col("line")}
    rare_lines = (
        lookup_join(lines, unmatched, "variant", "semi")
        .withColumns(template_cols)
        .select(parsed_lines.columns)
    )
    rare_templates = rare_lines.groupBy("template_id", "template").agg(n_documents)
    return parsed_lines.union(rare_lines), frequent_templates.union(rare_templates)


def _find_rare_shared_variants(
    occurrences: DataFrame, keyed_docs: DataFrame, min_documents: int, scratch: Scratch
) -> DataFrame:
    """Return the ``variant`` and ``leaf`` of rare lines shared by at least two unrelated texts.

    A line is rare if it occurs in fewer than ``min_documents`` distinct texts.
    """
    distinctive_lines = occurrences.filter(F.isnotnull("variant"))
    n_texts = F.count_distinct("text_hash").alias("n_texts")
    rare_variants = (
        distinctive_lines.groupBy("variant")
        .agg(n_texts)
        .filter(F.col("n_texts") < min_documents)
    )
    rare_variants = scratch.table(rare_variants.filter("n_texts > 1").select("variant"))
    hashes_by_size = F.sort_array(F.collect_set(F.struct("text_bytes", "text_hash")))[
        "text_hash"
    ]
    pairs = scratch.table(
        lookup_join(distinctive_lines, rare_variants, "variant", "semi")
        .groupBy("variant", "leaf")
        .agg(hashes_by_size.alias("texts"))
        .select("*", F.posexplode("texts").alias("at", "shorter"))
        .withColumn(
            "longer", F.explode(F.slice("texts", F.col("at") + 2, F.size("texts")))
        )
        .drop("texts", "at")
    )
    related = _filter_overlapping_pairs(
        pairs.select("shorter", "longer").distinct(), keyed_docs, scratch
    )
    return (
        pairs.join(related, ["shorter", "longer"], "anti")
        .select("variant", "leaf")
        .distinct()
    )


def _filter_overlapping_pairs(
    pairs: DataFrame, keyed_docs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep text hash pairs where ``longer`` contains more than half the shingles of ``shorter``.

    Shingles are larger than their source text, so the texts of each pair are co-partitioned first
    and shingled after the shuffle.
    """

    def hash_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - 3, F.lit(0)))
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(tokens, start + 1, 3))
        )

    text_hash = F.explode(F.array("shorter", "longer")).alias("text_hash")
    pair_members = scratch.table(pairs.select(text_hash, "longer").distinct())
    texts = scratch.table(
        keyed_docs.select("key.text_hash", "text")
        .join(
            scratch.table(pair_members.select("text_hash").distinct()),
            "text_hash",
            "semi",
        )
        .dropDuplicates(["text_hash"])
        .join(pair_members, "text_hash")
        .withColumn("text_bytes", F.octet_length("text"))
    )
    total_bytes, max_bytes = texts.agg(F.sum("text_bytes"), F.max("text_bytes")).first()
    n_tasks = compute_num_tasks(
        texts.sparkSession, total_bytes or 0, COMPARED_BYTES_PER_TASK
    )

    def explode_shingles(df: DataFrame) -> DataFrame:
        shingles = F.array_distinct(bind(split_words(F.col("text")), hash_shingles))
        return (
            df.withColumn("task", F.pmod("longer", F.lit(n_tasks)).cast("int"))
            .repartitionById(n_tasks, "task")
            .withColumn("shingles", shingles)
            .withColumn("n_shingles", F.size("shingles"))
            .selectExpr(
                "*", "text_hash AS shorter", "explode_outer(shingles) AS shingle"
            )
        )

    # A hash join is faster, but only a sort-merge join can spill the shingles of a very large text.
    join_hint = (
        "shuffle_hash" if (max_bytes or 0) <= COMPARED_BYTES_PER_TASK else "merge"
    )
    join_keys = ["shingle", "longer", "task"]
    longer_shingles = explode_shingles(texts.filter("text_hash = longer")).select(
        join_keys
    )
    return (
        explode_shingles(texts.filter("text_hash != longer"))
        .join(longer_shingles.hint(join_hint), join_keys, "semi")
        .groupBy("task", "shorter", "longer", "n_shingles")
        .count()
        .filter(2 * F.col("count") > F.col("n_shingles"))
    )


def _assign_lines_to_leaves(keyed_docs: DataFrame, leading_tokens: int) -> DataFrame:
    line, tokens = F.col("line"), F.col("tokens")
    # Numeric-only lines are data. Leave them unmasked so they only match the same numbers.
    masked = bind(
        F.regexp_replace(line, TOKEN_WITH_DIGIT, WILDCARD),
        lambda masked: F.when(masked.rlike(LETTER_PATTERN), masked).otherwise(line),
    )
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    return (
        keyed_docs.withColumn("text_bytes", F.octet_length("text"))
        .select("key", "text_bytes", numbered_lines)
        .filter(line.rlike(r"\S"))
        .withColumn(
            "tokens", split_words(F.when(line.rlike("[0-9]"), masked).otherwise(line))
        )
        .select(
            "key",
            "key.text_hash",
            "text_bytes",
            "line_no",
            F.octet_length(line).alias("line_bytes"),
            F.xxhash64(F.size(tokens), F.slice(tokens, 1, leading_tokens)).alias(
                "leaf"
            ),
            F.array_join(tokens, " ").alias("line"),
        )
        .withColumn("variant", F.xxhash64(line))
    )


def _derive_templates(variants: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Derive a template for each distinct line that has enough frequent tokens."""
    fields = variants.select(
        "variant",
        "leaf",
        "n_documents",
        F.posexplode(F.split("line", " ")).alias("place", "token"),
    ).withColumn("field", F.xxhash64("leaf", "place", "token"))
    supports = (
        fields.groupBy("field")
        .agg(F.sum("n_documents").alias("support"))
        .filter(F.col("support") >= settings.min_documents)
    )
    tokens = F.col("tokens")
    n_tokens = F.size("tokens")
    n_similar = F.ceil(settings.similarity * n_tokens)
    n_constants = F.least(
        F.greatest(n_similar, F.lit(settings.min_constants)), n_tokens
    )
    sorted_supports = F.sort_array(tokens["support"], asc=False)
    is_frequent = (
        n_similar * sorted_supports[n_similar - 1]
        >= settings.min_constants * settings.min_documents
    )
    # Support of the line's constant tokens. Tokens with at most half this support become wildcards.
    constant_support = sorted_supports[
        F.when(is_frequent, n_similar).otherwise(n_constants) - 1
    ]

    def mask_if_rare(entry: Column) -> Column:
        return F.when(2 * entry["support"] > F.col("level"), entry["token"]).otherwise(
            WILDCARD
        )

    return (
        lookup_join(fields, supports, "field", "left")
        .groupBy("variant")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token", "support"))).alias(
                "tokens"
            )
        )
        .select(
            "variant",
            "tokens",
            F.explode(F.array_compact(F.array(constant_support))).alias("level"),
        )
        .select(
            "variant",
            F.array_join(F.transform(tokens, mask_if_rare), " ").alias("template"),
        )
        .withColumn("template_id", F.xxhash64("template"))
    )
