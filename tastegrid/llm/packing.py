"""Pack tokenized documents into training sequences with best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows and a remainder. Pieces
are packed in descending length order, each into the sequence with the least remaining capacity that
fits it (Ding et al., ICML 2024). They are first hash-partitioned into shards of a fixed expected
size, which share a length distribution and are packed independently. Token ids are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.documents import with_document_key
from tastegrid.llm.kernels.best_fit import pack_best_fit
from tastegrid.llm.kernels.tokens import TOKEN_DTYPE, tokenize_into_pieces
from tastegrid.plans.joins import HotKeys

WINDOW = 1024
DOCUMENTS_PER_SHARD = 4096
PIECES = "doc_id long, draw long, start long, length long, doc_tokens long, ids binary"
PLACES = "sequence_id long, offset long"


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str | Path, window: int = WINDOW, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of at most ``window`` tokens.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` (little-endian
    uint32), and the ``shard`` and ``draw`` used by :func:`pack_pieces`. Null or empty text yields
    only ``end_id``. Duplicate rows are each split and packed separately.
    """
    if window < 1:
        raise ValueError("window must be positive")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    keyed_docs = with_document_key(docs)
    n_shards = keyed_docs.count() // DOCUMENTS_PER_SHARD + 1
    salted_hash = F.xxhash64(
        "key", HotKeys(keyed_docs.select("doc_id"), "doc_id").salt("doc_id")
    )
    return (
        keyed_docs.select("doc_id", salted_hash.alias("draw"), "text")
        .mapInArrow(
            lambda batches: tokenize_into_pieces(
                batches, tokenizer_json.value, window, end_id
            ),
            PIECES,
        )
        .withColumn("shard", F.pmod(F.xxhash64("draw", "start"), F.lit(n_shards)))
    )


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Other columns pass through without leaving the JVM. Sequence ids are not consecutive. Ties in
    length are broken by ``draw``, so packing is deterministic across task retries.
    """

    def pack_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return pack_best_fit(batches, window)

    # Packing depends on earlier rows, so Spark must not drop the sort or push filters past the UDF.
    pack_udf = F.arrow_udf(pack_batches, PLACES).asNondeterministic()
    return (
        pieces.repartition("shard")
        .sortWithinPartitions("shard", F.desc("length"), "draw", "start")
        .withColumn("_place", pack_udf("shard", "length"))
        .select("*", "_place.*")
        .drop("shard", "draw", "_place")
    )


def assemble_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, piece ``doc_ids`` and ``offsets``, and ``ids`` per ``sequence_id``.

    Token ids are padded to ``window`` unless the token count is a power of two.
    """
    n_tokens = F.col("n_tokens")
    pieces = F.col("pieces")
    n_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window)
        * TOKEN_DTYPE.itemsize
    )
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
            F.rpad(ids, n_bytes.cast("int"), padding).alias("ids"),
        )
    )
