"""On-disk storage for a corpus's token ids, with Re-Pair compression and random access.

A store is a directory of two Parquet tables, so Spark's writers handle commits and task failures.

- ``shards`` has one row per range of documents in id order: their ids and token counts, and the
  grammar of their tokens (see ``grammar``), with rules, expansion lengths and symbols bit-packed.
- ``index`` holds each shard's ``start`` offset in the global token stream. It is written last, so a
  store that has an index is complete.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.llm import corpus
from lakemetrics.llm.arrays import (
    Batches,
    sizes_to_offsets,
    map_batches,
    chunk_by_size,
    to_binary,
)
from lakemetrics.llm.grammar import Grammar, pack_bits, unpack_bits
from lakemetrics.llm.tokenizing import END_OF_DOCUMENT, ID_TYPE, broadcast_encoder
from lakemetrics.operators.joins import join_lookup
from lakemetrics.sources.scratch import new_scratch_folder

SHARD_TOKENS = 500_000

_SHARD_SCHEMA = (
    "part int, first_doc_id bigint, last_doc_id bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_tokens binary, first_rule bigint, rules binary, rule_lengths binary, symbols binary"
)
_INDEX_SCHEMA = "first_doc_id bigint, start bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``, on any file system that Spark can access."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        end_id: int = END_OF_DOCUMENT,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Write each document's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

        An existing store is never overwritten. Null text is treated as empty, and documents are
        never truncated or split across shards. Rows with a null id are dropped, the rest are
        deduplicated (see ``deduplicate_by_id``), and other columns are ignored. Empty input gives
        an empty store.
        """
        encoder = broadcast_encoder(self.spark, tokenizer_path, end_id)

        def compress(batch: pa.RecordBatch) -> Batches:
            ids, offsets = encoder().encode(batch["text"])
            for chunk in chunk_by_size(np.diff(offsets), shard_tokens):
                doc_offsets = offsets[chunk.start : chunk.stop + 1]
                yield _build_shard(
                    batch[chunk],
                    ids[doc_offsets[0] : doc_offsets[-1]],
                    np.diff(doc_offsets),
                )

        ordered = corpus.select_id_and_text(corpus.deduplicate_by_id(docs)).orderBy(
            "doc_id"
        )
        shards = map_batches(
            ordered.withColumn("part", F.spark_partition_id()), compress, _SHARD_SCHEMA
        )
        shards.write.parquet(f"{self.path}/shards", compression="none")
        _build_index(self._table("shards", _SHARD_SCHEMA)).write.parquet(
            f"{self.path}/index"
        )

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) per document, optionally filtered to ``doc_ids``.

        ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit
        integers. Only the requested documents' symbols are decoded, and unknown ids are skipped.
        """
        shards = self._table("shards", _SHARD_SCHEMA)
        if doc_ids is not None:
            shards = shards.filter(_shard_contains_any(doc_ids))
        starts = self._table("index", _INDEX_SCHEMA).select("first_doc_id", "start")

        def decode(batches: Batches) -> Batches:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield from _decode_documents(
                        batch.slice(row, 1).to_pylist()[0], doc_ids
                    )

        return join_lookup(shards, starts, ["first_doc_id"]).mapInArrow(
            decode, _DOCUMENT_SCHEMA
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


def stored_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a new store, and read back each one's offset and checksum."""
    store = TokenStore(spark, new_scratch_folder(spark, "tokens"))
    store.write(corpus.read_table(spark, data_dir, "documents"))
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _build_shard(
    docs: pa.RecordBatch, ids: np.ndarray, token_counts: np.ndarray
) -> pa.RecordBatch:
    grammar = Grammar.compress(ids)
    return pa.record_batch(
        {
            "part": docs["part"][:1],
            "first_doc_id": docs["doc_id"][:1],
            "last_doc_id": docs["doc_id"][-1:],
            "n_tokens": [len(ids)],
            "doc_ids": [docs["doc_id"].to_numpy()],
            "doc_tokens": [pack_bits(token_counts)],
            "first_rule": [grammar.first_rule],
            "rules": [pack_bits(grammar.rules)],
            "rule_lengths": [pack_bits(grammar.rule_lengths)],
            "symbols": [pack_bits(grammar.symbols)],
        }
    )


def _build_index(shards: DataFrame) -> DataFrame:
    """Compute shard offsets from running totals within each sorted partition and across the few partitions."""
    n_tokens = F.col("n_tokens")
    totals = (
        shards.groupBy("part")
        .agg(F.sum(n_tokens).alias("n_tokens"))
        .toArrow()
        .sort_by("part")
    )
    offsets = {
        "part": totals["part"],
        "before": sizes_to_offsets(np.asarray(totals["n_tokens"]))[:-1],
    }
    part_offsets = shards.sparkSession.createDataFrame(pa.table(offsets))
    running_total = F.sum(n_tokens).over(
        Window.partitionBy("part").orderBy("first_doc_id")
    )
    start = (F.col("before") + running_total - n_tokens).alias("start")
    return shards.join(F.broadcast(part_offsets), "part").select(
        "first_doc_id", start, n_tokens
    )


def _shard_contains_any(doc_ids: Sequence[int]) -> Column:
    """Match shards containing any of ``doc_ids``. The range check lets Parquet skip row groups."""
    if not doc_ids:
        return F.lit(False)
    in_range = (F.col("first_doc_id") <= max(doc_ids)) & (
        F.col("last_doc_id") >= min(doc_ids)
    )
    return in_range & F.arrays_overlap("doc_ids", corpus.array_literal(doc_ids))


def _decode_documents(
    shard: dict, requested_ids: Sequence[int] | None
) -> Iterator[pa.RecordBatch]:
    grammar = Grammar(
        shard["first_rule"],
        unpack_bits(shard["rules"]).reshape(-1, 2),
        unpack_bits(shard["rule_lengths"]),
        unpack_bits(shard["symbols"]),
    )
    doc_ids = np.array(shard["doc_ids"])
    offsets = sizes_to_offsets(unpack_bits(shard["doc_tokens"]))
    if requested_ids is None:
        doc_ranges = [(0, len(doc_ids))]
    else:
        doc_ranges = [
            (i, i + 1) for i in np.flatnonzero(np.isin(doc_ids, requested_ids))
        ]
    for start, end in doc_ranges:
        doc_offsets = offsets[start : end + 1]
        ids = grammar.expand(doc_offsets[0], doc_offsets[-1]).astype(
            ID_TYPE, copy=False
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": shard["start"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": to_binary(ids, doc_offsets - doc_offsets[0]),
            }
        )
