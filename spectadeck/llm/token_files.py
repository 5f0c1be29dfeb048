"""Token id storage: fixed-size blocks, transposed into byte planes and compressed with zstandard.

A folder stores one token stream in three Parquet tables. Parquet is only the container, which
lets Spark commit the files on any filesystem and retry tasks after an executor failure.

- `chunks`: the compressed `planes` of one block, keyed by `shard` and `offset` within the shard.
  Only a shard's last block can be partial. `documents` lists the documents that overlap the block,
  each with its relative start offset, `place`, which is negative if it began in an earlier block.
- `chunk_index`: each chunk's `start` in the stream, its `n_ids`, `n_bytes` and `file`.
- `document_index`: each document's `start` in the stream and its `n_tokens`.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, make_valid_utf8, spark_partition_id

from spectadeck.llm.arrays import to_binary_array, to_list_array
from spectadeck.llm.corpus import (
    select_document_texts,
    lean_jobs,
    exclusive_running_sum,
    count_text_bytes,
)
from spectadeck.llm.encoding import worker_encoder
from spectadeck.llm.planes import compress_planes, decompress_planes
from spectadeck.llm.tasks import (
    Columns,
    map_partitions,
    split_batches,
    iter_rows,
    estimate_task_count,
)
from spectadeck.sources.paths import StoragePath
from spectadeck.sources.scratch import ScratchDir

BLOCK_IDS = 1 << 16
SHARD_TEXT_BYTES = 1 << 25

# Document ids, their token counts, and their token ids that have not been written yet.
_Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]

_CHUNK_SCHEMA = """offset long, n_ids long, n_bytes long,
    documents array<struct<doc_id: long, place: long, n_tokens: long>>, planes array<binary>"""
_SCHEMAS = {
    "chunks": f"shard int, {_CHUNK_SCHEMA}",
    "chunk_index": "shard int, offset long, start long, n_ids long, n_bytes long, file string",
    "document_index": "doc_id long, start long, n_tokens long",
}
_PARTS_SCHEMA = "doc_id long, offset long, is_whole boolean, ids binary"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int = 0,
    order_by: Sequence[str] = (),
    block_ids: int = BLOCK_IDS,
    shard_bytes: int = SHARD_TEXT_BYTES,
) -> TokenFiles:
    """Tokenize each text, append `eos_id`, and write the ids to `folder`, which must be new.

    Documents are sorted by `order_by`, nulls first, and then by `doc_id`. A null or empty text
    produces only the EOS token. Rows with a null id are dropped, and rows that share an id are
    treated as one document. Empty input produces empty files. Special tokens that appear literally
    in a text are encoded as their own ids.
    """
    spark = docs.sparkSession
    sort_keys = [col(name).alias(f"key_{i}") for i, name in enumerate(order_by)]
    texts = select_document_texts(docs, *sort_keys)
    sort_cols = [*texts.columns[2:], "doc_id"]
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode(batch: pa.RecordBatch) -> _Encoded:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, offsets = worker_encoder(tokenizer_bc.value).encode(batch["text"])
        return (
            batch["doc_id"].to_numpy(),
            np.diff(offsets) + 1,
            np.insert(ids, offsets[1:], eos_id),
        )

    shards = (
        texts.repartitionByRange(
            estimate_task_count(spark, count_text_bytes(texts), shard_bytes), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", make_valid_utf8("text").alias("text"))
    )
    chunks = map_partitions(
        shards,
        lambda batches: _iter_chunks(map(encode, split_batches(batches)), block_ids),
        _CHUNK_SCHEMA,
    )
    files = TokenFiles(spark, folder)
    chunks = chunks.select(spark_partition_id().alias("shard"), "*")
    with lean_jobs(spark):
        chunks.write.parquet(str(files.location / "chunks"), compression="none")
    tokenizer_bc.destroy()
    files.write_indexes()
    return files


class TokenFiles:
    """A folder of token ids. Ids are read back as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.location = StoragePath(spark, folder)

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[name]).parquet(
            (self.location / name).pattern
        )

    def write_indexes(self) -> None:
        """Write the chunk and document indexes from chunk metadata, without reading `planes`."""
        chunks = self.table("chunks").withColumn("file", col("_metadata.file_name"))
        shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
        shards = shards.select(
            "shard", exclusive_running_sum("n_ids", [], ["shard"]).alias("start")
        )
        with ScratchDir(self._spark) as scratch:
            with_start = chunks.join(scratch.save(shards), "shard")
            with_start = with_start.withColumn("start", expr("start + offset"))
            chunk_index = with_start.select(
                "shard", "offset", "start", "n_ids", "n_bytes", "file"
            )
            chunk_index.write.parquet(str(self.location / "chunk_index"))
            doc_starts = with_start.select("start", inline("documents")).where(
                "place >= 0"
            )
            document_index = doc_starts.selectExpr(
                "doc_id", "start + place AS start", "n_tokens"
            )
            document_index.write.parquet(str(self.location / "document_index"))

    def documents(self) -> DataFrame:
        """Return each document's `doc_id` and `ids`. Only multi-chunk documents are shuffled."""
        parts = map_partitions(
            self.table("chunks"), _iter_document_parts, _PARTS_SCHEMA
        )
        sorted_parts = "array_sort(collect_list(struct(offset, ids))).ids"
        merged_ids = expr(
            f"aggregate({sorted_parts}, binary(''), (ids, more) -> ids || more) AS ids"
        )
        multi_chunk_docs = parts.where("NOT is_whole").groupBy("doc_id").agg(merged_ids)
        return (
            parts.where("is_whole")
            .select("doc_id", "ids")
            .unionByName(multi_chunk_docs)
        )

    def read_range(self, start: int, end: int) -> DataFrame:
        """Read the token range `[start, end)` as one row of `start` and `ids` per chunk.

        The chunk index is used to prune shards and decompress only the overlapping chunks.
        """
        index_entries = self.table("chunk_index").where(
            f"start < {end:d} AND start + n_ids > {start:d}"
        )
        min_shard, max_shard = index_entries.agg(F.min("shard"), F.max("shard")).first()
        chunks = self.table("chunks").where(col("shard").between(min_shard, max_shard))

        def decompress_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in iter_rows(batches):
                offset = max(start - chunk["start"], 0)
                ids = decompress_planes(chunk["planes"], np.uint32)[
                    offset : end - chunk["start"]
                ]
                yield {"start": [chunk["start"] + offset], "ids": [ids.tobytes()]}

        matched_chunks = chunks.join(index_entries, ["shard", "offset"]).select(
            "start", "planes"
        )
        return map_partitions(
            matched_chunks, decompress_chunks, "start long, ids binary"
        )


def _iter_chunks(
    encoded_batches: Iterable[_Encoded], chunk_size: int
) -> Iterator[Columns]:
    offsets = count(step=chunk_size)
    buffer = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32))
    for batch in encoded_batches:
        buffer = tuple(map(np.concatenate, zip(buffer, batch)))
        while len(buffer[-1]) >= chunk_size:
            chunk, buffer = _split_off_chunk(buffer, chunk_size, next(offsets))
            yield chunk
    if len(buffer[-1]):
        yield _split_off_chunk(buffer, chunk_size, next(offsets))[0]


def _split_off_chunk(
    buffer: _Encoded, chunk_size: int, offset: int
) -> tuple[Columns, _Encoded]:
    doc_ids, lengths, ids = buffer
    ends = np.cumsum(lengths) + (len(ids) - lengths.sum())
    in_chunk = ends - lengths < chunk_size
    has_remainder = ends > chunk_size
    documents = pa.StructArray.from_arrays(
        [doc_ids[in_chunk], (ends - lengths)[in_chunk], lengths[in_chunk]],
        ["doc_id", "place", "n_tokens"],
    )
    planes = compress_planes(ids[:chunk_size])
    chunk = {
        "offset": [offset],
        "n_ids": [min(len(ids), chunk_size)],
        "n_bytes": [sum(map(len, planes))],
        "documents": to_list_array(documents, np.array([0, len(documents)])),
        "planes": [planes],
    }
    return chunk, (doc_ids[has_remainder], lengths[has_remainder], ids[chunk_size:])


def _iter_document_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_rows(batches):
        doc_ids, starts, lengths = np.array(
            [[*entry.values()] for entry in chunk["documents"]]
        ).T
        offsets = np.append(np.maximum(starts, 0), chunk["n_ids"])
        yield {
            "doc_id": doc_ids,
            "offset": np.full(len(doc_ids), chunk["offset"]),
            "is_whole": np.diff(offsets) == lengths,
            "ids": to_binary_array(
                decompress_planes(chunk["planes"], np.uint32), offsets
            ),
        }
