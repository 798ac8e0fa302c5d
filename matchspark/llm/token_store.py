"""Storage for a tokenized corpus as raw binary shards, with constant-time document lookup by key.

A store directory contains:

``shards/N.bin``
    Raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Documents are sorted by
    ascending ``doc_id`` across the concatenated shards, so a trainer can memory-map them directly.
``shard_table``
    A Parquet table with each ``shard``, its ``n_tokens`` and its ``start``, the token count of all preceding shards.
``keys``
    A Parquet table of all keys: ``doc_id`` and ``copy``, a zero-based row number within each id.
``index/N.idx``
    The index for keys that hash to partition N: a minimal perfect hash as three NumPy arrays, followed by one
    fixed-size entry per slot with the key's fingerprint, its shard, and its offset and length in tokens.
``manifest``
    The token id dtype and the shard and index partition counts. It is written last and marks the store as complete.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
)

from matchspark.errors import InputError
from matchspark.functions.numbers import sum_or_zero
from matchspark.llm.batches import (
    group_by_sorted_column,
    split_by_weight,
    limit_batch_bytes,
)
from matchspark.llm.perfect_hash import PerfectHash, hash_keys
from matchspark.llm.sharing import share
from matchspark.llm.task_files import create_file, open_file, create_output_folder
from matchspark.llm.token_encoding import TokenEncoder
from matchspark.llm.words import RaggedArray
from matchspark.operators.ordered import with_running_totals
from matchspark.sources import files
from matchspark.sources.workspace import (
    broadcast_if_small,
    write_scratch_table,
    temporary_tables,
)

# Past this count, shards grow instead. This keeps the shard boundary ids, which every encoding task holds, within 4 MB.
MAX_SHARDS = 2**18

_ENTRY = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_LOCATION = {"shard": np.int32, "offset": np.int64, "n_tokens": np.int64}
_KEY_SCHEMA = "doc_id long, copy long"
_LOCATED_SCHEMA = f"{_KEY_SCHEMA}, shard int, offset long, n_tokens long"
_SHARD_SCHEMA = "shard int, start long, n_tokens long"

# Negative because the perfect hash uses seeds from 0 upward.
_FINGERPRINT_SEED, _PART_SEED = -1, -2

_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class TokenStore:
    """A handle to a token store. Create one with :func:`write_token_store`, or :meth:`open` an existing one."""

    folder: str
    id_type: str
    index_parts: int
    shards: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open an existing store by reading its manifest.

        Raises:
            InputError: If there is no complete store at the path.
        """
        if not files.exists(spark, f"{path}/manifest/_SUCCESS"):
            raise InputError(f"No finished token store found at {path}.")
        return cls(
            files.qualified(spark, path),
            **json.loads(spark.read.text(f"{path}/manifest").first().value),
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.schema(_KEY_SCHEMA).parquet(f"{self.folder}/keys")

    def shard_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``start`` and ``n_tokens`` of every ``shard``."""
        return spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shard_table")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Read documents by ``doc_id`` and ``copy``, which defaults to 0 if ``keys_df`` has no such column.

        Only keys and offsets are shuffled. Null and unknown keys are dropped; duplicate keys return one row each.

        Returns:
            ``doc_id``, ``copy``, ``start`` (the token offset within the whole store), ``n_tokens`` and ``ids``, as
            little-endian unsigned 32-bit integers.
        """
        copy = col("copy") if "copy" in keys_df.columns else lit(0)
        lookup_keys_df = keys_df.select(
            col("doc_id").cast("long"), copy.cast("long").alias("copy")
        ).dropna()
        locations_df = _repartition_and_sort_by_part(
            lookup_keys_df, self.index_parts
        ).mapInArrow(self._locate, _LOCATED_SCHEMA)
        shard_starts_df = broadcast_if_small(
            self.shard_table(keys_df.sparkSession).select("shard", "start")
        )
        offsets_df = locations_df.join(shard_starts_df, "shard").selectExpr(
            *locations_df.columns, "start + offset AS start"
        )
        by_shard_df = offsets_df.repartitionById(
            self.shards, "shard"
        ).sortWithinPartitions("shard", "offset")
        tokens_df = by_shard_df.mapInArrow(
            self._read, f"{_LOCATED_SCHEMA}, start long, ids binary"
        )
        return tokens_df.select("doc_id", "copy", "start", "n_tokens", "ids")

    def _locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, slices in group_by_sorted_column(batches, "part"):
            with open_file(_index_path(self.folder, part)) as index:
                perfect_hash, entries = _read_perfect_hash(index), np.frombuffer(
                    index.read_buffer(), _ENTRY
                )
            for rows in slices if len(entries) else ():
                keys = _extract_keys(rows)
                candidates = entries[perfect_hash.slots(keys)]
                columns = [
                    *keys.T,
                    *(
                        candidates[name].astype(dtype)
                        for name, dtype in _LOCATION.items()
                    ),
                ]
                is_match = candidates["fingerprint"] == hash_keys(
                    keys, _FINGERPRINT_SEED
                )
                yield pa.record_batch(
                    columns, names=["doc_id", "copy", *_LOCATION]
                ).filter(is_match)

    def _read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        itemsize = np.dtype(self.id_type).itemsize
        for shard, slices in group_by_sorted_column(batches, "shard"):
            with open_file(_shard_path(self.folder, shard)) as shard_file:
                for batch in slices:
                    for rows in split_by_weight(
                        batch, batch["n_tokens"].to_numpy() * itemsize, _BATCH_BYTES
                    ):
                        sizes, offsets = (
                            rows["n_tokens"].to_numpy(),
                            rows["offset"].to_numpy(),
                        )
                        raw = b"".join(
                            map(
                                shard_file.read_at,
                                (sizes * itemsize).tolist(),
                                (offsets * itemsize).tolist(),
                            )
                        )
                        ids = RaggedArray.of_sizes(
                            np.frombuffer(raw, self.id_type).astype("<u4"), sizes
                        )
                        yield rows.append_column("ids", _to_binary_array(ids))


class TokenReader:
    """Reads single documents without Spark, for data loaders. A lookup takes two reads once its partition's hash is cached."""

    def __init__(self, store: TokenStore):
        self._store = store
        self._parts: dict[int, tuple[PerfectHash, int]] = {}

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        key = np.array([[doc_id, copy]])
        itemsize = np.dtype(self._store.id_type).itemsize
        part = int(_compute_index_parts(key, self._store.index_parts)[0])
        with open_file(_index_path(self._store.folder, part)) as index:
            if part not in self._parts:
                self._parts[part] = _read_perfect_hash(index), index.tell()
            perfect_hash, entries_offset = self._parts[part]
            slot = int(perfect_hash.slots(key)[0])
            if slot < 0:
                return None
            entry = np.frombuffer(
                index.read_at(_ENTRY.itemsize, entries_offset + slot * _ENTRY.itemsize),
                _ENTRY,
            )
        fingerprint, offset, shard, n_tokens = entry.item()
        if fingerprint != hash_keys(key, _FINGERPRINT_SEED).item():
            return None
        with open_file(_shard_path(self._store.folder, shard)) as shard_file:
            return np.frombuffer(
                shard_file.read_at(n_tokens * itemsize, offset * itemsize),
                self._store.id_type,
            )


def write_token_store(
    docs_df: DataFrame,
    path: str,
    encoder: TokenEncoder,
    shard_bytes: int = 2**26,
    part_keys: int = 2**16,
) -> TokenStore:
    """Encode each text once, in full, and write the store. Token ids are shuffled once; texts are never shuffled.

    A null or empty text is stored as just the end id. Rows with the same ``doc_id`` are all stored contiguously,
    sorted by their encoded bytes. Rows with a null ``doc_id`` have no key and are dropped. Empty input
    produces an empty store.

    Args:
        docs_df: Rows with ``doc_id`` and ``text``. Scanned twice, so it should be materialized.
        path: A new or empty directory accessible to all executors.
        encoder: Converts texts to token ids.
        shard_bytes: Target bytes of text per shard, to within one document. A ``doc_id`` that exceeds it gets its
            own shard. Shards grow if the corpus exceeds ``MAX_SHARDS`` times this size. Writes are streamed,
            so any size is safe.
        part_keys: Approximate number of keys per index partition. Each partition is built in memory by one task.
    """
    spark = docs_df.sparkSession
    folder = create_output_folder(docs_df.sparkSession, path)
    docs_df = docs_df.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    with temporary_tables(spark):
        boundaries, n_rows = _compute_shard_boundaries(docs_df, shard_bytes)
        n_shards = max(len(boundaries), 1)
        n_parts = max(math.ceil(n_rows / part_keys), 1)
        locations_df = write_scratch_table(
            _write_shards(
                _encode_documents(docs_df, encoder, boundaries),
                folder,
                n_shards,
                encoder.id_type,
            )
        )
        locations_df.select("doc_id", "copy").write.parquet(f"{folder}/keys")
        _write_index(locations_df, folder, n_parts)
        _build_shard_table(locations_df).write.parquet(f"{folder}/shard_table")
    manifest = {
        "id_type": encoder.id_type.str,
        "index_parts": n_parts,
        "shards": n_shards,
    }
    spark.range(1, numPartitions=1).select(lit(json.dumps(manifest))).write.text(
        f"{folder}/manifest"
    )
    return TokenStore(folder, **manifest)


def _compute_shard_boundaries(
    docs_df: DataFrame, shard_bytes: int
) -> tuple[np.ndarray, int]:
    """Return each shard's last ``doc_id``, by cumulative text size, and the row count. An end id counts as one byte."""
    doc_bytes = count("*") + sum_or_zero(octet_length("text"))
    sizes_df = write_scratch_table(
        docs_df.groupBy("doc_id").agg(
            count("*").alias("rows"), doc_bytes.alias("bytes")
        )
    )
    running_totals_df = with_running_totals(sizes_df, [], ["doc_id"], ["bytes"])
    target_bytes = greatest(lit(shard_bytes), ceil(col("total_bytes") / MAX_SHARDS))
    by_shard = running_totals_df.groupBy(
        ceil(col("running_bytes") / target_bytes), col("bytes") > target_bytes
    )
    shard_stats = by_shard.agg(
        F.max("doc_id").alias("last_id"), F.sum("rows").alias("rows")
    ).toArrow()
    return np.sort(shard_stats["last_id"].to_numpy()), int(
        shard_stats["rows"].to_numpy().sum()
    )


def _encode_documents(
    docs_df: DataFrame, encoder: TokenEncoder, boundaries: np.ndarray
) -> DataFrame:
    shared_encoder = share(docs_df.sparkSession, encoder)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            shards = np.searchsorted(boundaries, batch["doc_id"].to_numpy()).astype(
                np.int32
            )
            ids = _to_binary_array(shared_encoder.value.encode(batch["text"]))
            # Arrow's memory pool would otherwise retain every old copy of the encoder's growing word cache.
            pa.default_memory_pool().release_unused()
            yield pa.record_batch(
                [shards, batch["doc_id"], ids], names=["shard", "doc_id", "ids"]
            )

    return docs_df.mapInArrow(encode_batches, "shard int, doc_id long, ids binary")


def _write_shards(
    encoded_df: DataFrame, folder: str, shards: int, id_type: np.dtype
) -> DataFrame:
    """Return each document's location. Evaluating the result writes the shard files as an idempotent side effect."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, slices in group_by_sorted_column(batches, "shard"):
            tokens_written = 0
            with create_file(_shard_path(folder, shard)) as shard_file:
                for rows in slices:
                    sizes = (
                        np.array(
                            [shard_file.write(ids.as_buffer()) for ids in rows["ids"]]
                        )
                        // id_type.itemsize
                    )
                    columns = [
                        rows["doc_id"],
                        rows["copy"],
                        rows["shard"],
                        tokens_written + np.cumsum(sizes) - sizes,
                        sizes,
                    ]
                    tokens_written += sizes.sum()
                    yield pa.record_batch(columns, names=["doc_id", "copy", *_LOCATION])

    copy = (
        row_number()
        .over(Window.partitionBy("shard", "doc_id").orderBy("ids"))
        .cast("long")
        - 1
    )
    numbered_df = encoded_df.repartitionById(shards, "shard").withColumn("copy", copy)
    return numbered_df.sortWithinPartitions("shard", "doc_id", "ids").mapInArrow(
        write_partition, _LOCATED_SCHEMA
    )


def _build_shard_table(locations_df: DataFrame) -> DataFrame:
    sizes_df = locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    running_totals_df = with_running_totals(sizes_df, [], ["shard"], ["n_tokens"])
    return running_totals_df.selectExpr(
        "shard", "running_n_tokens - n_tokens AS start", "n_tokens"
    )


def _write_index(locations_df: DataFrame, folder: str, n_parts: int) -> None:
    def write_part(part: pa.Table, rows: pa.Table) -> pa.Table:
        keys = _extract_keys(rows)
        perfect_hash = PerfectHash.build(keys)
        entries = np.empty(len(keys), _ENTRY)
        slots = perfect_hash.slots(keys)
        entries["fingerprint"][slots] = hash_keys(keys, _FINGERPRINT_SEED)
        for name in _LOCATION:
            entries[name][slots] = rows[name].to_numpy()
        with create_file(_index_path(folder, part["part"][0].as_py())) as index:
            for array in perfect_hash:
                np.lib.format.write_array(index, array)
            index.write(entries.tobytes())
        return part

    all_parts = locations_df.sparkSession.range(n_parts).toDF("part").groupBy("part")
    written_df = all_parts.cogroup(
        _with_index_part(locations_df, n_parts).groupBy("part")
    ).applyInArrow(write_part, "part long")
    written_df.write.format("noop").mode("append").save()


def _with_index_part(df: DataFrame, n_parts: int) -> DataFrame:
    def add_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(
                "part", pa.array(_compute_index_parts(_extract_keys(batch), n_parts))
            )
            for batch in batches
        )

    return df.mapInArrow(add_part, df.withColumn("part", lit(None).cast("long")).schema)


def _repartition_and_sort_by_part(keys_df: DataFrame, n_parts: int) -> DataFrame:
    # Salt each index partition across several tasks so that a small index or a hot key does not cause a straggler.
    return (
        _with_index_part(keys_df, n_parts)
        .repartition("part", spark_partition_id() % 16)
        .sortWithinPartitions("part")
    )


def _compute_index_parts(keys: np.ndarray, n_parts: int) -> np.ndarray:
    return (hash_keys(keys, _PART_SEED) % np.uint64(n_parts)).astype(np.int64)


def _extract_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([rows["doc_id"].to_numpy(), rows["copy"].to_numpy()], axis=1)


def _read_perfect_hash(index: pa.NativeFile) -> PerfectHash:
    return PerfectHash(*(np.lib.format.read_array(index) for _ in PerfectHash._fields))


def _to_binary_array(ids: RaggedArray) -> pa.Array:
    offsets = (ids.offsets * ids.values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(ids.values)],
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:07d}.bin"


def _index_path(folder: str, part: int) -> str:
    return f"{folder}/index/{part:07d}.idx"
