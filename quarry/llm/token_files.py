"""Token files: every document encoded, packed and written in order, and read back.

Documents are spread over tasks by ranges of their id. Each task encodes its range in
order and writes files of a bounded size, under names that no other attempt uses; only the
files that finished tasks report are listed in the folder's manifest. So a lost executor
or a repeated task leaves unlisted files behind, never wrong ones.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.memory import then_return_memory
from quarry.llm.packed_ids import pack_file, unpack_file
from quarry.llm.word_pieces import WordEncoder
from quarry.session import run_dir
from quarry.sources.tables import read_table

#: Token ids after which a task starts a new file.
FILE_IDS = 8_000_000
#: Appended to every document.
END_ID = 2

_MANIFEST = "part int, number int, path string, n_docs long, n_ids long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def arrow_uri(path: str) -> str:
    """A folder's address as Arrow knows it: Spark calls S3 ``s3a``, and may write one slash
    after ``file:``."""
    return re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", path))


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Encode every row's whole text with the tokenizer file at path ``tokenizer``, append
    ``end_id`` and write all ids to packed files in ``folder``, a new folder that all
    executors share, in ascending order of ``doc_id`` (nulls first; rows of equal id by
    their text's hash). Returns the stored manifest, a row for each file.

    A null text counts as empty: its document holds the end id alone. Repeated rows are
    written as often as they occur. Other columns are not read. An empty table gives an
    empty manifest.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tie = F.xxhash64("text")
    ordered = docs.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (store, root) = WordEncoder.of(tokenizer), _file_system(folder)
        part, number = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        parts: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal number
            ids = np.frombuffer(b"".join(parts), "<u4")
            path = f"{root}/{part:06d}-{number:06d}-{uuid.uuid4().hex}.ids"
            with store.open_output_stream(path) as out:
                out.write(pack_file(names, [len(p) // 4 for p in parts], ids))
            row = [[part], [number], [os.path.basename(path)], [len(names)], [len(ids)]]
            number += 1
            names.clear()
            parts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()), strict=True)],
                ["part", "number", "path", "n_docs", "n_ids"],
            )

        store.create_dir(root, recursive=True)
        held = 0
        for batch in batches:
            for name, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                parts.append(encoder.encode(words.as_py() or "") + end)
                names.append(name)
                held += len(parts[-1]) // 4
                if held >= FILE_IDS:
                    yield flush()
                    held = 0
        if names:
            yield flush()

    ordered.mapInArrow(then_return_memory(write), _MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the files of ``folder`` hold, from the files themselves: for each document its
    id, how many ids stand before it in all files, its number of ids and their checksum
    (crc32 of the ids as little-endian unsigned 32-bit integers). One task reads a file."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{root}/{row['path']}") as file:
                    data = file.read()
                start, found = row["start"], []
                for name, ids in unpack_file(data):
                    found.append((name, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return files.repartition(max(1, manifest.count()), "path").mapInArrow(then_return_memory(read), _DOCUMENTS)


def default_tokenizer() -> str:
    """The tokenizer file that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files to a fresh shared folder and return
    where each document lies in them, read from the files."""
    folder = run_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer or default_tokenizer())
    return read_token_files(spark, folder)
