"""Read and write a corpus as binary files of token ids, sorted by ascending document id.

Every document ends with an end id, so a null or empty text encodes to that id alone. Null document
ids sort first. Rows with equal ids, including duplicates, are all written, ordered by text hash.

A folder holds `tokens-*.bin` in name order, and a Parquet `manifest` that lists each `file` with
its `n_documents`, `n_tokens`, `first_id`, `last_id` and `start` (its token offset in the corpus).
Files get their final names only when complete and the manifest is written last, so task retries are
safe. The file format is little-endian:

    magic       "TOKPFOR1", number of documents (u64)
    documents   for each: id (i64), end offset in tokens (i64), whether the id is null (u8)
    token ids   patched frame-of-reference blocks, as described in `pfor`
"""

import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from slopewise.llm.pfor import PERCENTILE, decode, encode
from slopewise.llm.rows import iter_encoded_texts
from slopewise.llm.tokenizing import TextEncoder
from slopewise.operators.ordering import BUCKET_COL, running_totals
from slopewise.runtime import (
    broadcast_with_class,
    get_shuffle_partitions,
    stash_scope,
    checkpoint_to_parquet,
)
from slopewise.sources.files import Folder, escape_glob

FILE_TOKENS = 2**22
_MAGIC = b"TOKPFOR1"
_HEADER_FORMAT = "<8sQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("end", "<i8"), ("is_null", "?")])
_MANIFEST_COLUMNS = ("part_no", "n_documents", "n_tokens", "first_id", "last_id")

Document = tuple[int | None, bytes]


class TokenFile:
    """Random-access token file reader that loads only the blocks of the requested documents."""

    def __init__(self, source: pa.NativeFile):
        magic, n_documents = struct.unpack(
            _HEADER_FORMAT, source.read_at(_HEADER_BYTES, 0)
        )
        if magic != _MAGIC:
            raise ValueError("this is not a token file")
        doc_index = np.frombuffer(
            source.read_at(n_documents * _DOCUMENT_DTYPE.itemsize, _HEADER_BYTES),
            _DOCUMENT_DTYPE,
        )
        self.doc_ids = pa.array(
            doc_index["id"].copy(), mask=doc_index["is_null"].copy()
        )
        self.bounds = np.concatenate([[0], doc_index["end"]])
        self._source = source
        self._ids_at = _HEADER_BYTES + doc_index.nbytes

    def token_ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids of the documents at positions `[start, end)` in the file."""
        return decode(self._read_at, self.bounds.item(start), self.bounds.item(end))

    def _read_at(self, offset: int, size: int) -> bytes:
        return self._source.read_at(size, self._ids_at + offset)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    file_tokens: int = FILE_TOKENS,
    percentile: float = PERCENTILE,
) -> DataFrame:
    """Tokenize all documents into an empty `folder` on shared storage and return the manifest.

    A file is closed at the first document boundary where it has at least `file_tokens` tokens.
    """
    spark = docs.sparkSession
    output_folder = Folder(spark, folder)
    if any(output_folder.last_names("*")):
        raise FileExistsError(f"{folder} is not empty")
    uri = output_folder.real_uri()
    # A broadcast value lives as long as the Python worker, and so does the encoder's word cache.
    encoder = broadcast_with_class(spark, TextEncoder(tokenizer_path, end_id))
    arrow_schema = pa.schema(
        {"file": pa.string()} | dict.fromkeys(_MANIFEST_COLUMNS, pa.int64())
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        id_type = np.dtype(encoder.value.id_type)
        documents = (
            (doc_id, encoder.value.encode(text))
            for batch in batches
            for doc_id, text in zip(
                batch[0].to_pylist(), iter_encoded_texts(batch[1]), strict=True
            )
        )
        for file_no, chunk in enumerate(
            _chunk_documents(documents, file_tokens * id_type.itemsize)
        ):
            file_name = f"tokens-{partition_id:07}-{file_no:05}.bin"
            n_tokens = _write_file(uri, file_name, chunk, id_type, percentile)
            entry = (
                file_name,
                partition_id,
                len(chunk),
                n_tokens,
                chunk[0][0],
                chunk[-1][0],
            )
            yield pa.record_batch([[value] for value in entry], arrow_schema)

    sort_keys = col("id"), xxhash64("text")
    texts_df = docs.select(col(key).cast("bigint").alias("id"), col(text).alias("text"))
    spark_schema = ", ".join(
        ["file string", *(f"{name} bigint" for name in _MANIFEST_COLUMNS)]
    )
    with stash_scope(spark):
        files = checkpoint_to_parquet(
            texts_df.orderBy(*sort_keys).mapInArrow(write_partition, spark_schema)
        )
        bucketed = files.withColumnRenamed("part_no", BUCKET_COL)
        with_offsets = running_totals(bucketed, [], ["file"], ["n_tokens"])
        manifest = with_offsets.drop("n_tokens_total").withColumnRenamed(
            "n_tokens_before", "start"
        )
        manifest.write.parquet(f"{folder}/manifest")
    encoder.destroy()
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a fully written corpus, with one row per file."""
    return spark.read.parquet(escape_glob(f"{folder}/manifest"))


def read_token_files(
    spark: SparkSession, folder: str, *, key: str = "doc_id"
) -> DataFrame:
    """Read one row per document: `key`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`.
    """
    files = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    uri = Folder(spark, folder).real_uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield _read_file(uri, entry["file"], entry["start"])

    documents = files.mapInArrow(
        read_files, "id bigint, start bigint, n_tokens bigint, ids binary"
    )
    return documents.withColumnRenamed("id", key)


def _chunk_documents(
    documents: Iterable[Document], target_bytes: int
) -> Iterator[list[Document]]:
    chunk, chunk_bytes = [], 0
    for document in documents:
        chunk.append(document)
        chunk_bytes += len(document[1])
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_file(
    uri: str,
    file_name: str,
    documents: Sequence[Document],
    id_type: np.dtype,
    percentile: float,
) -> int:
    doc_ids, encoded_docs = zip(*documents, strict=True)
    doc_index = np.zeros(len(documents), _DOCUMENT_DTYPE)
    doc_index["id"] = [doc_id or 0 for doc_id in doc_ids]
    doc_index["is_null"] = [doc_id is None for doc_id in doc_ids]
    doc_index["end"] = np.cumsum([len(ids) for ids in encoded_docs]) // id_type.itemsize
    token_ids = np.frombuffer(b"".join(encoded_docs), id_type)

    filesystem, path = _file_system(uri)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink:
        sink.write(
            struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_index)) + doc_index.tobytes()
        )
        sink.write(encode(token_ids, percentile))
    filesystem.move(temp_path, f"{path}/{file_name}")
    return len(token_ids)


def _read_file(uri: str, file_name: str, start_offset: int) -> pa.RecordBatch:
    filesystem, path = _file_system(uri)
    with filesystem.open_input_file(f"{path}/{file_name}") as source:
        token_file = TokenFile(source)
        token_ids = token_file.token_ids(0, len(token_file.doc_ids)).astype(
            "<u4", copy=False
        )
    buffers = [
        None,
        pa.py_buffer(token_file.bounds * token_ids.itemsize),
        pa.py_buffer(token_ids),
    ]
    ids = pa.Array.from_buffers(pa.large_binary(), len(token_file.doc_ids), buffers)
    return pa.record_batch(
        {
            "id": token_file.doc_ids,
            "start": start_offset + token_file.bounds[:-1],
            "n_tokens": np.diff(token_file.bounds),
            "ids": ids.cast(pa.binary()),
        }
    )
