"""Token files for training: flat unsigned integers with 64-bit document offsets.

A corpus is a folder of parts. Part N has ``<name>.ids``, the token ids of its
documents one after the other, and ``<name>.index``, two runs of 64-bit integers: where
each document starts in the part, closed by the part's length, and the doc_ids. All
numbers are little-endian; ids take 16 bits if the vocabulary allows, else 32.
``corpus.json`` lists the parts in order with their base, the number of ids before them,
so a trainer can map the files into memory and find any position.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskflow.llm.bpe import batches, once_per_worker, read_tokenizer
from deskflow.llm.text_chunks import IDS, ChunkEncoder, pack
from deskflow.session import ship_package

#: Text chunks that a Python worker holds while writing, up to about 200 MB.
CACHED = 1_000_000
#: Documents that one reading task takes from a part.
READ_DOCUMENTS = 20_000

PART = "part int, name string, documents bigint, unnamed bigint, tokens bigint"


def _open(folder: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder; local files are mapped into memory when read."""
    files, path = FileSystem.from_uri(folder)
    return (LocalFileSystem(use_mmap=True) if isinstance(files, LocalFileSystem) else files), path


class _LibraryEncoder(ChunkEncoder):
    """Encodes with the tokenizers library, each distinct chunk once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on every core
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        super().__init__(lambda chunks: (pack(e.ids) for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)),
                         cached=CACHED)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text and write the corpus to a new folder, in ascending doc_id order.

    ``end_id`` closes each document, so null and empty texts have one id. Rows without
    a doc_id come first, rows that share one are ordered by their text, other columns
    are ignored. An empty table gives a corpus without parts.

    Each task streams its range of documents into files of its own name. Only parts
    whose task succeeded are listed, so a retry after a lost executor leaves unlisted
    files at worst. The listing and the bases come from one row per part.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = read_tokenizer(tokenizer_path)
    wide = max(Tokenizer.from_str(content).get_vocab_size(with_added_tokens=True) - 1, end_id) >= 1 << 16
    width = np.dtype("<u4" if wide else "<u2")
    sent = spark.sparkContext.broadcast(content)

    def write(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        rows = ((doc_id, text.as_py()) for table in tables for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"]))
        if (first := next(rows, None)) is None:
            return
        files, path = _open(folder)
        files.create_dir(path, recursive=True)
        encoder, end = once_per_worker(_LibraryEncoder, sent.value), np.array([end_id], width).tobytes()
        starts, doc_ids, unnamed = [0], [], 0
        with files.open_output_stream(f"{path}/{name}.ids") as out:
            for doc_id, text in chain([first], rows):
                ids = np.frombuffer(encoder.encode(text), IDS)
                out.write(ids.astype(width).tobytes())
                out.write(end)
                starts.append(starts[-1] + len(ids) + 1)
                doc_ids.append(doc_id or 0)
                unnamed += doc_id is None
        with files.open_output_stream(f"{path}/{name}.index") as out:
            out.write(np.array(starts, "<i8").tobytes())
            out.write(np.array(doc_ids, "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "documents": [len(doc_ids)],
                                          "unnamed": [unnamed], "tokens": [starts[-1]]})

    ordered = (docs.selectExpr("cast(doc_id as bigint) as doc_id", "text")
               .repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text")))
    parts = sorted(ordered.mapInArrow(write, PART).collect())
    bases = accumulate((p.tokens for p in parts), initial=0)
    listing = {"id_bytes": width.itemsize, "parts": [p.asDict() | {"base": base} for p, base in zip(parts, bases)]}
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    with files.open_output_stream(f"{path}/corpus.json") as out:
        out.write(json.dumps(listing).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of every document of a corpus.

    ``start`` counts the ids of all documents before it; ``tokens`` holds the ids as
    little-endian unsigned 32-bit integers, the end id included.
    """
    ship_package(spark)
    files, path = _open(folder)
    with files.open_input_file(f"{path}/corpus.json") as source:
        listing = json.loads(source.read())
    width = np.dtype(f"<u{listing['id_bytes']}")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.binary())])

    def read(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)

        def rows():
            for piece in (piece for table in tables for piece in table.to_pylist()):
                with files.open_input_file(f"{path}/{piece['name']}.index") as index:
                    n = piece["documents"]
                    first, last = piece["first"], min(piece["first"] + READ_DOCUMENTS, n)
                    starts = np.frombuffer(index.read_at((last - first + 1) * 8, first * 8), "<i8")
                    doc_ids = np.frombuffer(index.read_at((last - first) * 8, (n + 1 + first) * 8), "<i8")
                with files.open_input_file(f"{path}/{piece['name']}.ids") as ids:
                    for i, doc_id in enumerate(doc_ids.tolist()):
                        length = int(starts[i + 1] - starts[i])
                        tokens = np.frombuffer(ids.read_at(length * width.itemsize, int(starts[i]) * width.itemsize), width)
                        packed = tokens.astype(IDS).tobytes()
                        named = first + i >= piece["unnamed"]
                        yield len(packed), (doc_id if named else None, piece["base"] + int(starts[i]), length, packed)
        yield from batches(rows(), schema)

    pieces = [(p["name"], p["documents"], p["unnamed"], p["base"], first)
              for p in listing["parts"] for first in range(0, p["documents"], READ_DOCUMENTS)]
    table = spark.createDataFrame(pieces, "name string, documents bigint, unnamed bigint, base bigint, first bigint")
    return (table.repartition(max(1, len(pieces)))
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, tokens binary"))
