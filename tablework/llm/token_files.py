"""Token-id files: a collection's ids in blocks of fixed size, stored as compressed planes.

The ids of all documents form one long run in the order of their document ids.  Each task writes a shard of it
and cuts that into blocks of ``BLOCK_IDS``.  A block is transposed, so that bytes (or bits) of equal weight lie
side by side, and every such plane is compressed with zstandard.  A block's row also names the pieces of
documents in it.  Those columns are the index: they find a document or a range of ids without touching the planes.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.session import run_folder
from tablework.sources.tables import read_table

BLOCK_IDS = 1 << 16
END_ID = 1
_KNOWN_WORDS = 1 << 21
_BLOCK_SCHEMA = ("shard int, block int, first long, n_ids int, planes array<binary>, "
                 "pieces array<struct<doc_id: long, document: long, part: int, ends: boolean, n_ids: int>>")
_ARROW_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary())),
    ("pieces", pa.list_(pa.struct([("doc_id", pa.int64()), ("document", pa.int64()), ("part", pa.int32()), ("ends", pa.bool_()),
                                   ("n_ids", pa.int32())])))])


def word_vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@functools.cache
def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 32-bit integers.

    The tokenizer must drop white space and capitals, and so encode each word for itself.  Each word
    is then encoded once and looked up afterwards, also by later tasks of the same Python process.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def ids(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    if ids("a B.\nc ") != ids("a") + ids("b") + ids(".") + ids("c"):
        raise ValueError(f"{path} keeps white space or capitals, so words can't be encoded one by one")

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
                self[""] = b""
            if word[-1] in ".,!?" and word[-2:-1].isalpha():
                found = self[word[:-1]] + self[word[-1]]
            elif word.isascii() and word.isalpha() and not word.islower():
                found = self[word.lower()]
            else:
                found = ids(word)
            if len(word) < 64:
                self[word] = found
            return found

    words = Words({"": b""})
    return lambda text: b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The 4 byte planes, or 32 bit planes, of a block of ids, each compressed."""
    weights = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(weights, axis=1), axis=0).T if bits else weights.T
    packer = zstandard.ZstdCompressor()
    return [packer.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: Iterable[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block, from planes of either kind."""
    unpacker = zstandard.ZstdDecompressor()
    rows = np.array([np.frombuffer(unpacker.decompress(plane), np.uint8) for plane in planes])
    if len(rows) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1)[:, :n_ids], axis=0)
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS,
                      bits: bool = False) -> None:
    """Encodes ``docs (doc_id, text)`` and writes the blocks to ``path``, a Parquet folder.

    Every document ends with ``end_id``; a null or empty text is that id alone.  Documents with equal ids (or without one;
    these come first) are ordered by their texts' hashes.  Repeated rows are repeated documents, other columns are ignored, and an
    empty table gives no blocks.  A text of any length is cut at block borders.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        shard, block, document, held, pieces = TaskContext.get().partitionId(), 0, 0, [], []
        room = block_ids * 4

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "first": block * block_ids, "n_ids": len(ids),
                "planes": to_planes(ids, bits), "pieces": pieces}], schema=_ARROW_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids, at, part = memoryview(encode(text.as_py() or "") + end), 0, 0
                while at < len(ids):
                    piece = ids[at:at + room]
                    at, room = at + len(piece), room - len(piece)
                    held.append(piece)
                    pieces.append({"doc_id": doc_id, "document": document, "part": part, "ends": at == len(ids),
                                   "n_ids": len(piece) // 4})
                    part += 1
                    if not room:
                        yield packed()
                        block, held, pieces, room = block + 1, [], [], block_ids * 4
                document += 1
        if held:
            yield packed()

    place = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*place).sortWithinPartitions(*place)
    # The planes are compressed already.
    ordered.mapInArrow(pack, _BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def _shards(blocks: DataFrame) -> DataFrame:
    """``(shard, offset, until)``: the places in the whole run that each shard covers."""
    # One row per shard.
    run = Window.orderBy("shard")
    return blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", (F.sum("n").over(run) - F.col("n")).alias("offset"), F.sum("n").over(run).alias("until"))


def _placed(blocks: DataFrame, shards: DataFrame) -> DataFrame:
    """The blocks with ``start``, the place of their first id in the whole run.  There is one shard per written file."""
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("first") + F.col("offset"))


def read_ids(spark: SparkSession, path: str, low: int, high: int) -> DataFrame:
    """``(start, ids)``: the ids at places ``low`` up to ``high`` of the whole run, a row for each block that holds any."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                cut = max(low - row["start"], 0)
                ids = from_planes(row["planes"], row["n_ids"])[cut:high - row["start"]]
                rows.append({"start": row["start"] + cut, "ids": ids.astype(np.int64)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("start", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    shards = _shards(blocks).where((F.col("offset") < high) & (F.col("until") > low))
    first, last = shards.agg(F.min("shard"), F.max("shard")).first()
    wanted = _placed(blocks.where(F.col("shard").between(first, last)), shards).where(
        (F.col("start") < high) & (F.col("start") + F.col("n_ids") > low))
    return wanted.select("start", "n_ids", "planes").mapInArrow(unpack, "start long, ids array<long>")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` per document: its ids as little-endian 32-bit integers and their place in the whole run."""
    out = pa.schema([("shard", pa.int32()), ("document", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()),
                     ("ends", pa.bool_()), ("start", pa.int64()), ("ids", pa.binary())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pieces, ids = row["pieces"], from_planes(row["planes"], row["n_ids"]).tobytes()
                ends = np.cumsum([p["n_ids"] for p in pieces]).tolist()
                starts = [0, *ends[:-1]]
                column = lambda name: [p[name] for p in pieces]
                yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip((
                    [row["shard"]] * len(pieces), column("document"), column("doc_id"), column("part"), column("ends"),
                    [row["start"] + s for s in starts], [ids[4 * a:4 * b] for a, b in zip(starts, ends)]), out)], schema=out)

    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    pieces = _placed(blocks, _shards(blocks)).select("shard", "start", "n_ids", "planes", "pieces").mapInArrow(
        unpack, "shard int, document long, doc_id long, part int, ends boolean, start long, ids binary")
    whole = (F.col("part") == 0) & F.col("ends")
    # Only documents that a block border cuts are put together again.
    joined = F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", F.hex("ids").alias("ids")))),
                                              lambda p: p["ids"]), ""))
    cut = pieces.where(~whole).groupBy("shard", "document").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), joined.alias("ids"))
    return pieces.where(whole).select("doc_id", "start", "ids").unionByName(cut.select("doc_id", "start", "ids"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token files of all documents and returns what is read back: place, length and checksum of each one's ids."""
    path = f"{run_folder(spark, 'token-files')}/blocks"
    write_token_files(read_table(spark, folder, "documents"), path, word_vocabulary_path())
    return read_documents(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
