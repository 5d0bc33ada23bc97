"""Documents as token ids in a compact binary store with access to single documents.

Every document's ids become one array of little-endian integers (two bytes each if the vocabulary
allows), compressed on its own by zstandard with a dictionary that all share. The dictionary is
trained on the id arrays of a bounded sample, so even short documents compress well. Compressed
documents follow one another in blocks of about a megabyte. A block's row keeps the documents' ids,
their token counts, the offsets at which they begin and the hash of the dictionary, so one
document is read without its neighbours.

Blocks are rows of a Parquet data set: any store that Spark writes to holds them, and a lost
executor's work is written again without trace.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 16
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2000, 2000
_HELD_WORDS = 1_000_000


class Encoder:
    """Token ids of whole texts, the same as the tokenizer's, with ids of frequent words held.

    A byte-level tokenizer never joins what stands on either side of a single space between two
    other characters, so a text is encoded word by word, and a word's ids are looked up again.
    Other tokenizers, and texts that hold a special token's name, go through it whole.
    """

    def __init__(self, definition: str, end_id: int | None = None) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splits = '"pre_tokenizer":{"type":"ByteLevel","add_prefix_space":false,"trim_offsets":true,"use_regex":true}'
        plain = self.tokenizer.to_str().replace(" ", "")
        self.by_word = splits in plain and '"normalizer":null' in plain
        names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, names)) or "(?!)")
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():  # a byte-level token has one character a byte
            self.token_bytes[number] = len(token)
        self.end = b"" if end_id is None else np.array([end_id], self.width).tobytes()
        self.held: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.width).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words, many of them encoded as one text and told apart by the bytes their tokens stand for."""
        out = []
        for start in range(0, len(words), 500):
            part = words[start : start + 500]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, np.int64)
            ends = np.cumsum([len(w.encode("utf-8", "replace")) for w in part])
            cuts = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, "right") * int(self.width[-1])
            data, at = ids.astype(self.width).tobytes(), 0
            for cut in cuts.tolist():
                out.append(data[at:cut])
                at = cut
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [ids + self.end for ids in self._ids(texts)]
        if len(self.held) > _HELD_WORDS:
            self.held.clear()
        whole = [k for k, t in enumerate(texts) if self.special.search(t)]
        words = [_words(t) for t in texts]
        for k in whole:
            words[k] = []
        new = set(chain.from_iterable(words)).difference(self.held)
        # Only a word after a single space is sure to stand apart from what comes before it.
        apart = [w for w in new if w[:1] == " " and w[1:] == w.strip() != ""]
        rest = list(new.difference(apart))
        self.held.update(zip(apart, self._word_ids(apart), strict=True))
        self.held.update(zip(rest, self._ids(rest), strict=True))
        out = [b"".join(map(self.held.__getitem__, ws)) + self.end for ws in words]
        for k, ids in zip(whole, self._ids([texts[k] for k in whole]), strict=True):
            out[k] = ids + self.end
        return out


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int | None) -> Encoder:
    """One encoder for all tasks of a worker process, so that later ones find the frequent words held."""
    return Encoder(definition, end_id)


_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace() and c != 32]
_BETWEEN = regex.compile(r"(?<=\S)(?= \S)")


def _words(text: str) -> list[str]:
    """The text cut before every single space that stands between other characters."""
    uneven = text[:1] == " " or text[-1:] == " " or "  " in text or "\0" in text
    if uneven or any(c in text and (c + " " in text or " " + c in text) for c in _SPACES):
        return _BETWEEN.split(text)
    return text.replace(" ", "\0 ").split("\0")


def _dictionary(docs: DataFrame, encoder: Encoder) -> bytes:
    """A dictionary from the documents that come first by hash: the ids of a piece of each, from anywhere in its text.

    Only hashes low enough for about twice the sample are sorted, so what tasks send does not grow with their number.
    """
    places = F.greatest(F.length("text") - SAMPLE_CHARACTERS + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("text"), places) + 1).cast("int")
    share = min(1.0, 2 * SAMPLE_DOCUMENTS / max(1, docs.count()))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.length("text")), 1)
    sample = (
        docs.where((F.length("text") > 0) & (draw <= min(int(share * 2**63), 2**63 - 1)))
        .select(draw.alias("draw"), F.substring("text", start, SAMPLE_CHARACTERS).alias("text"))
        .distinct()  # copies that share an id would all pass
        .orderBy("draw", "text").limit(SAMPLE_DOCUMENTS).collect()
    )
    arrays = encoder.encode([r.text for r in sample])
    if sum(map(len, arrays)) < 20 * DICTIONARY_BYTES:  # too little to train on: the arrays themselves serve
        return b"".join(arrays)[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()


BLOCK_SCHEMA = (
    "shard int, block int, doc_ids array<long>, tokens array<long>, offsets array<long>, width string, dictionary string, data binary"
)


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int | None = None) -> None:
    """Writes the ids of ``docs`` (``doc_id``, ``text``) to ``path`` in ascending order of ``doc_id``.

    A null text counts as empty, a null id comes first, rows that share an id stand side by side.
    ``end_id`` is added to every document.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    dictionary = _dictionary(docs, Encoder(definition))
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "dictionary string, bytes binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shipped = spark.sparkContext.broadcast((definition, dictionary))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary = shipped.value
        encoder = _encoder(definition, end_id)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        shard, block = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        tokens: list[int] = []
        frames: list[bytes] = []
        size = 0

        def row() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            values = (shard, block, ids, tokens, offsets, encoder.width, name, b"".join(frames))
            types = (pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.string(), pa.string(), pa.binary())
            names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                arrays = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                for doc_id, array in zip(part.column("doc_id").to_pylist(), arrays, strict=True):
                    ids.append(doc_id)
                    tokens.append(len(array) // int(encoder.width[-1]))
                    frames.append(compressor.compress(array))
                    size += len(frames[-1])
                    if size >= BLOCK_BYTES:
                        yield row()
                        ids, tokens, frames, size, block = [], [], [], 0, block + 1
        if ids:
            yield row()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(blocks, BLOCK_SCHEMA)
        .write.option("compression", "none").parquet(f"{path}/blocks")
    )


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None, with_tokens: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, token_ids)`` of the store at ``path``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is taken over the ids as
    little-endian unsigned 32-bit integers. With ``doc_ids``, only blocks that hold one of them are
    read and only their frames decompressed. ``with_tokens=False`` leaves out ``token_ids``.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    own = spark.read.parquet(f"{path}/dictionary").first()
    shipped = spark.sparkContext.broadcast((own["dictionary"], bytes(own["bytes"])))
    wanted = None if doc_ids is None else set(doc_ids)

    # Two running sums, of blocks within a shard and of shards, keep each window small.
    sizes = blocks.select("shard", "block", F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("block_start")).join(shards, "shard")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, dictionary = shipped.value
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            if row["dictionary"] != name:
                raise ValueError(f"block {row['shard']}/{row['block']} needs dictionary {row['dictionary']}")
            data, offsets, start, out = memoryview(row["data"]), row["offsets"], 0, []
            for k, (doc_id, n) in enumerate(zip(row["doc_ids"], row["tokens"], strict=True)):
                if wanted is None or doc_id in wanted:
                    ids = np.frombuffer(reader.decompress(data[offsets[k] : offsets[k + 1]]), row["width"]).astype("<u4")
                    out.append((row["shard"], row["block"], doc_id, start, len(ids), zlib.crc32(ids.tobytes()), ids if with_tokens else None))
                start += n
            if out:
                types = (pa.int32(), pa.int32(), *[pa.int64()] * 4, pa.list_(pa.int64()))
                names = ["shard", "block", "doc_id", "inside", "n_tokens", "ids_crc32", "token_ids"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast("array<long>")))
    read = blocks.mapInArrow(documents, "shard int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long, token_ids array<long>")
    return read.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("inside")).alias("start"),
        "n_tokens", "ids_crc32", *["token_ids"] * with_tokens,
    )
