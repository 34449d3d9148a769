"""Training sequences by power-of-two decomposition.

Each document's token ids are cut into pieces whose lengths are powers of two:
as many of the full length as fit, then the binary digits of the rest. Every
piece is a sequence of its own, so no sequence crosses documents and none
needs padding; a trainer draws its batches from the bucket of one length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm.shared import text_of
from textsignal.llm.words import slices
from textsignal.session import ship_package
from textsignal.sources.tables import table_path

MAX_LENGTH = 1024
END_ID = 0

# How byte-level BPE vocabularies of this family cut text before merging.
# Possessive, so that no character is tried twice.
WORD_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                r"|\s++$|\s+(?!\S)|\s")

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long")

_ENCODERS: dict[str, Callable[[str], np.ndarray]] = {}


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in such vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids, for a tokenizer file of the tokenizers library.

    A plain byte-level BPE whose ids follow the order of its merges is run by
    tiktoken, which gives the same ids several times faster; any other file
    by the tokenizers library itself.
    """
    if path in _ENCODERS:
        return _ENCODERS[path]
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    before, vocab = spec.get("pre_tokenizer") or {}, spec["model"].get("vocab", {})
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "")
              for m in spec["model"].get("merges", [])]
    plain = (spec["model"].get("type", "BPE") == "BPE" and not spec.get("normalizer")
             and before.get("type") == "ByteLevel" and before.get("use_regex", True)
             and not before.get("add_prefix_space") and isinstance(vocab, dict)
             and [vocab[m] for m in merged] == list(range(256, 256 + len(merged))))
    if plain:
        import tiktoken
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items() if token not in added}
        bpe = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        encode = lambda text: bpe.encode_to_numpy(text, allowed_special="all")
    else:
        from tokenizers import Tokenizer
        own = Tokenizer.from_file(path)
        encode = lambda text: np.array(own.encode(text, add_special_tokens=False).ids, np.uint32)
    _ENCODERS[path] = encode
    return encode


def cuts(n: int, most: int) -> list[int]:
    """Lengths of the pieces of ``n`` tokens: full ones first, then falling powers of two."""
    rest = n % most
    return [most] * (n // most) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_sequences(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   max_length: int = MAX_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length`` (the bucket it belongs to), ``ids`` (little-endian unsigned
    32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset`` (0, as each piece
    fills its sequence). ``end_id`` closes every document; an empty or null text
    is that id alone. Sequence ids are unique in the result and don't depend on
    ``doc_id``, so null or repeated ids are packed like any others.
    ``max_length`` must be a power of two. No shuffle is needed.
    """
    if max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    ship_package(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py()), end_id).astype("<u4")
                raw, at = ids.tobytes(), 0
                for length in cuts(len(ids), max_length):
                    rows.append((doc, at, length, raw[4 * at:4 * (at + length)], len(ids)))
                    at += length
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return (text_of(docs, id_col, text_col).mapInArrow(pieces, PIECES)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token of every document went: one row per piece, with a checksum of its ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_sequences(docs, tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write packed sequences with one folder per length, from which batches are drawn."""
    (sequences.repartition("length", F.pmod("sequence_id", F.lit(64)))
     .write.partitionBy("length").option("compression", "zstd").parquet(folder))
