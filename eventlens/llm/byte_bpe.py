r"""Byte-level byte-pair encoding of text columns, and decoding back to bytes.

A text is split into pieces (words with their leading blank, numbers, punctuation, white space) and
the ``tokenizers`` library encodes each distinct piece once; a worker remembers pieces it has seen.
Ids travel as packed little-endian 32-bit integers, the form in which token files are stored.

The vocabulary names each byte by a printable character.  Decoding turns the names back into bytes
and joins them before anything is read as UTF-8, since one character may be split over two tokens.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from eventlens.llm.batches import bound_batches, released

VOCABULARY = "byte_bpe_50k.json"
#: The split pattern that the vocabulary was made with.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 100_000


def byte_names() -> list[str]:
    """The character that names each byte: itself if it prints, else the next free one from code point 256."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(spare)) for b in range(256)]


class ByteBpe:
    """Encodes and decodes with one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        byte_of = {name: byte for byte, name in enumerate(byte_names())}
        self._bytes = np.empty(self._tokenizer.get_vocab_size(with_added_tokens=False), dtype=object)
        for number in range(len(self._bytes)):
            token = self._tokenizer.id_to_token(number)
            self._bytes[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self._lengths = np.array([len(b or b"") for b in self._bytes])
        self._seen: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        pieces = PIECE.findall(text)
        if len(self._seen) > REMEMBERED:
            self._seen.clear()
        new = list(set(pieces).difference(self._seen))
        if new:
            found = self._tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.asarray(found.ids, dtype="<u4").tobytes()
            ends = 4 * np.searchsorted(np.asarray(found.word_ids), np.arange(len(new)), side="right")
            self._seen.update(zip(new, (ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))))
        return b"".join(map(self._seen.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(self._bytes[np.frombuffer(ids, dtype="<u4")].tolist())

    def offsets(self, text: str, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character and end (exclusive) of each token in the text.

        A character split over several tokens belongs to each of them.
        """
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of each byte
        ends = np.cumsum(self._lengths[np.frombuffer(ids, dtype="<u4")])
        starts = np.concatenate(([0], ends[:-1])).astype(int)
        return (character[starts], character[ends - 1] + 1) if len(ends) else (starts[:0], starts[:0])


    def spans(self, text: str) -> bytes:
        """``offsets`` of the text's own tokens, start and end by turns, as little-endian unsigned 32-bit integers."""
        return np.column_stack(self.offsets(text, self.encode(text))).astype("<u4").tobytes()


@functools.lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> ByteBpe:
    return ByteBpe(vocabulary)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _per_value(spark: SparkSession, vocabulary: str, convert, kind: str):
    """A column function that applies ``convert(bpe, value)`` over Arrow batches; the vocabulary is sent once."""
    bound_batches(spark)
    sent = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(kind)
    def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(sent.value)
        for batch in released(batches):
            yield pa.array((convert(bpe, value.as_py()) for value in batch), size=len(batch), type=pa.binary())
    return over_batches


def encode_column(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Packed token ids of a text column; a null text has no tokens."""
    return _per_value(spark, vocabulary, lambda bpe, value: bpe.encode(value or ""), "binary")(text)


def decode_column(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """Bytes of a column of packed token ids; null ids give no bytes."""
    return _per_value(spark, vocabulary, lambda bpe, value: bpe.decode(value or b""), "binary")(ids)


def offsets_column(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """First character and end (exclusive) of each token of a text column, packed by turns like token ids."""
    return _per_value(spark, vocabulary, lambda bpe, value: bpe.spans(value or ""), "binary")(text)


def encode_documents(docs: DataFrame, folder: str | None = None, offsets: bool = False) -> DataFrame:
    """``docs`` with ``ids`` (packed token ids of the whole text) and ``n_tokens``.

    With ``offsets`` there is also a column of that name, which tells where in the text each token stands (see
    ``offsets_column``).  Null and empty texts have no tokens.  Repeated rows are encoded alike.  Other columns are
    kept; columns of the new names are replaced.
    """
    spark, vocabulary = docs.sparkSession, read_vocabulary(folder)
    out = (docs.withColumn("ids", encode_column(spark, F.col("text"), vocabulary))
           .withColumn("n_tokens", F.expr("cast(octet_length(ids) div 4 as long)")))
    return out.withColumn("offsets", offsets_column(spark, F.col("text"), vocabulary)) if offsets else out


def decode_documents(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of ``ids``, equal to the UTF-8 bytes of the text they came from."""
    return encoded.withColumn("decoded", decode_column(encoded.sparkSession, F.col("ids"), read_vocabulary(folder)))
