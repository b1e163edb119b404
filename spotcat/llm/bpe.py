"""Byte-pair encoding of texts of any length, and decoding.

A long text is halved until its parts are short enough to be encoded side by
side on the cluster. Parts are joined two by two: the tokens around the joint
are encoded again, in growing windows, until the window begins with the left
part's tokens and ends with the right part's. Every two neighbours in the
result then stand side by side in an encoding, which makes it the encoding of
the whole text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotcat.session import materialize

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = "<|endoftext|>"
#: Bytes that a window shares with either part at least.
AGREED = 32


class Codec:
    """A byte-level vocabulary; its end-of-text mark, which follows the last rank, is one token."""

    def __init__(self, ranks: str):
        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END: len(merges)})
        self.size = np.zeros(len(merges) + 1, np.int64)
        for token, rank in merges.items():
            self.size[rank] = len(token)
        self.size[-1] = len(END)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)

    def bytes_of(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())

    def begins(self, ids: np.ndarray, at: int) -> bool:
        """Whether a character begins with the token at a position."""
        return at <= 0 or at >= len(ids) or self.bytes_of(ids[at : at + 1])[0] & 0xC0 != 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of two texts' concatenation, from the encodings of the two."""
        reach = 4 * AGREED
        while True:
            low = len(left) - int(np.searchsorted(np.cumsum(self.size[left[-reach:]][::-1]), reach)) - 1
            high = int(np.searchsorted(np.cumsum(self.size[right[:reach]]), reach)) + 1
            low, high = max(low, 0), min(high, len(right))
            while not self.begins(left, low):
                low -= 1
            while not self.begins(right, high):
                high += 1
            window = self.encode((self.bytes_of(left[low:]) + self.bytes_of(right[:high])).decode())
            if self.agree(window, left[low:], low == 0) and self.agree(window[::-1], right[:high][::-1], high == len(right)):
                return np.concatenate([left[:low], window, right[high:]])
            reach *= 2

    def agree(self, window: np.ndarray, part: np.ndarray, complete: bool) -> bool:
        """Whether both begin with the same tokens for long enough, or the part is complete anyway."""
        n = min(len(window), len(part))
        differ = np.flatnonzero(window[:n] != part[:n])
        return complete or int(self.size[part[: differ[0] if len(differ) else n]].sum()) >= AGREED

    def concatenated(self, parts: list[np.ndarray]) -> np.ndarray:
        """All parts joined, neighbours first."""
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=2)
def codec(ranks: str) -> Codec:
    return Codec(ranks)


def halves(text: str, most: int) -> list[str]:
    """The text halved again and again, until no part has more than ``most`` characters."""
    if len(text) <= most:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], most) + halves(text[middle:], most)


def encoded(text: Column, ranks: str) -> Column:
    """The token ids of a text column, packed as little-endian 32-bit integers."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        known = codec(ranks)
        return pd.Series([known.encode(text).tobytes() for text in texts], dtype=object)

    return ids(text)


def decoded(ids: Column, ranks: str) -> Column:
    """The text of packed token ids; bytes that are no character become replacement characters."""

    @F.pandas_udf("string")
    def texts(packed: pd.Series) -> pd.Series:
        known = codec(ranks)
        return pd.Series([known.bytes_of(np.frombuffer(ids, np.uint32)).decode(errors="replace") for ids in packed], dtype=object)

    return texts(ids)


def results(encodings: Iterable[np.ndarray], known: Codec, digests: bool) -> pd.DataFrame:
    """The packed ids of each text, or what identifies them and the text that they decode to."""
    if not digests:
        return pd.DataFrame({"ids": [ids.tobytes() for ids in encodings]})
    found = [(len(ids), sha256(ids.tobytes()).hexdigest(), sha256(known.bytes_of(ids).decode(errors="replace").encode()).hexdigest()) for ids in encodings]
    return pd.DataFrame(found, columns=["n_tokens", "ids_sha256", "decoded_sha256"])


def encode_documents(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", most: int = 1 << 15, digests: bool = False) -> DataFrame:
    """``key, ids`` for every row of ``docs``; a null text counts as empty and has no ids.

    Texts of more than ``most`` characters are encoded in parts, spread over the cluster, and joined.
    With ``digests``, ``n_tokens, ids_sha256, decoded_sha256`` take the place of the ids, which then never leave their task.
    """
    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids binary"

    @F.pandas_udf(kind)
    def told(texts: pd.Series) -> pd.DataFrame:
        known = codec(ranks)
        return results(map(known.encode, texts), known, digests)

    whole = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    short = whole.where(F.length("text") <= most).select("key", told.asNondeterministic()("text").alias("told")).select("key", "told.*")
    # Stored, so that a row keeps its number when a task is run again.
    long = materialize(whole.where(F.length("text") > most).withColumn("row", F.monotonically_increasing_id()), "long_texts")

    @F.pandas_udf("array<string>")
    def parted(texts: pd.Series) -> pd.Series:
        return pd.Series([halves(text, most) for text in texts], dtype=object)

    @F.pandas_udf(kind)
    def joined(parts: pd.Series) -> pd.DataFrame:
        known = codec(ranks)
        return results((known.concatenated([np.frombuffer(part, np.uint32) for part in row]) for row in parts), known, digests)

    parts = long.select("row", F.posexplode(parted("text")).alias("i", "part")).repartition("row", "i")
    pieces = parts.select("row", F.struct("i", encoded(F.col("part"), ranks).alias("ids")).alias("piece"))
    whole_ids = pieces.groupBy("row").agg(F.sort_array(F.collect_list("piece")).alias("pieces")).select("row", joined.asNondeterministic()(F.col("pieces.ids")).alias("told"))
    return short.union(long.select("row", "key").join(whole_ids, "row").select("key", "told.*")).withColumnRenamed("key", key)
