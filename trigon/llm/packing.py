"""Packs tokenised documents into training sequences by vector best fit.

Every document becomes its token ids and an end mark. Only documents longer than a
sequence are cut, into pieces of full length with the shorter one first. A sequence has
three capacities: tokens, documents and attention cost (the sum of squared lengths, as
attention stays within a document). Pieces are placed from the longest down, each into
the sequence that has room in every respect and whose remaining capacities fit it best:
by the least norm of what would remain, or by the largest dot product of need and room.

Pieces are dealt at random into groups of fixed size, packed apart. A group leaves at
most a few unfilled sequences among thousands, so the loss doesn't grow with the data.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.storage import cut_lineage

SEQUENCE_TOKENS = 1024
END_ID = 2
GROUP_PIECES = 8_192
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: Words whose ids a worker remembers; it starts anew when there are more.
REMEMBERED = 800_000

#: How the vocabulary splits a text before it joins bytes, and its one control string.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTROL = {"<|endoftext|>": 50256}

#: White space around a space, where a split depends on more than one word.
UNEVEN = re.compile(r"\s \s|\s \Z")


class TokenIds(dict):
    """Token ids of texts, equal to those of the whole text but made word by word.

    A byte-level vocabulary never joins a word and the space after it, so a text can be cut
    before every single space, and the ids of repeated words are looked up here. Texts with
    other white space next to a space are encoded whole.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=CONTROL)

    def whole(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.whole(" " + word) if "<|" in word else array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        if len(word) < 40:
            self[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        if UNEVEN.search(text):
            return self.whole(text)
        if len(self) > REMEMBERED:
            self.clear()
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


@cache
def _token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def token_pieces(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length and a checksum of its ids.

    A null text counts as empty, and has its end mark as its only token. ``keep`` names
    columns of ``docs`` to repeat on each piece.
    """
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    end = np.array([END_ID], "<u4").tobytes()
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = "".join(f"`{c}` {kinds[c]}, " for c in ("doc_id", *keep)) + "piece int, start long, length long, ids_crc32 long"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _token_ids(path)
        for batch in batches:
            rows, out = [], []
            for i, text in enumerate(batch["text"]):
                ids = encode(text or "") + end
                total = len(ids) // 4
                bounds = [0, *range((total - 1) % length + 1, total + 1, length)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(i)
                    out.append((piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            pieces = pd.DataFrame(out, columns=["piece", "start", "length", "ids_crc32"])
            yield pd.concat([batch[["doc_id", *keep]].iloc[rows].reset_index(drop=True), pieces], axis=1)

    return docs.select("doc_id", *keep, "text").mapInPandas(run, schema)


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], by: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of each piece; ``lengths`` must fall.

    ``capacity`` holds a sequence's tokens, documents and attention cost. ``by`` is "norm"
    or "dot". Sums are relative to the capacities, which makes them comparable.
    """
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    scale = 1 / np.array(capacity, float)
    room, open_ids = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = n = 0  # sequences so far, and those of them that may still have room
    shortest = needs[-1] if len(lengths) else None
    for i, need in enumerate(needs):
        fits = np.flatnonzero((room[:n] >= need).all(axis=1))
        if len(fits):
            left = room[fits]
            worth = (left * scale * need * scale).sum(axis=1) if by == "dot" else -(((left - need) * scale) ** 2).sum(axis=1)
            at = fits[worth.argmax()]
        else:
            at, n = n, n + 1
            room[at], open_ids[at] = capacity, made
            made += 1
        sequence[i], offset[i] = open_ids[at], capacity[0] - room[at, 0]
        room[at] -= need
        if (room[at] < shortest).any():
            n -= 1  # full: the last open one takes its place
            room[at], open_ids[at] = room[n], open_ids[n]
    return sequence, offset


def pack(
    pieces: DataFrame,
    length: int = SEQUENCE_TOKENS,
    max_documents: int | None = None,
    max_attention: float | None = None,
    by: str = "norm",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, replacing columns of those names.

    Without limits on documents and attention only tokens bind, and sequences are fewest.
    A limit on attention must admit a piece of full length. No pieces: no rows.
    """
    capacity = (length, max_documents or length, max_attention or float(length) ** 2)
    if capacity[2] < length**2:
        raise ValueError("max_attention must admit a document that fills a sequence")
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    alone = (-1 - F.monotonically_increasing_id()).alias("sequence_id")
    full = pieces.where(F.col("length") == length).select("*", alone, F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < length)
    groups = max(1, math.ceil(rest.count() / group_pieces))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = best_fit(group["length"].to_numpy(), capacity, by)
        return group.assign(sequence_id=sequence * groups + group["_group"], offset=offset).drop(columns="_group")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    grouped = rest.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return grouped.groupBy("_group").applyInPandas(place, f"{fields}, sequence_id long, offset long").unionByName(full)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs documents into as few sequences as the method can, with tokens as the only limit."""
    return pack(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]))
