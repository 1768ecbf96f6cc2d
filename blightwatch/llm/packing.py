"""Pack tokenized documents into as few fixed-length training sequences as possible.

Pieces are dealt into groups of bounded size.  Each group is packed best-fit, longest piece first.
A packed sequence over half full can't take in another such sequence, so it is final.  The few that
are at most half full become items of the next round, in which they are packed together in the same
way, until one group holds them all.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.plans.output import stored

LENGTH = 2048
GROUP_ITEMS = 5_000
END = 0

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_WORDS = 400_000


class _Tokens(dict):
    """Token ids, as bytes, of a text part that starts with its space; kept for parts seen before."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})

    def __missing__(self, part: str) -> bytes:
        ids = self.whole(" " + part)
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(part) < 40:
            self[part] = ids
        return ids

    def whole(self, text: str) -> bytes:
        import numpy as np

        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text.  A single space before a visible character always starts a new token, so the
        parts between such spaces are encoded one by one; other texts are encoded whole."""
        if not text or _LOOSE_SPACE.search(text):
            return self.whole(text)
        first, *parts = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, parts))


_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")


@lru_cache(maxsize=2)
def _tokens(folder: str) -> _Tokens:
    return _Tokens(folder)


def token_ids(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Token ids of a text and then id 0, as little-endian unsigned 32-bit numbers.  NULL counts as empty.

    The ids are those of the tokenizer file byte_bpe_50k in ``tokenizer_dir`` (default: the folder
    that TOKENIZER_DIR names on each machine).
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encode = _tokens(tokenizer_dir or os.environ["TOKENIZER_DIR"]).encode
        end = END.to_bytes(4, "little")
        return pa.array([encode(t or "") + end for t in texts.to_pylist()], pa.binary())

    return ids(text)


def token_pieces(docs: DataFrame, length: int = LENGTH, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids (binary).

    A document of more than ``length`` tokens is cut so that only its first piece may be shorter.
    """
    ids = docs.select("doc_id", token_ids(F.col("text").cast("string"), tokenizer_dir).alias("all_ids"))
    sized = ids.withColumn("size", (F.octet_length("all_ids") / 4).cast("long"))
    last = F.floor((F.col("size") - 1) / length)
    cut = sized.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("n"))
    start = F.greatest(F.lit(0), F.col("size") - (F.col("last") - F.col("n") + 1) * length)
    end = F.col("size") - (F.col("last") - F.col("n")) * length
    placed = cut.select("doc_id", F.col("n").cast("int").alias("piece"), start.alias("start"), (end - start).alias("length"), "all_ids")
    return placed.withColumn("ids", F.substring("all_ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))).drop("all_ids")


def best_fit(sizes: list[int], length: int) -> tuple[list[int], list[int], list[int]]:
    """Put each size, longest first, where it leaves the least room: (bin, offset) per size, fill per bin."""
    bins, offsets, fills = [0] * len(sizes), [0] * len(sizes), []
    with_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set while a bin has room for exactly r
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        fitting = rooms >> sizes[k]
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + sizes[k]
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = length, len(fills)
            fills.append(0)
        bins[k], offsets[k] = at, fills[at]
        fills[at] += sizes[k]
        left = room - sizes[k]
        if left:
            with_room[left].append(at)
            rooms |= 1 << left
    return bins, offsets, fills


def _pack_group(length: int):
    def task(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("item")
        bins, offsets, fills = best_fit(rows["length"].to_pylist(), length)
        items = rows["item"].to_pylist()
        names = {}
        for item, at in zip(items, bins, strict=True):
            names.setdefault(at, item)  # a sequence is named by its first item
        return pa.table({"item": rows["item"], "sequence_id": pa.array([names[b] for b in bins], pa.int64()), "offset": pa.array(offsets, pa.int64()), "fill": pa.array([fills[b] for b in bins], pa.int64())})

    return task


def _round(items: DataFrame, count: int, length: int) -> DataFrame:
    """Pack items (item, length) in groups of about GROUP_ITEMS: item, sequence_id, offset, fill."""
    groups = -(-count // GROUP_ITEMS)
    dealt = items.select("item", "length", F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInArrow(_pack_group(length), "item long, sequence_id long, offset long, fill long")


def pack(spark: SparkSession, items: DataFrame, length: int = LENGTH) -> DataFrame:
    """Place items (item: a unique long; length: 1 to ``length``): item, sequence_id, offset."""
    count = items.count()
    if not count:
        return items.select("item", F.col("item").alias("sequence_id"), F.col("length").cast("long").alias("offset"))
    placed = stored(spark, _round(items, count, length), "packed")
    one_group = count <= GROUP_ITEMS
    while not one_group:
        loose = placed.where(F.col("fill") <= length // 2).groupBy(F.col("sequence_id").alias("item")).agg(F.first("fill").alias("length"))
        loose = stored(spark, loose, "loose")
        count = loose.count()
        if count < 2:
            break
        one_group = count <= GROUP_ITEMS
        moved = stored(spark, _round(loose, count, length), "merged").select(F.col("item").alias("sequence_id"), F.col("sequence_id").alias("into"), F.col("offset").alias("after"), F.col("fill").alias("new_fill"))
        joined = placed.join(moved, "sequence_id", "left")
        placed = joined.select("item", F.coalesce("into", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("after", F.lit(0))).alias("offset"), F.coalesce("new_fill", "fill").alias("fill"))
        placed = placed if one_group else stored(spark, placed, "packed")
    return placed.select("item", "sequence_id", "offset")


def pack_documents(spark: SparkSession, docs: DataFrame, length: int = LENGTH, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    One row per piece; offset is its place in its sequence, without gaps from 0.  A NULL or empty text
    is one piece, the end token.  Repeated rows are packed each on their own; other columns are ignored.
    """
    pieces = token_pieces(docs, length, tokenizer_dir).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    pieces = stored(spark, pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(spark, pieces.select("item", "length"), length), "item").drop("item")


def sequence_ids(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """The token ids of every packed sequence: sequence_id, ids (binary), from ``token_pieces`` and ``pack_documents``.

    doc_id must be unique here; a sequence is at most one length of ids, so it always fits in a task.
    """
    joined = pieces.select("doc_id", "piece", "ids").join(packed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    ordered = joined.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return ordered.select("sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))
