"""Remove passages that an earlier document already has, word for word.

1. Every window of a fixed number of words gets a Rabin-Karp hash.
2. Spark brings equal windows together.  A window is repeated in a document if one with a smaller id has it.
   Among a task's neighbouring documents this is settled on the spot, so a passage that many documents share
   sends one question for some thousand documents, not one for each.
3. A document's repeated windows merge into maximal intervals of words, which are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightwatch.llm.words import Words, byte_table, hash_words, mix, runs
from blightwatch.plans.output import stored

WIDTH = 13
_BASE = np.uint64(0x9FB21C651E98DF25)
# Words between white space, with capitals as they are.
_CASED = byte_table(b" \t\n\v\f\r", fold_case=False)
# Windows compared within a task at once, which bounds its memory; a longer text is compared whole.
SETTLED = 2_000_000
_ROWS = 1 << 17


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows within each text of a run: hash, text, and place of the first word in its text."""
    texts = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    n = max(0, len(texts) - width + 1)
    first = np.flatnonzero(texts[:n] == texts[width - 1 :][:n])
    hashes = np.zeros(n, np.uint64)
    for k in range(width):
        hashes = hashes * _BASE + words.hashes[k : k + n]
    return mix(hashes[first]), texts[first], first - words.bounds[texts[first]]


def _settle(windows: np.ndarray, owners: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each window and document: window, doc_id, known.

    known is 0 if no smaller document here has the window, and otherwise a running number.
    """
    order = np.lexsort((owners, windows))
    new = np.ones(len(order), bool)
    new[1:] = np.diff(windows[order]) != 0
    single = new.copy()
    single[1:] |= np.diff(owners[order]) != 0
    known = np.full(len(order), -1, np.int32)
    known[order[single]] = np.where(new, 0, np.arange(len(order)))[single]
    # in the order of the texts: neighbouring rows of one document compress well
    kept = np.flatnonzero(known >= 0)
    for at in range(0, len(kept), _ROWS):
        part = kept[at : at + _ROWS]
        yield pa.RecordBatch.from_arrays([pa.array(windows[part].view(np.int64)), pa.array(owners[part]), pa.array(known[part])], ["window", "doc_id", "known"])


def _questions(width: int):
    """The windows of all documents of a task, settled among about SETTLED windows at a time."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, data, bounds in runs(batch.column("text")):
                hashes, texts, _ = window_hashes(hash_words(data, bounds, _CASED), width)
                found.append((hashes, ids[row + texts]))
                size += len(hashes)
                if size >= SETTLED:
                    yield from _settle(*map(np.concatenate, zip(*found, strict=True)))
                    found, size = [], 0
        if size:
            yield from _settle(*map(np.concatenate, zip(*found, strict=True)))

    return task


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """The windows (hashes) of each document that a document with a smaller id has too: doc_id, windows."""
    asked = docs.mapInArrow(_questions(width), "window long, doc_id long, known int")
    # rows that are settled already are dealt by their number, so no task gets all copies of a common window
    first = F.min("doc_id").over(Window.partitionBy("window", "known"))
    repeated = asked.withColumn("first", first).where("known > 0 OR first < doc_id")
    return repeated.groupBy("doc_id").agg(F.collect_list("window").alias("windows"))


def intervals(starts: np.ndarray, width: int) -> np.ndarray:
    """Merge windows at sorted ``starts`` into maximal intervals of words: rows of (start, end), end excluded."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    cuts = np.flatnonzero(np.diff(starts) > width)
    return np.stack([starts[np.r_[0, cuts + 1]], starts[np.r_[cuts, len(starts) - 1]] + width], axis=1)


def _cleaner(width: int):
    """A function of text and repeated windows: what is removed, and what is left."""
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("struct<n_words:long,removed:array<struct<start:int,end:int>>,kept_text:string>")
    def clean(texts: pa.Array, windows: pa.Array) -> pa.Array:
        sizes, removed, kept = [], [], []
        for row, data, bounds in runs(texts):
            repeated = windows.slice(row, len(bounds) - 1).to_pylist()
            hashes, owners, places = window_hashes(hash_words(data, bounds, _CASED), width)
            edges = np.searchsorted(owners, np.arange(len(bounds)))
            raw = data.tobytes()
            for k, known in enumerate(repeated):
                words = raw[bounds[k] : bounds[k + 1]].split()
                sizes.append(len(words))
                own = slice(edges[k], edges[k + 1])
                gaps = intervals(places[own][np.isin(hashes[own], np.array(known, np.int64).view(np.uint64))], width).tolist() if known else []
                for start, end in reversed(gaps):
                    del words[start:end]
                removed.append([{"start": start, "end": end} for start, end in gaps])
                kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.string())], ["n_words", "removed", "kept_text"])

    return clean


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every document without the words that lie in a window of ``width`` words which an earlier document has.

    Earlier means a smaller doc_id; windows are judged on the texts as given, not on what is left of them.
    Words are runs of anything but white space, compared as they are written.  Returns doc_id; n_words;
    removed, the intervals of removed words (start, end excluded); and kept_text, the other words joined by
    one space.  Other columns are ignored.  NULL and empty texts have no words, texts shorter than a window
    stay whole, and a row without doc_id stays whole and takes nothing from others.  Rows that share an id
    take nothing from each other.  Windows are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    repeated = stored(spark, repeated_windows(docs.where("doc_id IS NOT NULL"), width), "repeated-windows")
    found = docs.join(repeated.hint("merge"), "doc_id", "left")
    return found.select("doc_id", _cleaner(width)("text", "windows").alias("own")).select("doc_id", "own.*")
