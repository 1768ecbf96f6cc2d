"""Find test items inside training documents through a positional inverted index.

The index is a stored table of postings: one row per occurrence of a term in a document, with its
position.  A stretch of item words occurs in a document only if its two rarest terms do, at the
right distance.  So the posting lists of those two terms are shifted by the terms' places in the item
and intersected; only what is left is compared with the whole text.  For proximity matches, where the
words may stand in any order, the two lists need only come close to each other.  All steps are
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.functions.evaluation import evaluate_once
from blightwatch.plans.output import stored

WINDOW = 10
# Words more than the phrase's own among which a proximity match may be spread.
SLACK = 5
# Tables derived from the items are broadcast up to this many rows (some tens of MB); above, Spark chooses the join.
BROADCAST_ROWS = 500_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def word_list(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters.  NULL has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _bounded(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows are few enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def item_words(spark: SparkSession, items: DataFrame) -> DataFrame:
    """The distinct items that have words: item (a key), item_id, words."""
    words = items.select("item_id", word_list(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    return stored(spark, words.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words"), "items")


def posting_lists(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Write the index: term, doc, position for every occurrence of an item's term in ``docs``.

    ``docs`` has doc (a key) and text; terms are 64-bit hashes.  Terms that no item holds can't take
    part in a match and are left out.
    """
    terms = stored(spark, items.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term")).distinct(), "terms")
    placed = docs.select("doc", F.posexplode(word_list(F.col("text"))).alias("position", "word"))
    return stored(spark, placed.select(F.xxhash64("word").alias("term"), "doc", "position").join(_bounded(terms), "term"), "postings")


def _by_count(postings: DataFrame, items: DataFrame) -> DataFrame:
    """The places of each item, rarest term first: item, by_count (n, place, term), size."""
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    placed = items.select("item", F.posexplode("words").alias("place", "word")).withColumn("term", F.xxhash64("word"))
    counted = placed.join(counts, "term", "left").select("item", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term").alias("at"))
    return counted.groupBy("item").agg(F.array_sort(F.collect_list("at")).alias("by_count"), F.count("*").cast("int").alias("size"))


def _each_window(window: int, choose: Callable[[Column], Column]) -> Column:
    """What ``choose`` takes from each window's places, rarest term first, without repeats."""
    starts = F.sequence(F.lit(0), F.greatest(F.col("size") - window, F.lit(0)))
    return F.array_distinct(F.transform(starts, lambda s: choose(F.filter("by_count", lambda a: (a.place >= s) & (a.place < s + window)))))


def rare_places(postings: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The places of the two rarest terms of every window of every item: item, needed, place, term."""
    chosen = F.explode(F.array_distinct(F.flatten(_each_window(window, lambda inside: F.slice(inside, 1, 2))))).alias("at")
    return _by_count(postings, items).select("item", F.least("size", F.lit(2)).alias("needed"), chosen).select("item", "needed", "at.place", "at.term")


def rare_pairs(postings: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The two rarest different terms of every window of every item: item, pair (their key), needed, term."""
    different = lambda inside: F.slice(F.array_distinct(F.transform(inside, lambda a: a.term)), 1, 2)
    pairs = _by_count(postings, items).select("item", F.explode(_each_window(window, different)).alias("terms"))
    return pairs.select("item", F.xxhash64("terms").alias("pair"), F.size("terms").alias("needed"), F.explode("terms").alias("term"))


def alignments(spark: SparkSession, postings: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where items may occur: doc, item, shift (the document position of the item's first word).

    Kept are shifts at which the posting lists of at least two rare terms meet (one, for items of one word).
    """
    rare = stored(spark, rare_places(postings, items, window), "rare-places")
    shifted = postings.join(_bounded(rare), "term").select("doc", "item", (F.col("position") - F.col("place")).alias("shift"), "needed")
    return shifted.groupBy("doc", "item", "shift").agg(F.count("*").alias("met"), F.first("needed").alias("needed")).where("met >= needed").select("doc", "item", "shift")


def meetings(spark: SparkSession, postings: DataFrame, items: DataFrame, reach: int, window: int = WINDOW) -> DataFrame:
    """Where words of items come close: doc, item, area.

    Area k is the document's words from (k - 1) * reach on, 2 * reach of them, so any stretch of ``reach`` words
    lies within one.  Kept are areas that hold the two rarest terms of a window.
    """
    rare = stored(spark, rare_pairs(postings, items, window), "rare-pairs")
    own = F.floor(F.col("position") / reach).cast("int")
    area = F.explode(F.array(own, own + 1)).alias("area")
    close = postings.join(_bounded(rare), "term").select("doc", "item", "pair", "needed", "term", area)
    # the two terms of a pair differ, so both are there if the least and the greatest do
    met = close.groupBy("doc", "item", "pair", "area").agg(F.min("term").alias("a"), F.max("term").alias("b"), F.first("needed").alias("needed"))
    return met.where("needed = 1 OR a <> b").select("doc", "item", "area").distinct()


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as one column, own, beside a key and its text, so that no column of it can clash."""
    text = F.col("text").cast("string")
    return docs.select(F.struct("*").alias("own"), F.xxhash64("doc_id", text).alias("doc"), text.alias("text"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is read there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _equal_runs(at: Column, shift: Column, window: int) -> Column:
    """Stretches (start, end) of the document's words that equal the phrase laid at ``shift``, a whole window or more."""
    same = lambda i: F.coalesce(F.get("words", shift + i) == F.get(at.phrase, i), F.lit(False))
    edge = lambda equal, step: F.filter(equal, lambda x, n: F.coalesce(F.get(equal, n + step) != x + step, F.lit(True)))
    stretch = lambda first, last: F.struct((shift + first).alias("start"), (shift + last + 1).alias("end"))
    equal = F.filter(F.sequence(F.lit(0), F.size(at.phrase) - 1), same)
    runs = _once(equal, lambda places: F.zip_with(edge(places, -1), edge(places, 1), stretch))
    return F.filter(runs, lambda run: run.end - run.start >= F.least(F.size(at.phrase), F.lit(window)))


def _merged(runs: Column) -> Column:
    """Overlapping and touching stretches as one, in order."""
    kind = "struct<done:array<struct<start:int,end:int>>,start:int,end:int>"
    none = F.struct(F.array().alias("done"), F.lit(0).alias("start"), F.lit(0).alias("end")).cast(kind)
    closed = lambda state: F.when(state.end > state.start, F.concat(state.done, F.array(F.struct(state.start.alias("start"), state.end.alias("end"))))).otherwise(state.done)
    longer = lambda state, run: F.struct(state.done.alias("done"), state.start.alias("start"), F.greatest(state.end, run.end).alias("end"))
    fresh = lambda state, run: F.struct(closed(state).alias("done"), run.start.alias("start"), run.end.alias("end"))
    return F.aggregate(F.array_sort(runs), none, lambda state, run: F.when(run.start <= state.end, longer(state, run)).otherwise(fresh(state, run)).cast(kind), closed)


def _near(at: Column, window: int, slack: int) -> Column:
    """Whether all words of a window of the phrase stand within ``slack`` more words than it has, in one of the areas."""
    size = F.least(F.size(at.phrase), F.lit(window))
    reach = size + slack
    starts = F.sequence(F.lit(0), F.size(at.phrase) - size)
    wanted = F.array_distinct(F.transform(starts, lambda s: F.array_distinct(F.slice(at.phrase, s + 1, size))))
    holds = lambda words, phrase: F.size(F.array_except(phrase, words)) == 0
    stretches = lambda area: F.sequence(F.lit(1), F.greatest(F.size(area) - reach + 1, F.lit(1)))
    within = lambda area: F.exists(F.filter(wanted, lambda w: holds(area, w)), lambda w: F.exists(stretches(area), lambda o: holds(F.slice(area, o, reach), w)))
    words = lambda k: F.slice(F.col("words"), F.greatest((k - 1) * (window + slack), F.lit(0)) + 1, F.when(k > 0, 2 * (window + slack)).otherwise(window + slack))
    return F.exists(at.areas, lambda k: _once(words(k), within))


def phrase_matches(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int | None = None) -> DataFrame:
    """Every document with the phrases it shares with test items.

    A phrase is ``window`` consecutive words of an item, or a whole shorter item.  Words are runs of
    letters and digits, A-Z lower-cased.  To the columns of ``docs`` (doc_id and text are needed) are
    added: n_words; hit_positions, the sorted places of words inside any occurrence of a phrase; and
    hit_items, the sorted ids, as strings, of the items whose phrases occur.  With ``slack``, near_items
    lists the items of which all words of a phrase occur, in any order, within a stretch of at most
    ``slack`` more words than the phrase has.  Columns of ``docs`` with these names are replaced.
    Documents without a match, and NULL or empty texts, have empty lists.  An item without item_id marks
    words but is not listed; repeated items count once.  Occurrences are kept as stretches of words, so
    very repetitive texts need no more memory than they have words.
    """
    items = item_words(spark, items)
    keyed = _keyed(docs)
    postings = posting_lists(spark, keyed.select("doc", "text"), items)
    spots = alignments(spark, postings, items, window).withColumn("area", F.lit(None).cast("int"))
    if slack is not None:
        spots = spots.unionByName(meetings(spark, postings, items, window + slack, window).withColumn("shift", F.lit(None).cast("int")))
    places = spots.groupBy("doc", "item").agg(F.collect_list("shift").alias("shifts"), F.collect_list("area").alias("areas")).join(_bounded(items), "item")
    at = F.struct(F.col("item_id").cast("string").alias("item_id"), F.col("words").alias("phrase"), "shifts", "areas")
    found = stored(spark, places.groupBy("doc").agg(F.collect_list(at).alias("found")), "alignments")

    # always a shuffle join: the plan, and with it the disk it needs, is the same at every size
    rows = keyed.join(found.hint("merge"), "doc", "left").drop("doc")
    rows = evaluate_once(rows.withColumn("words", word_list(F.col("text"))), "words")
    runs = lambda at: F.flatten(F.transform(at.shifts, lambda shift: _equal_runs(at, shift, window)))
    near = (lambda at: _near(at, window, slack)) if slack is not None else (lambda at: F.lit(False))
    hits = F.transform("found", lambda at: F.struct(at.item_id.alias("item_id"), _once(runs(at), _merged).alias("runs"), near(at).alias("near")))
    none = F.array().cast("array<struct<item_id:string,runs:array<struct<start:int,end:int>>,near:boolean>>")
    rows = evaluate_once(rows.withColumn("hits", F.coalesce(hits, none)), "hits")
    named = lambda keep: F.array_sort(F.array_distinct(F.transform(F.filter("hits", lambda h: keep(h) & h.item_id.isNotNull()), lambda h: h.item_id)))
    added = {
        "n_words": F.size("words").cast("long"),
        "hit_positions": F.flatten(F.transform(_merged(F.flatten("hits.runs")), lambda run: F.sequence(run.start, run.end - 1))),
        "hit_items": named(lambda h: F.size(h.runs) > 0),
        **({"near_items": named(lambda h: h.near)} if slack is not None else {}),
    }
    return rows.select(*[F.col(f"own.`{c}`") for c in docs.columns if c not in added], *[value.alias(name) for name, value in added.items()])
