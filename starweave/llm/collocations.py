"""Phrases whose words belong together, scored by how seldom their parts occur apart.

Every place in the texts has one window: its word and those that follow it up to
the longest phrase, padded at the end of a piece. Only these windows are counted.
A rollup then sums them over ever shorter beginnings, which gives the counts of
all shorter phrases and of the single words.

Most windows occur once, and little of them is part of a frequent phrase. So
words and pairs are counted first under a hash, then the longer phrases made of
frequent pairs, and a window is padded from where its beginning gets too rare.
The frequent hashes are marked in a bitmap of fixed size: where it marks too
many, more windows are counted than needed, and the results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.tables import kept, table, written

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
CONTAINED_PERCENT = 80
# Bits of the bitmap of frequent phrases, 16 MB.
HASH_BITS = 1 << 27
# Words that a task counts together; only memory depends on it.
WORDS_AT_ONCE = 1_500_000

_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\n" * 10)
_HASHED = "phrase long, n long"
_HASH_MASK = np.uint64((1 << 40) - 1)  # short hashes take less room in shuffles; only the bitmap is made of them
_BREAK, _PAD = 0, 1  # numbers of the end of a piece and of "no word"


def _hashed(words: Iterable[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(list(words), object), categorize=False)


class _Words:
    """The words of many texts as numbers, apart for each language."""

    def __init__(self):
        self.known: dict[bytes, int] = {b"\xff": _BREAK, b"": _PAD}  # neither is ever a word
        self.texts: dict[str, list[np.ndarray]] = {}
        self.count = 0

    def add(self, lang: str, text: bytes) -> None:
        # bytes.lower() changes A-Z alone, and split() parts at ASCII white space.
        words = (text.lower().translate(_BREAKS) + b"\n").replace(b"\n", b" \xff ").split()
        known = self.known
        for word in set(words).difference(known):
            known[word] = len(known)
        self.texts.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
        self.count += len(words)

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hashed(self.known)

    def by_lang(self) -> Iterator[tuple[str, np.ndarray]]:
        for lang, parts in self.texts.items():
            yield lang, np.concatenate(parts)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    words = _Words()
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text").cast(pa.binary())):
            words.add(lang.as_py(), text.as_py())
            if words.count >= WORDS_AT_ONCE:
                yield words
                words = _Words()
    if words.count:
        yield words


def _beginnings(words: _Words, lang: str, numbers: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words from every place: a hash of them in this language, and whether they lie in one piece."""
    count = len(numbers)
    numbers = np.r_[numbers, np.full(longest - 1, _BREAK, numbers.dtype)]
    hashes = words.hashes[numbers]
    key, whole = hashes[:count] ^ _hashed([lang.encode()]), numbers[:count] != _BREAK
    yield key & _HASH_MASK, whole
    for i in range(1, longest):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i:i + count]
        whole = whole & (numbers[i:i + count] != _BREAK)
        yield key & _HASH_MASK, whole


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_hashed(longest: int, pairs: Broadcast | None = None) -> Callable:
    """Counts words and pairs; given the frequent pairs, the longer phrases made of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _in_parts(batches):
            for lang, numbers in words.by_lang():
                for length, (keys, whole) in enumerate(_beginnings(words, lang, numbers, longest), 1):
                    if pairs is None:
                        counted = whole
                    elif length == 1:
                        continue
                    elif length == 2:
                        linked = counted = whole & _marked(pairs.value, keys)
                        continue
                    else:
                        counted = counted & np.r_[linked[length - 2:], np.zeros(length - 2, bool)][:len(keys)]
                    found, counts = np.unique(keys[counted], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["phrase", "n"])
    return run


def _frequent(hashed: DataFrame, min_count: int) -> np.ndarray:
    """Bitmap of the hashes that were counted often enough."""
    phrases = hashed.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    place = F.shiftright(F.col("phrase").bitwiseAND(HASH_BITS - 1), 6).alias("place")
    bits = phrases.select(place, F.expr("shiftleft(1L, CAST(phrase & 63 AS int))").alias("bit"))
    marked = bits.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most HASH_BITS / 64 rows
    bitmap = np.zeros(HASH_BITS // 64, np.int64)
    bitmap[marked["place"].to_numpy()] = marked["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _windows(words: _Words, lang: str, numbers: np.ndarray, longest: int,
             bitmap: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The different windows of 0, 1, ... words: the numbers of their words, column by column, and their counts."""
    places = np.flatnonzero(numbers != _BREAK)
    columns: list[np.ndarray] = []
    window = np.zeros(len(places), np.int64)  # equal for equal windows

    def different(chosen: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        counts = np.bincount(window[chosen])
        example = np.zeros(len(counts), np.int64)
        example[window[chosen]] = np.flatnonzero(chosen)
        found = np.flatnonzero(counts)
        return [c[example[found]] for c in columns], counts[found]

    for i, (keys, whole) in enumerate(_beginnings(words, lang, numbers, longest)):
        longer = whole[places] & _marked(bitmap, keys[places])
        yield different(~longer)
        places = places[longer]
        columns = [*(c[longer] for c in columns), numbers[places + i]]
        window = np.unique(window[longer] << 32 | columns[-1], return_inverse=True)[1] if i else columns[0].astype(np.int64)
    yield different(np.ones(len(places), bool))


def _count_windows(frequent: Broadcast, longest: int) -> Callable:
    names = [f"w{i}" for i in range(1, longest + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _in_parts(batches):
            texts = pa.array([b"" if w == b"\xff" else w for w in words.known], pa.binary()).cast(pa.string())
            for lang, numbers in words.by_lang():
                for columns, counts in _windows(words, lang, numbers, longest, frequent.value):
                    padding = [np.full(len(counts), _PAD)] * (longest - len(columns))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]).take(pa.array(np.zeros(len(counts), np.int64))),
                         *[texts.take(pa.array(c)) for c in [*columns, *padding]], pa.array(counts)], ["lang", *names, "n"])
    return run


def phrase_counts(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """Occurrences of every phrase of up to ``longest`` words that occurs at least
    ``min_count`` times in a language, and of all words together (an empty phrase).

    Returns lang, words (an array) and a. Overlapping occurrences all count.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    broadcast = docs.sparkSession.sparkContext.broadcast
    frequent = _frequent(texts.mapInArrow(_count_hashed(2), _HASHED), min_count)
    if longest > 2:
        frequent |= _frequent(texts.mapInArrow(_count_hashed(longest, broadcast(frequent)), _HASHED), min_count)
    names = [f"w{i}" for i in range(1, longest + 1)]
    windows = texts.mapInArrow(_count_windows(broadcast(frequent), longest),
                               f"lang string, {', '.join(f'{n} string' for n in names)}, n long")
    windows = written(windows.groupBy("lang", *names).agg(F.sum("n").alias("n")))
    # Most windows hold one word, and a rollup repeats each for every column.
    several, single = windows.where("w2 <> ''"), windows.where("w2 = ''")
    sums = _beginning_sums(several, names).where((F.size("words") < 2) | (F.col("a") >= min_count))
    return (sums.union(_beginning_sums(single, names[:1])).groupBy("lang", "words").agg(F.sum("a").alias("a"))
            .where((F.size("words") == 0) | (F.col("a") >= min_count)))


def _beginning_sums(windows: DataFrame, names: list[str]) -> DataFrame:
    """Occurrences of each beginning of the windows, the empty one included.

    Columns summed over are null and padding is empty text: what ends in padding
    repeats the count of a shorter beginning and is left out.
    """
    words = F.filter(F.array(*names), lambda w: w.isNotNull())
    return (windows.rollup("lang", *names).agg(F.sum("n").alias("a")).where("lang IS NOT NULL")
            .select("lang", words.alias("words"), "a")
            .where((F.size("words") == 0) | (F.get("words", F.size("words") - 1) != "")))


def _phrase(words: Column | str) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT,
                 contained_percent: int = CONTAINED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur least without each other.

    A phrase is 2 to ``longest`` words in a row within a piece of text, with at
    least ``min_count`` occurrences. Cut in two, it scores 2,000,000 times its
    count over the sum of the counts of both parts; the weakest cut decides (the
    first of equal ones). Phrases that lie in a longer one with at least
    ``contained_percent`` percent of their count are left out. Returns lang, rank
    (from 1), phrase, a (its count), l and r (those of its parts), n (all words
    of the language) and score, by score, count, then phrase.

    Pieces end at line ends and at . , ; : ! ? and words at spaces and tabs. A-Z
    count as lower case. Whole texts are read, however long; repeated rows count
    each time. A null language is 'und', a null text empty. Other columns are
    ignored. An empty table gives no rows.
    """
    counts = kept(phrase_counts(docs, longest, min_count))
    known = counts.where(F.size("words") > 0).select("lang", _phrase("words").alias("part"), F.col("a").alias("count"))
    phrases = counts.where(F.size("words") > 1).withColumn("phrase", _phrase("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _phrase(F.slice("words", 1, F.col("k"))).alias("first"),
                       _phrase(F.slice("words", F.col("k") + 1, F.lit(longest))).alias("rest"))
    for side, part in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(known.select("lang", F.col("part").alias(part), F.col("count").alias(side)), ["lang", part])
    score = F.expr("2000000BD * a div (CAST(l AS decimal(20,0)) + r)")
    weakest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # Every shorter phrase within a longer one, with the greatest count of those.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: _phrase(F.slice("words", start, size)))))
    around = (phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    own = (weakest.join(around, ["lang", "phrase"], "left")
           .where(F.expr(f"around IS NULL OR 100BD * around < {contained_percent}BD * a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where(F.size("words") == 0).select("lang", F.col("a").alias("n"))
    return (own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The leading collocations of each language in all documents."""
    return collocations(table(spark, folder, "documents"))
