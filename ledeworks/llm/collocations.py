"""Phrases whose words occur together more often than apart.

1. Words are counted for each language.  Every place in a text is the start of
   a *suffix*: the next few words of its piece.
2. Equal suffixes of a batch are added up.  The rest is routed by leading word,
   so that all suffixes of a phrase meet in one bucket; those of a word too
   frequent for one bucket are routed by two or three words.
3. A multikey quicksort orders each bucket's suffix pointers: it splits them in
   three by one word, and goes on to the next word in the equal part only.  An
   equal part is a phrase and its size the phrase's count.  Parts too small for
   a frequent phrase are abandoned.
4. Spark joins the counts of phrases and their parts and ranks the phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledeworks.llm.annotate import slices
from ledeworks.llm.words import joined, mix, utf8, word_hashes
from ledeworks.session import fresh_dir, shared_dir
from ledeworks.sources.tables import read_table

LONGEST = 4  # words of a phrase
BUCKET = 1_000_000  # suffixes that one task sorts at once
LOCAL = 1000  # a pair this frequent in one batch may need more than one bucket
BITS = 1 << 24  # size of the filter of frequent words
ENDS = b".,;:!?\n\x0b\x0c\r"  # what ends a piece
LETTERS = bytes(ord(".") if b in ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
END = word_hashes([b"."])[0]
NAMES = [*(f"w{k}" for k in range(LONGEST)), "counts"]


def piece_words(texts: list[bytes | None]) -> list[bytes]:
    """Lower-cased (A-Z) words of all texts, with a period after each piece."""
    return b".".join([(t or b"").translate(LETTERS) for t in texts] + [b""]).replace(b".", b" . ").split()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """The words of each language in each batch of (language, text), and their
    numbers: 0 for the end of a piece."""
    for batch in (part for whole in batches for part in slices(whole, 1, 16 << 20)):
        texts: dict[str, list] = {}
        for language, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            texts.setdefault(language, []).append(text)
        for language, some in texts.items():
            words = piece_words(some)
            hashes = word_hashes(words)
            yield language, words, np.where(hashes == END, 0, mix(hashes ^ np.uint64(xxhash.xxh3_64_intdigest(language.encode(), seed=1))))


def pair_numbers(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first) + second)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of each word: language, word, id (its number) and n.  Pairs
    that are frequent in a batch have rows without a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words, numbers in _by_language(batches):
            order = np.argsort(numbers)
            first = np.flatnonzero(np.r_[True, numbers[order][1:] != numbers[order][:-1]])
            counts = np.diff(np.r_[first, len(order)])
            first = order[first]
            if numbers[first[0]] == 0:
                first, counts = first[1:], counts[1:]
            pairs = np.sort(pair_numbers(numbers[:-1], numbers[1:])[(numbers[:-1] > 0) & (numbers[1:] > 0)])
            heavy = np.unique(pairs[: -LOCAL + 1][pairs[: -LOCAL + 1] == pairs[LOCAL - 1 :]])
            sizes = np.searchsorted(pairs, heavy, "right") - np.searchsorted(pairs, heavy)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * (len(first) + len(heavy)), pa.string()), pa.array([*(words[k].decode() for k in first), *[None] * len(heavy)], pa.string()),
                 pa.array(np.r_[numbers[first], heavy].view(np.int64)), pa.array(np.r_[counts, sizes].astype(np.int64))], ["language", "word", "id", "n"])

    counted = texts.mapInArrow(run, "language string, word string, id long, n long")
    return counted.groupBy("language", "word", "id").agg(F.sum("n").alias("n"))


def word_filter(frequent: DataFrame) -> np.ndarray:
    """A table of ``BITS`` flags that is true at the place of each ``id``, and
    hardly anywhere else while these are few.  Its size is fixed."""
    place = F.pmod("id", F.lit(BITS)) + 1
    rows = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((BITS // 32768, 4096), np.uint8)
    for row in rows:
        found[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return found.reshape(-1)


def _frequent(filter_: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers % np.uint64(BITS)
    return (filter_[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def route_suffixes(texts: DataFrame, buckets: int, known: np.ndarray, hot: np.ndarray, hot_pairs: np.ndarray) -> DataFrame:
    """Suffixes of two words or more, equal ones of a batch added up, packed by
    bucket.

    A suffix ends before the first word that is not frequent by the filter
    ``known``.  It is routed by its leading word, by two words if that is in
    ``hot``, and by three if these are in ``hot_pairs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, numbers in _by_language(batches):
            numbers = np.r_[np.where(_frequent(known, numbers), numbers, 0), np.zeros(LONGEST, np.uint64)]
            starts = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
            if not len(starts):
                continue
            words = [numbers[starts]]
            for k in range(1, LONGEST):
                words.append(np.where(words[-1] > 0, numbers[starts + k], 0))
            pair = pair_numbers(words[0], words[1])
            triple = pair_numbers(pair, words[2])
            lead = np.where(np.isin(words[0], hot), np.where(np.isin(pair, hot_pairs), triple, pair), words[0])
            bucket = (mix(lead) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((pair_numbers(triple, words[3]), words[1], words[0], bucket))
            bucket, words = bucket[order], [w[order] for w in words]
            new = np.flatnonzero(np.r_[True, np.any([w[1:] != w[:-1] for w in words], 0)])
            counts = np.diff(np.r_[new, len(order)]).astype(np.int64)
            bucket = bucket[new]
            cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            rows = [[c[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(bucket)])] for c in (*(w[new] for w in words), counts)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts]), *(pa.array(r, pa.binary()) for r in rows)], ["bucket", *NAMES])

    return texts.mapInArrow(run, "bucket int, " + ", ".join(f"{c} binary" for c in NAMES))


def sort_suffixes(words: list[np.ndarray], counts: np.ndarray, least: int, rows: np.ndarray, phrase: tuple = ()) -> Iterator[tuple[tuple, int]]:
    """Phrases of two words or more that occur at least ``least`` times, and
    how often: a three-way quicksort of the suffix pointers ``rows``.

    ``words`` has an array for each depth, with 0 after the end of a suffix.
    All rows start with ``phrase``."""
    work = [(rows, phrase)]
    while work:
        rows, phrase = work.pop()
        column = words[len(phrase)][rows]
        pivot = column[len(column) // 2]
        for part in (rows[column < pivot], rows[column > pivot]):
            if counts[part].sum() >= least:
                work.append((part, phrase))
        equal = rows[column == pivot]
        size = int(counts[equal].sum())
        if pivot and size >= least:
            found = (*phrase, int(pivot))
            if phrase:
                yield found, size
            if len(found) < len(words):
                work.append((equal, found))


def _sort_bucket(least: int, hot_pairs: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        words = [joined(table.column(c).to_pylist(), np.uint64) for c in NAMES[:-1]]
        counts = joined(table.column("counts").to_pylist(), np.int64)
        pair = pair_numbers(words[0], words[1])
        spread = np.isin(pair, hot_pairs)
        found = list(sort_suffixes(words, counts, least, np.flatnonzero(~spread))) if not spread.all() else []
        for number in np.unique(pair[spread]):  # other buckets hold more of such a pair, but not of its longer phrases
            rows = np.flatnonzero(pair == number)
            start = tuple(int(w[rows[0]]) for w in words[:2])
            found += [(start, int(counts[rows].sum())), *sort_suffixes(words, counts, least, rows, start)]
        ids = [np.array(p, np.uint64).view(np.int64) for p, _ in found]
        return pa.table([pa.array(ids, pa.list_(pa.int64())), pa.array([n for _, n in found], pa.int64())], ["ids", "n"])

    return run


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """ids (numbers of the words) and n of all phrases of one to ``LONGEST``
    words that occur at least ``least`` times.  ``texts`` has the columns
    language and text, ``words`` their counts."""
    known = word_filter(words.where(F.col("word").isNotNull() & (F.col("n") >= least)))
    total = words.where("word is not null").agg(F.sum("n")).first()[0] or 0
    # At most one word and one pair for each ``BUCKET`` words of the corpus.
    many = words.where(F.col("n") > BUCKET).select("id", F.col("word").isNull().alias("pair")).collect()
    hot, hot_pairs = (np.array(sorted(r.id for r in many if r.pair == p), np.int64).view(np.uint64) for p in (False, True))
    sorted_ = (
        route_suffixes(texts, total // BUCKET + 1, known, hot, hot_pairs)
        .groupBy("bucket").applyInArrow(_sort_bucket(least, hot_pairs), "ids array<long>, n long")
        .groupBy("ids").agg(F.sum("n").alias("n"))
    )
    return words.where(F.col("word").isNotNull() & (F.col("n") >= least)).select(F.array("id").alias("ids"), "n").union(sorted_)


def mine_collocations(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang", least: int = 30, most: int = 2000, covered: int = 80,
) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language: lang,
    rank, phrase, a, l, r, n and score.

    Words are lower-cased (A-Z) and separated by blanks; a phrase never crosses
    a line end or one of ``.,;:!?``.  A phrase that occurs ``a`` times, at least
    ``least``, is cut in two parts that occur ``l`` and ``r`` times.  Its score
    is 2,000,000 a / (l + r), rounded down, at the cut where that is lowest; of
    equal ones the first counts.  A phrase is left out if a longer one holds it
    and occurs at least ``covered`` percent as often.  ``n`` counts all words of
    the language.  Equal scores are ranked by ``a``, then by phrase.

    A null language is ``und``, null texts are empty, repeated rows each count,
    and other columns are ignored.  Words are told apart by 64-bit hashes."""
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("language"), F.col(text_column).alias("text"))
    path = fresh_dir(spark, "word-counts")
    count_words(texts).write.parquet(path)
    words = spark.read.parquet(path)
    phrases = frequent_phrases(texts, words, least).checkpoint()
    words = words.where("word is not null")

    longer = phrases.where("size(ids) > 2").select("n", F.explode(F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), k -> transform(sequence(1, size(ids) - k + 1), i -> slice(ids, i, k))))")).alias("ids"))
    cover = longer.groupBy("ids").agg(F.max("n").alias("cover"))
    left_out = F.coalesce(F.col("cover") * 100 >= F.col("n") * covered, F.lit(False))
    kept = phrases.where("size(ids) > 1").join(cover, "ids", "left").where(~left_out).select("ids", F.col("n").alias("a"))

    cuts = kept.select("ids", "a", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k"))
    cuts = cuts.select("ids", "a", "k", F.expr("slice(ids, 1, k)").alias("first"), F.expr("slice(ids, k + 1, size(ids) - k)").alias("rest"))
    cuts = cuts.join(phrases.toDF("first", "l"), "first").join(phrases.toDF("rest", "r"), "rest")
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("ids", "a", "cut.*")

    leads = words.where(F.col("n") >= least).select(F.col("id").alias("lead"), "language")
    named = scored.withColumn("lead", F.col("ids")[0]).join(leads, "lead")
    best = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"))
    near = named.withColumn("place", F.rank().over(best)).where(F.col("place") <= most).drop("place", "lead", "k")
    spelled = near.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("ids").agg(F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    totals = words.groupBy("language").agg(F.sum("n").alias("n"))
    ranked = near.join(spelled, "ids").withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= most).join(totals, "language").select(F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """Collocations of each language in the documents table."""
    return mine_collocations(read_table(spark, base, "documents"))
