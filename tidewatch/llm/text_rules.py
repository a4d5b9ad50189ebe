"""Quality rules on whole texts: counts of words, symbols and lines, and how much
of a text repeats itself.

Repetition is read from a suffix array over the words of each text.  An interval
of suffixes that share a prefix is a maximal repeated run of words; the rules
limit the share of the text that all such runs cover together and the length of
the longest one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.storage import documents
from tidewatch.llm.text_hashes import BLANK, Rolling, mix, utf8_chunks, words

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "repeated_chars"]


def repeat_lengths(word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every word, how many words from there on occur again in the same text.

    ``word`` holds the hashes of all words, ``first`` where each text begins.
    Prefix doubling ranks the suffixes of each text; only those that are still
    tied are sorted again.  The ranks of all depths then give what neighbours in
    the suffix array have in common, and the deepest interval that holds a
    suffix is as long as the longer of its two common prefixes."""
    n, text = len(word), np.repeat(np.arange(len(first) - 1), np.diff(first))
    if not n:
        return np.zeros(0, np.int64)
    end = first[1:][text]
    key = word ^ mix(text.astype(np.uint64) + np.uint64(1))  # no two texts share a symbol
    tied, rank, depths, step = np.arange(n), np.zeros(n, np.int64), [], 1
    while True:
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        at = np.arange(len(tied))
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        # a group's rank is the place of its first member, so later depths only split it
        was = rank[tied]
        block = np.maximum.accumulate(np.where(np.concatenate([[True], was[1:] != was[:-1]]), at, 0))
        rank = rank.copy()
        rank[tied] = was + np.maximum.accumulate(np.where(fresh, at, 0)) - block
        depths.append(rank)
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        if not len(tied):
            break
        beyond = tied + step
        inside = beyond < end[tied]
        key = rank[tied] * (n + 1) + np.where(inside, rank[np.where(inside, beyond, 0)] + 1, 0)
        step *= 2
    order = np.argsort(rank)
    a, b = order[:-1], order[1:]
    common = np.zeros(n + 1, np.int64)
    alike = np.flatnonzero(depths[0][a] == depths[0][b])
    a, b, length = a[alike], b[alike], np.zeros(len(alike), np.int64)
    for depth in reversed(range(len(depths))):
        x, y = a + length, b + length
        inside = (x < end[a]) & (y < end[b])
        same = inside & (depths[depth][np.where(inside, x, 0)] == depths[depth][np.where(inside, y, 0)])
        length[same] += 1 << depth
    common[alike + 1] = length
    out = np.zeros(n, np.int64)
    out[order] = np.maximum(common[:-1], common[1:])
    return out


def covered(length: np.ndarray) -> np.ndarray:
    """Which words lie in the union of the runs that begin at each word."""
    return np.maximum.accumulate(np.arange(len(length)) + length) > np.arange(len(length))


def repeated_lines(data: np.ndarray, offsets: np.ndarray, hashes: Rolling) -> np.ndarray:
    """How many lines with a word equal an earlier line of their text."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    text = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offsets[text + 1])
    ink = np.concatenate([[0], np.cumsum(~BLANK[data])])
    full = ink[ends] > ink[starts]
    starts, ends, text = starts[full], ends[full], text[full]
    _, kept = np.unique(hashes.span(starts, ends) ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
    count = lambda x: np.bincount(x, minlength=len(offsets) - 1)
    return count(text) - count(text[kept])


def text_counts(column: pa.Array, least_run: int) -> np.ndarray:
    """A row of ``COUNTS`` for every text."""
    out = [np.zeros((0, len(COUNTS)), np.int64)]
    for _, data, offsets in utf8_chunks(column):
        starts, ends, first = words(data, offsets)
        hashes = Rolling(data)
        length = repeat_lengths(hashes.span(starts, ends), first)
        letters = np.concatenate([[0], np.cumsum(~BLANK[data] & (data & 0xC0 != 0x80))])  # one per code point
        chars = letters[ends] - letters[starts]
        total = lambda x, at: np.diff(np.concatenate([[0], np.cumsum(x)])[at])
        longest = np.zeros(len(offsets) - 1, np.int64)
        np.maximum.at(longest, np.repeat(np.arange(len(longest)), np.diff(first)), length)
        out.append(np.stack([np.diff(first), np.diff(letters[offsets]), total(SYMBOLS[data], offsets), repeated_lines(data, offsets, hashes),
                             total(covered(np.where(length >= WINDOW, WINDOW, 0)), first), longest,
                             total(chars * covered(np.where(length >= least_run, length, 0)), first)], axis=1))
    return np.concatenate(out)


def measure_texts(docs: DataFrame, least_run: int = 4) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row of ``docs (doc_id, text)``.

    ``longest_repeat`` is in words; ``repeated_chars`` counts the characters of
    words inside repeated runs of ``least_run`` words or more.  Null and blank
    texts count 0 throughout; repeated rows are measured one by one.  Words and
    lines of a text are compared by 64-bit hashes."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch.column("text"), least_run)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *map(pa.array, counts.T.copy())], ["doc_id", *COUNTS])

    return docs.select("doc_id", "text").mapInArrow(measured, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def judge_texts(docs: DataFrame, most_covered: float = 0.5, longest: int = 100) -> DataFrame:
    """``measure_texts`` with ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words, or with more than 30 %
    of its words in windows of eight that occur again.  Of the others, those are
    kept whose repeated runs cover at most ``most_covered`` of the characters
    and are at most ``longest`` words long."""
    n = F.col("n_words")
    failed = (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * n)
    calm = (F.col("repeated_chars") <= most_covered * F.col("word_chars")) & (F.col("longest_repeat") <= longest)
    return measure_texts(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & calm)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """The counts of every document and whether the rules keep it."""
    return judge_texts(documents(spark, root))
