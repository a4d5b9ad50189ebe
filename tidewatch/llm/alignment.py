"""Which tokens of two tokenizers stand for the same bytes.

Both token sequences of a text cover the same bytes.  Sorted by start, a group
of tokens ends where the next start reaches the largest end so far: there, and
only there, tokens of both sides end together.  All tokens of one side in a
group are linked with all of the other side.

Neither tokenizer joins a word to the blank after it, so a text is cut at such
places, and a worker aligns a piece that it has seen before by looking it up."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.encoding import SPACE, tokenizer_path
from tidewatch.llm.storage import documents, stored

BROKEN = rf"[ \n][{SPACE}]*[^{SPACE}]*(?:(?![ \n])[{SPACE}]+[^{SPACE}]*)*"
#: A pair of token ids is one number, the first id above these bits.
ID_BITS = 24
SLICE_CHARS, SLICE_DOCS = 1 << 19, 1 << 14
MEMO_CHARS = 4_000_000
COMMON_PAIRS = 1 << 20
RESULT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>"


def byte_symbols() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself where
    Latin-1 prints it, else the next one from 256 up."""
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def coalesce(start: np.ndarray, end: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all tokens by start, and each one's group in that order."""
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(end[order])
    return order, np.cumsum(np.concatenate([[False], start[order][1:] >= reach[:-1]]))


def group_links(group: np.ndarray, ids: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(group, pair, times)`` of all links within groups.

    Equal ids of one side in a group are counted first, so a long run of one
    repeated token costs no more than a single one."""
    distinct = []
    for s in (0, 1):
        keys, times = np.unique(group[side == s] << ID_BITS | ids[side == s], return_counts=True)
        distinct.append((keys >> ID_BITS, keys & (1 << ID_BITS) - 1, times))
    (ga, a, na), (gb, b, nb) = distinct
    first, last = np.searchsorted(gb, ga), np.searchsorted(gb, ga, side="right")
    left = np.repeat(np.arange(len(a)), last - first)
    right = np.arange(len(left)) - np.repeat(np.cumsum(last - first) - last, last - first)
    return ga[left], a[left] << ID_BITS | b[right], na[left] * nb[right]


class Pieces:
    """Alignments of all pieces of text seen so far."""

    def __init__(self, a: str, b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a, self.b = Tokenizer.from_file(a), SentencePieceProcessor(model_file=b)
        self.a.encode_special_tokens = True  # a special token's name in a text is ordinary text
        symbols = byte_symbols()
        self.a_bytes = [bytes(symbols.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.blank = self.b.piece_to_id("▁")
        joined = re.compile(r"[^▁]▁|.\n|\n.", re.DOTALL)
        crosses = any(joined.search(self.b.id_to_piece(i)) for i in range(len(self.b)))
        self.cut = re.compile("(?s:.+)" if crosses else BROKEN).findall
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.chars, self.groups = 0, []
        self.sums = np.zeros((0, 5), np.int64)  # tokens of either side, groups, links, and 1 if the bytes differ
        self.first, self.pairs, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode_b(self, pieces: list[str]) -> Iterator[list[int]]:
        """The model puts a blank before what it encodes: the piece's own, or one to take off."""
        encoded = self.b.encode([p[1:] if p[0] == " " else p for p in pieces], num_threads=1)
        for piece, ids in zip(pieces, encoded, strict=True):
            yield [self.blank] if piece == " " else ids if piece[0] == " " else ids[1:]

    def learn(self, pieces: list[str]) -> None:
        """Encode and align new pieces, laid end to end."""
        ids, lengths, counts, differs, size = [], [], [], [], []
        for piece, a, b in zip(pieces, self.a.encode_batch(pieces, add_special_tokens=False), self.encode_b(pieces), strict=True):
            data = piece.encode()
            tokens = [self.a_bytes[i] for i in a.ids], [self.b_bytes[i] for i in b]
            same = b"".join(tokens[0]) == b"".join(tokens[1]) == data
            differs.append(not same)
            a, b = (a.ids, b) if same else ([], [])
            ids += a
            ids += b
            counts += len(a), len(b)
            lengths += map(len, tokens[0][:len(a)])
            lengths += map(len, tokens[1][:len(b)])
            size.append(len(data))
            self.index[piece] = len(self.index)
            self.chars += len(piece)
        n, counts = len(pieces), np.array(counts)
        ids, lengths = np.array(ids, np.int64), np.array(lengths, np.int64)
        of, side = np.repeat(np.arange(n), counts.reshape(-1, 2).sum(axis=1)), np.repeat(np.arange(2 * n) % 2, counts)
        before = np.cumsum(lengths) - lengths
        run = np.cumsum(counts) - counts
        start = before - np.repeat(np.append(before, 0)[np.minimum(run, len(before))], counts) + (np.cumsum(size) - size)[of]
        order, group = coalesce(start, start + lengths, side)
        ids, of, side = ids[order], of[order], side[order]
        self.write_groups(n, ids, of, side, group)
        linked, pairs, times = group_links(group, ids, side)
        piece_of = np.zeros(len(ids), np.int64)
        piece_of[group] = of
        linked = piece_of[linked]
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        count = lambda x, w=None: np.bincount(x, w, minlength=n).astype(np.int64)
        self.sums = np.concatenate([self.sums, np.stack([counts[::2], counts[1::2], count(of[heads]), count(linked, times), np.array(differs, np.int64)], axis=1)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(count(linked))])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])

    def write_groups(self, n: int, ids: np.ndarray, of: np.ndarray, side: np.ndarray, group: np.ndarray) -> None:
        """Each piece's groups as text: ``a1,a2|b1;a3|b2``."""
        # sides alternate inside a group; a stable sort puts the first one's ids before the other's
        order = np.lexsort((side, group))
        text, last = [[] for _ in range(n)], (-1, 0)
        for i, p, s, g in zip(ids[order].tolist(), of[order].tolist(), side[order].tolist(), group[order].tolist(), strict=True):
            mark = "," if last == (g, s) else "|" if last[0] == g else ";" if text[p] else ""
            text[p].append(f"{mark}{i}")
            last = g, s
        self.groups += map("".join, text)

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """One row of ``RESULT`` but ``doc_id`` for every text."""
        cut = [self.cut(" " + t) if t else [] for t in texts]
        if self.chars > MEMO_CHARS:
            self.forget()
        new = list(dict.fromkeys(p for pieces in cut for p in pieces if p not in self.index))
        if new:
            self.learn(new)
        at = np.fromiter((self.index[p] for pieces in cut for p in pieces), np.int64)
        doc = np.repeat(np.arange(len(texts)), [len(pieces) for pieces in cut])
        sums = np.stack([np.bincount(doc, s, minlength=len(texts)) for s in self.sums[at].T]).astype(np.int64)
        whole = sums[4] == 0
        sums = sums[:4] * whole
        at, doc = at[whole[doc]], doc[whole[doc]]
        n = self.first[at + 1] - self.first[at]
        take = np.arange(n.sum()) + np.repeat(self.first[at] - np.cumsum(n) + n, n)
        keys = np.repeat(doc, n) << 2 * ID_BITS | self.pairs[take]
        order = np.argsort(keys)
        heads = np.flatnonzero(np.diff(keys[order], prepend=-1))
        times = np.add.reduceat(self.times[take][order], heads) if len(heads) else np.zeros(0, np.int64)
        keys = keys[order][heads]
        ends = pa.array(np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(texts) + 1)), pa.int32())
        groups = [";".join(map(self.groups.__getitem__, map(self.index.__getitem__, pieces))) if ok else "" for pieces, ok in zip(cut, whole, strict=True)]
        return pa.RecordBatch.from_arrays([*map(pa.array, sums), pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, pa.array(keys & (1 << 2 * ID_BITS) - 1)),
                                           pa.ListArray.from_arrays(ends, pa.array(times))], [c.split()[0] for c in RESULT.split(", ")[1:]])


@lru_cache(maxsize=1)
def pieces(a: str, b: str) -> Pieces:
    """One memo per worker process; it lasts from task to task."""
    return Pieces(a, b)


def slices(texts: list[str | None]) -> Iterator[slice]:
    first, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars > SLICE_CHARS or i - first + 1 == SLICE_DOCS:
            yield slice(first, i + 1)
            first, chars = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Align the tokens of every whole text under the byte-level vocabulary ``a``
    and the sentencepiece model ``b``, both given a blank before the text.

    ``groups`` writes each group as the ids of ``a``, a bar and the ids of ``b``;
    ``pairs`` are the distinct linked ids (``a`` times 2^24, plus ``b``) and
    ``times`` how many links each has.  Null and empty texts have no tokens, nor
    have texts that either tokenizer doesn't give back byte by byte.  Repeated
    rows are aligned one by one."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, doc_ids = batch.column("text").to_pylist(), batch.column("doc_id").cast(pa.int64())
            for part in slices(texts):
                out = pieces(a, b).align(texts[part])
                yield pa.RecordBatch.from_arrays([doc_ids[part], *out.columns], ["doc_id", *out.schema.names])

    return docs.select("doc_id", "text").mapInArrow(aligned, RESULT)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a_id, b_id, pair, docs, best)``: how many texts hold a pair of ids linked,
    and whether no other partner of ``a_id`` has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    a_id = F.shiftright("pair", ID_BITS).alias("a_id")
    counts = counts.select(a_id, F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("b_id"), "pair", "docs")
    # a token has at most as many partners as the other vocabulary has tokens
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a_id")))


def link_support(aligned: DataFrame, counts: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """``aligned (row, pairs, times)`` to ``(row, n_best, count_sum)``: its links to
    each token's commonest partner, and the sum of ``docs`` over all links.

    Pairs held by more than one in ``common`` of all pair occurrences number
    ``common`` at most and are broadcast; the others, none of them frequent, are
    shuffled."""
    held = counts.agg(F.sum("docs")).first()[0] or 0
    often = F.col("docs") > held / common
    counts = counts.select("pair", "docs", "best")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    links = links.join(F.broadcast(counts.where(often)), "pair", "left")
    rare = links.where("docs IS NULL").select("pair", "row", "times").join(counts.where(~often), "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    parts = [x.groupBy("row").agg(*sums) for x in (links.where("docs IS NOT NULL"), rare)]
    return parts[0].union(parts[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def token_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary align in every
    document, and how usual its links are in the whole corpus."""
    aligned = align_tokens(documents(spark, root), tokenizer_path("byte_bpe_50k.json", folder), tokenizer_path("piece_bpe_32k.model", folder))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit("")).alias("groups_sha256")
    aligned = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "alignment")
    support = link_support(aligned, stored(pair_counts(aligned), "pair-counts"))
    return (aligned.join(support, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256"))
