"""Pack documents into fixed token windows next to lexically related ones.

Documents are first sorted over the whole table by a sample of their rarer
words, drawn by hash, so that texts with much in common choose the same words
and become neighbours wherever they lay before.  Each task then indexes its
rows one block at a time: a block is one shard of the BM25 index.  A seed
document opens a window; its best unused neighbours fill the rest.  The one
that meets the end of the window is cut there, and what is left of it seeds
the next window, so only the last window of a task is padded.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.llm.common import documents, text_of
from fleetveil.session import materialize, ship_package

END_OF_DOCUMENT = 1
#: Documents of one index shard.
SHARD_DOCS = 1024
#: Words that place a document, and the bytes of each one's hash.
KEY_WORDS, HASH_BYTES = 4, 8
#: Share of the documents above which a word is common, and of a part of them
#: up to which a word is not reported at first.
COMMON, SELDOM = 0.05, 0.01
#: Distinct words whose ids a worker keeps between shards.
KEPT_WORDS = 500_000
#: Text that is split into words at once, which take some ten times its size.
SPLIT_BYTES = 4 << 20
#: The usual BM25 constants: saturation of term counts, length correction.
K1, B = 1.2, 0.75

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class WordIds(dict):
    """Word to code; every distinct word is tokenised once.

    The vocabulary never joins text across white space, so a text's ids are
    those of its words in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # The steps of an encoding, without what it keeps besides the ids.
        self.normalise = self.tokenizer.normalizer.normalize_str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        # Latin letters as the vocabulary spells them: each stands for itself,
        # whatever surrounds it.
        self.letters = {ord(x): self.split(self.normalise(x))[0][0]
                        for x in map(chr, range(256)) if x.isalpha()}
        self.forget()

    def forget(self) -> None:
        """Drop all words, but keep the vocabulary, which takes long to load."""
        self.clear()
        self.marks: dict[str, list[int]] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        stem = text.rstrip(punctuation)
        if not stem.isalpha() or not stem.isascii() and max(stem) > "\xff":
            self.ids.extend(self._tokenise(text))
        elif len(stem) == len(text):  # nothing to normalise or split
            spelt = text.lower() if text.isascii() else text.translate(self.letters)
            self.ids.extend([t.id for t in self.merge(spelt)])
        else:
            marks = text[len(stem):]  # never joined with the letters before them
            if marks not in self.marks:
                self.marks[marks] = self._tokenise(marks)
            known = self[word[:-len(marks)]]
            self.ids.extend(self.ids[self.ends[known]:self.ends[known + 1]])
            self.ids.extend(self.marks[marks])
        self.ends.append(len(self.ids))
        self[word] = code = len(self)
        return code

    def _tokenise(self, word: str) -> list[int]:
        if "<|" in word:  # may hold a special token
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return [t.id for piece, _ in self.split(self.normalise(word)) for t in self.merge(piece)]

    def codes(self, text: str) -> np.ndarray:
        return self.codes_of(pa.array([text]))[0]

    def codes_of(self, texts: pa.Array) -> list[np.ndarray]:
        """The words of each text, in order; each distinct word is looked up once.

        Long texts are split into words a few at a time.
        """
        if texts.nbytes > SPLIT_BYTES and len(texts) > 1:
            half = len(texts) // 2
            return self.codes_of(texts[:half]) + self.codes_of(texts[half:])
        # The vocabulary has no capitals; only its special tokens tell case.
        row, word, words = numbered_words(
            pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        known = words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        codes = np.array([self[w] if w else 0 for w in known], np.int32)
        return np.split(codes[word], np.searchsorted(row, np.arange(1, len(texts))))

    def token_ids(self, docs: list[np.ndarray]) -> list[np.ndarray]:
        """The ids of each document given by codes, with the end mark."""
        flat, first = np.array(self.ids, "<u4"), np.array(self.ends)
        lengths, out = np.diff(first), []
        for codes in docs:
            sizes = lengths[codes]
            ids = np.empty(int(sizes.sum()) + 1, "<u4")
            np.take(flat, ranges(first[codes], sizes), out=ids[:-1], mode="clip")
            ids[-1] = END_OF_DOCUMENT
            out.append(ids)
        return out


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The worker's word table, kept from task to task."""
    return WordIds(path)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each range, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class Neighbours:
    """BM25 scores among the documents of one shard.

    A word found in over half of the documents weighs nothing.
    """

    def __init__(self, docs: list[np.ndarray]):
        n = len(docs)
        counted = [np.unique(x, return_counts=True) for x in docs]
        doc = np.repeat(np.arange(n, dtype=np.int32), [len(t) for t, _ in counted])
        term = np.concatenate([t for t, _ in counted])
        count = np.concatenate([c.astype(np.int32) for _, c in counted])
        found = np.bincount(term)
        # By the number of documents, as there are far more words than that.
        rarity = np.arange(n + 1)
        rarity = np.log((n - rarity + 0.5) / (rarity + 0.5))
        # Most words are in one document only; they go before anything is computed for them.
        weighs = ((rarity > 0) & (np.arange(n + 1) > 1))[found]
        useful = weighs[term]
        doc, term, count = doc[useful], term[useful], count[useful]
        rarity, term = rarity[found[term]], (np.cumsum(weighs) - 1)[term]
        length = np.array([len(x) for x in docs], float)
        length = (length / max(length.mean(), 1))[doc]
        weight = rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * length))
        self.n, self.terms = n, term
        self.edges = np.searchsorted(doc, np.arange(n + 1))  # each document's terms
        by_term = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[by_term], weight[by_term]
        self.first = np.searchsorted(term[by_term], np.arange(weighs.sum() + 1))

    def scores(self, seed: int) -> np.ndarray:
        terms = self.terms[self.edges[seed]:self.edges[seed + 1]]
        at = ranges(self.first[terms], self.first[terms + 1] - self.first[terms])
        return np.bincount(self.doc[at], self.weight[at], self.n)


def fill_windows(docs: list[np.ndarray], sizes: list[int], window: int,
                 used: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut a shard into pieces: document, start, length, offset in the window.

    ``used`` tokens of the first window are taken.  An offset of 0 opens a
    new window.
    """
    index = Neighbours(docs)
    unused = np.ones(len(docs), bool)
    scores, following = None, 0
    for _ in range(len(docs)):
        if scores is None:
            following += int(np.argmax(unused[following:]))
            doc = following
        else:
            doc = int(np.argmax(np.where(unused, scores, -1.0)))
        unused[doc] = False
        start, seeds = 0, scores is None
        while start < sizes[doc]:
            length = min(window - used, sizes[doc] - start)
            yield doc, start, length, used
            seeds |= used == 0
            start, used = start + length, (used + length) % window
        if used == 0:
            scores = None
        elif seeds:
            scores = index.scores(doc)


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each text in order: rows, words by number, and all words."""
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten().dictionary_encode()
    words, number = flat.dictionary, flat.indices.to_numpy()
    # White space at either end of a text leaves an empty word.
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[number]
    return pc.list_parent_indices(split).to_numpy()[full], number[full], words


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each text, each once: rows in order, words by number, and all words."""
    row, number, words = numbered_words(pc.ascii_lower(texts))
    pairs = np.sort(row * len(words) + number)
    row, word = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(len(words), 1))
    return row, word, words


def content_keys(texts: pa.Array, common: pa.Array) -> pa.Array:
    """The smallest hashes of each text's words, common ones only if it has no others."""
    row, word, words = distinct_words(texts)
    rare = ~pc.is_in(words, common).to_numpy(zero_copy_only=False)[word]
    has_rare = np.zeros(len(texts), bool)
    has_rare[row[rare]] = True
    used = rare | ~has_rare[row]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words.cast("binary").to_numpy(
        zero_copy_only=False)), np.uint64, len(words))[word[used]]
    row = row[used]
    order = np.lexsort((hashes, row))
    drawn = order[np.arange(len(row)) - np.searchsorted(row, row) < KEY_WORDS]
    ends = np.cumsum(np.bincount(row[drawn], minlength=len(texts))) * HASH_BYTES
    return pa.Array.from_buffers(pa.binary(), len(texts), [
        None, pa.py_buffer(np.append(0, ends).astype(np.int32)),
        pa.py_buffer(hashes[drawn].astype(">u8").tobytes())])


def parts(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in parts of a size whose words fit well in memory."""
    return (texts.slice(i, 2 * SHARD_DOCS) for i in range(0, len(texts), 2 * SHARD_DOCS))


def word_counts(docs: DataFrame, chosen: list[str] | None = None) -> DataFrame:
    """How many documents hold each word, by parts of the documents.

    A part reports the ``chosen`` words, or else those in more than the share
    ``SELDOM`` of it.  ``among`` is the size of the parts that reported a word.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in parts(batch.column(0)):
                _, word, words = distinct_words(texts)
                found = np.bincount(word, minlength=len(words))
                told = found > SELDOM * len(texts) if chosen is None else pc.is_in(
                    words, pa.array(chosen, pa.string())).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [words.filter(pa.array(told)), pa.array(found[told]),
                     pa.array(np.full(told.sum(), len(texts)))], ["word", "docs", "among"])

    found = docs.select("text").mapInArrow(counted, "word string, docs bigint, among bigint")
    return found.groupBy("word").agg(F.sum("docs").alias("docs"), F.sum("among").alias("among"))


def common_words(docs: DataFrame) -> list[str]:
    """Words of more than one document and a share above ``COMMON`` of all.

    Parts that did not report a word can hold it in few documents only.  Words
    for which these would decide are counted again, in every part.
    """
    total = docs.count()
    least = max(COMMON * total, 1)
    found = word_counts(docs).where(
        F.col("docs") + (total - F.col("among")) * SELDOM > least).collect()
    common = [r.word for r in found if r.docs > least]
    if open_ := [r.word for r in found if r.docs <= least]:
        common += [r.word for r in word_counts(docs, open_).where(F.col("docs") > least).collect()]
    return common


def by_content(docs: DataFrame) -> DataFrame:
    """``docs`` sorted over all partitions by the key of each text.

    Rows of one key are told apart by their number, so that even a table of
    copies is spread evenly.
    """
    common = common_words(docs)

    @F.arrow_udf("binary")
    def key(texts: pa.Array) -> pa.Array:
        known = pa.array(common, pa.string())
        return pa.concat_arrays([pa.array([], pa.binary()),
                                 *(content_keys(part, known) for part in parts(texts))])

    # Stored, as the ranges are found by reading the rows once before.
    keyed = materialize(docs.withColumns({"key": key("text"),
                                          "row": F.monotonically_increasing_id()}))
    return keyed.repartitionByRange("key", "row").sortWithinPartitions("key", "row")


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of at most ``SHARD_DOCS`` rows.

    The last column holds the keys; documents with the same first word stay
    in one block unless they are too many for it.
    """
    held = None
    # A batch can hold many long texts, so it is never copied as a whole.
    for part in (batch.slice(i, SHARD_DOCS) for batch in batches
                 for i in range(0, batch.num_rows, SHARD_DOCS)):
        held = pa.concat_batches([held, part]) if held else part
        while held.num_rows > SHARD_DOCS:
            first = [k[:HASH_BYTES] for k in held.column(2).slice(0, SHARD_DOCS + 1).to_pylist()]
            cut = next((i for i in range(SHARD_DOCS, 0, -1) if first[i] != first[i - 1]),
                       SHARD_DOCS)
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held:
        yield held


def pack(docs: DataFrame, tokenizer_file: str, window: int = 2048) -> DataFrame:
    """Pieces of documents, placed in windows of ``window`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and
    gives only the end mark.  Each id of a document lies in exactly one
    piece; ``ids`` holds them as little-endian unsigned 32-bit numbers.
    ``start`` and ``doc_tokens`` count ids of the document, ``offset`` those
    before the piece in its sequence.  Repeated rows are packed as often as
    they occur.
    """
    ship_package(docs.sparkSession)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, used = (TaskContext.get().partitionId() << 40) - 1, 0
        for part in shards(batches):
            words = word_ids(tokenizer_file)
            if len(words) > KEPT_WORDS:
                words.forget()
            codes = words.codes_of(part.column(1))
            ids = words.token_ids(codes)
            names, rows = part.column(0).to_pylist(), []
            for doc, start, length, offset in fill_windows(
                    codes, [len(x) for x in ids], window, used):
                sequence += offset == 0
                used = (offset + length) % window
                rows.append((names[doc], start, length, ids[doc][start:start + length].tobytes(),
                             len(ids[doc]), sequence, offset))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 3 else pa.int64())
                 for i, c in enumerate(zip(*rows))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            del codes, ids, rows
            pa.default_memory_pool().release_unused()

    rows = by_content(docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text")))
    return rows.select("doc_id", "text", "key").mapInArrow(packed, PIECES)


def default_tokenizer() -> str:
    """The word BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table in windows of 2048, with a checksum per piece."""
    return pack(documents(spark, root), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
