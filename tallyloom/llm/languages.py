"""Language identification as inference of the mixture of languages in each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.textwords import Alphabet, mixed, slices, split_words, text_bytes
from tallyloom.llm.workers import reused
from tallyloom.sources.tables import read_table

#: Words are runs of ASCII letters and of characters beyond ASCII.
LETTERS = Alphabet([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)], fold_case=True)
#: Byte trigrams are counted by the low bits of their hash.
BUCKETS = 1 << 15
UNKNOWN = "und"
EM_STEPS = 12

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[~LETTERS.inside] = 0


def _trigrams(texts: pa.Array) -> np.ndarray:
    """Bucket of the three bytes around each byte of all texts; what is no letter counts as a blank."""
    data, _ = text_bytes(texts)
    padded = np.zeros(len(data) + 2, np.uint32)
    padded[1:-1] = _FOLD[data]
    return reused("trigrams", _bucket_of)[padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]]


def _bucket_of() -> np.ndarray:
    """The bucket of every three bytes (32 MB), made piece by piece."""
    found = np.empty(1 << 24, np.uint16)
    for low in range(0, len(found), 1 << 18):
        found[low : low + (1 << 18)] = mixed(np.arange(low, low + (1 << 18))) % np.uint64(BUCKETS)
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of each language in this task: ``BUCKETS`` rows for each at most."""
    counts: dict[str, np.ndarray] = {}
    for piece in slices(batches):
        langs = piece.column("lang").dictionary_encode()
        _, at = text_bytes(piece.column("text"))
        grams = _trigrams(piece.column("text")).astype(np.int64)
        where = np.repeat(langs.indices.to_numpy(), np.diff(at))
        inside = LETTERS.inside[text_bytes(piece.column("text"))[0]]
        seen = np.bincount(where[inside] * BUCKETS + grams[inside], minlength=len(langs.dictionary) * BUCKETS)
        for lang, row in zip(langs.dictionary.to_pylist(), seen.reshape(-1, BUCKETS)):
            counts[lang] = counts.get(lang, 0) + row
    for lang, row in counts.items():
        used = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used)), pa.array(used, pa.int32()), pa.array(row[used], pa.int64())], ["lang", "gram", "n"]
        )


class LanguageModel:
    """Log-probabilities of letter trigrams in each language."""

    def __init__(self, langs: list[str], log_p: np.ndarray):
        self.langs, self.log_p = langs, log_p

    def judge(self, texts: pa.Array, penalty: float) -> tuple[list[str], np.ndarray]:
        """The main language of each text, and its share of the words."""
        words = split_words(texts, LETTERS)
        grams, n = _trigrams(texts), len(texts)
        score = np.zeros(n)
        lang = np.full(n, len(self.langs))
        lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        rows = np.flatnonzero((words.counts > 0) & lettered)
        if len(rows) and self.langs:
            logs = np.empty((len(words.hashes), len(self.langs)), np.float32)
            sums = np.zeros(len(grams) + 1)
            for k, log_p in enumerate(self.log_p):
                np.cumsum(log_p[grams], out=sums[1:])
                logs[:, k] = sums[words.end] - sums[words.start]
            keep = np.repeat(np.isin(np.arange(n), rows), words.counts)
            shares = _mixtures(logs[keep], words.counts[rows], penalty)
            lang[rows], score[rows] = shares.argmax(1), shares.max(1)
        names = [*self.langs, UNKNOWN]
        return [names[i] for i in lang], score


def _mixtures(logs: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Shares of the languages in each text, from the log-likelihood of each word in each language.

    Begins with the one language that explains a text best.  Then the
    language that the words call for most joins, and expectation-maximisation
    finds the shares, as long as the log-likelihood grows by more than
    ``penalty`` times half the logarithm of the number of words.
    """
    first = np.cumsum(counts) - counts
    likely = np.exp(logs - logs.max(1, keepdims=True)) + np.float32(1e-12)
    best = np.add.reduceat(logs, first).argmax(1)
    shares = np.zeros((len(counts), logs.shape[1]), np.float32)
    shares[np.arange(len(counts)), best] = 1
    active = np.arange(len(counts))
    for _ in range(logs.shape[1] - 1):
        if not len(active):
            break
        now, n = shares[active], counts[active]
        at = np.cumsum(n) - n
        p = (likely * np.repeat(now, n, 0)).sum(1)
        calls = np.add.reduceat(likely / p[:, None], at) / n[:, None]
        calls[now > 0] = 0
        joins = calls.argmax(1)
        trial = now * 0.5
        trial[np.arange(len(active)), joins] = 0.5
        for _ in range(EM_STEPS):
            parts = likely * np.repeat(trial, n, 0)
            trial = np.add.reduceat(parts / parts.sum(1, keepdims=True), at) / n[:, None]
        q = (likely * np.repeat(trial, n, 0)).sum(1)
        better = np.add.reduceat(np.log(q) - np.log(p), at) > penalty * 0.5 * np.log(n + 1)
        shares[active[better]] = trial[better]
        likely, active = likely[np.repeat(better, n)], active[better]
    return shares


def learn_languages(texts: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit a model to all rows of ``texts(text, lang)``; rows without a text or a language teach nothing.

    What comes to the driver is one number for each language and trigram
    bucket, however many texts there are.
    """
    counted = texts.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    rows = counted.mapInArrow(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(rows["lang"].to_pylist()))
    counts = np.full((len(langs), BUCKETS), smoothing)
    which = np.searchsorted(langs, rows["lang"].to_numpy()) if langs else np.zeros(0, int)
    counts[which, rows["gram"].to_numpy()] += rows["n"].to_numpy()
    return LanguageModel(langs, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, carry: list[str], penalty: float = 4.0) -> DataFrame:
    """``row, lang_pred, score`` of every row of ``docs``; ``row`` holds the columns ``carry``.

    ``lang_pred`` is the language with the largest share of the words and
    ``score`` that share.  A text that is null or has no letter is ``und``
    with a score of 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("row").field("text") if "text" in carry else batch.column("text")
            yield pa.RecordBatch.from_arrays([batch.column("row"), text], ["row", "text"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(with_text(batches)):
            langs, score = held.value.judge(piece.column("text"), penalty)
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(langs), pa.array(score)], ["row", "lang_pred", "score"])

    # A text that is carried along is sent to the workers once, in its row.
    rows = docs.select(F.struct(*(f"`{c}`" for c in carry)).alias("row"), *([] if "text" in carry else ["text"]))
    kept = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(judge, f"row {kept}, lang_pred string, score double")


def in_known_languages(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Rows of ``docs`` of which one language learned from ``docs`` itself makes at least ``least_share``."""
    found = identify_languages(docs, learn_languages(docs), docs.columns)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_share)).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that a third of them takes no part in."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.drop("lang"), model, ["doc_id"]).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
