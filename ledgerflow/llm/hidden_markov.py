"""Score texts with a hidden Markov model of words, trained on the whole corpus by Baum-Welch.

The model emits symbols: the most frequent words have their own, all others share one per last
byte, within which a word's probability follows its corpus count. So the parameters have a fixed
size however many words a corpus has, while the counts of all words stay in a table and are joined
to the texts' rare words.

Words are lower-cased (A-Z) runs of anything but ASCII white space; every text ends with an end token.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerflow.llm.rows import ROWS, map_texts, ship_package
from ledgerflow.plans.storage import write_and_read
from ledgerflow.session import run_folder

END = b"\n"
STATES = 8
OWN_SYMBOLS = 20_000
# Words whose counts every task holds, so that only rarer ones are joined. About 40 MB in Python.
KNOWN_WORDS = 300_000
CLASSES = 256
# Training cuts texts into pieces of this many tokens; scoring never does.
PIECE = 128
# Training ends when a round raises the log probability of the training texts by less than this share.
LEAST_GAIN, MOST_ROUNDS = 0.005, 12
SYMBOLS = T.StructType([T.StructField("symbols", T.BinaryType())])
PARTS = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("known", T.LongType()), T.StructField("seen", T.DoubleType()),
    T.StructField("score", T.DoubleType()), T.StructField("rare", T.ArrayType(T.BinaryType())),
])
# Distinct words after which a task passes its counts on.
COUNTED = 300_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, then the end token. Bytes lower-case and split on ASCII only."""
    return [*(text or "").encode().lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (UTF-8) and its number ``n`` over all texts."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                for text in batch.column("text").slice(at, ROWS).to_pylist():
                    found.update(words_of(text))
                if len(found) > COUNTED:
                    yield from rows(found)
                    found.clear()
        yield from rows(found)

    def rows(found: Counter) -> Iterator[pa.RecordBatch]:
        words, counts = pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())
        yield from pa.table({"word": words, "n": counts}).to_batches(max_chunksize=10_000)

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Parameters: ``start`` (states), ``moves`` (states x states), ``emits`` (symbols x states)."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def log_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each symbol sequence, by the forward recursion with scaling."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        symbols, active = _columns([texts[i] for i in order])
        total = np.zeros(len(texts))
        state = np.tile(self.start, (len(texts), 1))
        for column, n in zip(symbols, active, strict=True):
            state = state[:n] * self.emits[column]
            scale = state.sum(1)
            total[:n] += np.log10(scale)
            state = (state / scale[:, None]) @ self.moves
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expected_counts(self, pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected starts, moves and emissions over ``pieces`` (the forward-backward recursion), and their log10 probability."""
        symbols, active = _columns(sorted(pieces, key=len, reverse=True))
        emitted = [self.emits[column] for column in symbols]
        forward, scales = [], []
        state = np.tile(self.start, (len(pieces), 1))
        for likely, n in zip(emitted, active, strict=True):
            state = state[:n] * likely
            scales.append(state.sum(1, keepdims=True))
            forward.append(state / scales[-1])
            state = forward[-1] @ self.moves
        moves = np.zeros_like(self.moves)
        posterior = [forward[-1]]
        back = np.ones_like(forward[-1])
        for t in range(len(symbols) - 2, -1, -1):
            ahead = emitted[t + 1] * back / scales[t + 1]
            moves += forward[t][: active[t + 1]].T @ ahead
            back = np.ones_like(forward[t])
            back[: active[t + 1]] = ahead @ self.moves.T
            posterior.append(forward[t] * back)
        flat, weight = np.concatenate(symbols), np.concatenate(posterior[::-1])
        emits = np.stack([np.bincount(flat, weight[:, k], len(self.emits)) for k in range(weight.shape[1])], 1)
        return posterior[-1].sum(0), moves * self.moves, emits, float(np.log10(np.concatenate(scales)).sum())


def _columns(texts: list[np.ndarray]) -> tuple[list[np.ndarray], list[int]]:
    """Symbols by position over texts sorted from long to short, and how many texts reach each position."""
    lengths = np.array([len(t) for t in texts])
    flat, starts = np.concatenate(texts), np.cumsum(lengths) - lengths
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    return [flat[starts[:n] + t] for t, n in enumerate(active)], active.tolist()


class Vocabulary:
    """The known words, most frequent first, with their counts; all words' classes with their sizes.

    A class holds the words without a symbol of their own that end in one byte. ``sizes`` has for every
    class the count of its words' tokens plus one for each word and one for all unseen words.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, sizes: np.ndarray):
        self.index = {word: i for i, word in enumerate(words)}
        own = min(len(words), OWN_SYMBOLS)
        classes = np.array([word[-1] for word in words[own:]], dtype=np.int64)
        self.symbol = np.concatenate([np.arange(own), OWN_SYMBOLS + classes]).astype(np.int64)
        self.seen = np.log10(counts + 1.0)
        self.class_size = np.log10(sizes)
        # log10 probability of a word given its symbol.
        self.within = np.concatenate([np.zeros(own), self.seen[own:] - self.class_size[classes]])

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """A text's symbols, the places of its known words in the vocabulary, and its other words."""
        words = words_of(text)
        find = self.index.get
        places = np.fromiter((find(word, -1) for word in words), np.int64, len(words))
        known = places >= 0
        rare = [words[i] for i in np.flatnonzero(~known)]
        symbols = np.empty(len(words), np.int64)
        symbols[known] = self.symbol[places[known]]
        symbols[~known] = [OWN_SYMBOLS + word[-1] for word in rare]
        return symbols, places[known], rare


def read_vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary of a table of word counts, and the share of every symbol."""
    frequencies = sorted(counts.groupBy("n").count().toArrow().to_pylist(), key=lambda row: -row["n"])
    words, least = 0, 1 << 62
    for row in frequencies:
        words += row["count"]
        if words > KNOWN_WORDS:
            break
        least = row["n"]
    top = counts.where(F.col("n") >= least).toArrow().to_pylist()
    top.sort(key=lambda row: (-row["n"], row["word"]))
    last = F.conv(F.substring(F.hex("word"), -2, 2), 16, 10).cast("int")
    classes = counts.groupBy(last.alias("last")).agg(F.sum("n").alias("n"), F.count("n").alias("words")).toArrow().to_pylist()
    tokens, sizes = np.zeros(CLASSES), np.ones(CLASSES)
    for row in classes:
        tokens[row["last"]] += row["n"]
        sizes[row["last"]] += row["n"] + row["words"]
    for row in top[:OWN_SYMBOLS]:
        tokens[row["word"][-1]] -= row["n"]
        sizes[row["word"][-1]] -= row["n"] + 1
    own = np.zeros(OWN_SYMBOLS)
    own[: len(top)] = [row["n"] for row in top[:OWN_SYMBOLS]]
    share = np.concatenate([own, tokens + 1])
    return Vocabulary([row["word"] for row in top], np.array([row["n"] for row in top], dtype=float), sizes), share / share.sum()


def _new_model(prior: np.ndarray, seed: int = 0) -> Model:
    noise = np.random.default_rng(seed).gamma(2.0, size=(len(prior), STATES))
    emits = prior[:, None] * noise
    moves = np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)
    return Model(np.full(STATES, 1 / STATES), moves, emits / emits.sum(0))


def _train_round(docs: DataFrame, model: Model, prior: np.ndarray) -> tuple[Model, float]:
    """One Baum-Welch round over the ``symbols`` of ``docs``: tasks add up expected counts, Spark sums them by parameter.

    Also returns the log10 probability of the texts under the given ``model``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    symbols = len(prior)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = sent.value
        total = np.zeros((symbols + STATES + 2, STATES))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                texts = [np.frombuffer(text, np.uint16) for text in batch.column("symbols").slice(at, ROWS).to_pylist()]
                pieces = [text[i : i + PIECE] for text in texts for i in range(0, len(text), PIECE)]
                for first in range(0, len(pieces), 4 * ROWS):
                    start, moves, emits, likelihood = now.expected_counts(pieces[first : first + 4 * ROWS])
                    total += np.vstack([emits, moves, start, np.full(STATES, likelihood)])
        flat = total.ravel()
        cells = np.flatnonzero(flat)
        yield from pa.table({"cell": cells, "value": flat[cells]}).to_batches(max_chunksize=100_000)

    cells = docs.select("symbols").mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    summed = cells.toArrow()
    total = np.zeros((symbols + STATES + 2) * STATES)
    total[summed["cell"].to_numpy()] = summed["value"].to_numpy()
    total = total.reshape(-1, STATES)
    # A little of the corpus's own word distribution keeps every symbol possible in every state.
    emits = total[:symbols] + 100 * prior[:, None]
    moves, start = total[symbols:-2] + 0.1, total[-2] + 0.1
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0)), total[-1, 0]


def train(docs: DataFrame, model: Model, prior: np.ndarray) -> Model:
    """Baum-Welch rounds over the ``symbols`` of all ``docs`` until they gain little."""
    before = -np.inf
    for _ in range(MOST_ROUNDS):
        model, likelihood = _train_round(docs, model, prior)
        if likelihood - before < LEAST_GAIN * -likelihood:
            break
        before = likelihood
    return model


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """Each row of ``docs`` as ``source`` (a struct without ``text``) with its scores.

    Documents for which ``trains`` holds give the word counts and the model. Returns ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under
    add-one word counts) and ``score`` (log10 probability under the model). NULL text is empty: only
    its end token is scored. A training set without documents leaves every word unseen.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "hidden-markov")
    training = docs.where(trains).select("doc_id", "text")
    counts = write_and_read(count_words(training), f"{folder}/counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("n").alias("words")).first()
    found, share = read_vocabulary(counts)
    vocabulary = spark.sparkContext.broadcast(found)

    model = _new_model(share)
    if size.tokens:
        def number():
            words = vocabulary.value
            return lambda texts: [[words.read(text)[0].astype(np.uint16).tobytes() for text in texts]]

        # Stored, so that no round has to look up words again.
        symbols = write_and_read(map_texts(training.select("text"), "text", SYMBOLS, number), f"{folder}/symbols")
        model = train(symbols, model, share)
    trained = spark.sparkContext.broadcast(model)

    def make():
        words, final = vocabulary.value, trained.value

        def run(texts: list) -> list[list]:
            read = [words.read(text) for text in texts]
            score = final.log_likelihood([symbols for symbols, _, _ in read])
            score += [words.within[places].sum() - sum(words.class_size[word[-1]] for word in rare) for _, places, rare in read]
            seen = [words.seen[places].sum() for _, places, _ in read]
            return [[len(r[0]) for r in read], [len(r[1]) for r in read], seen, score, [r[2] for r in read]]

        return run

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*[name for name in docs.columns if name != "text"]).alias("source"),
        "text",
    )
    # Stored, so that the row numbers hold for both readers below.
    parts = write_and_read(map_texts(rows, "text", PARTS, make, rows=4096), f"{folder}/parts")
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts, "word")
    sums = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_seen"), F.count("n").alias("rare_known"))
    seen = F.coalesce("rare_seen", F.lit(0.0))
    return parts.join(sums, "row", "left").select(
        "source",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(size.tokens).cast("bigint").alias("train_tokens"),
        (F.col("seen") + seen - F.col("n_tokens") * F.log10(F.lit(float(size.tokens + size.words + 1)))).alias("base_score"),
        (F.col("score") + seen).alias("score"),
    )
