"""Language-model scores of documents by online logistic context mixing.

A text is a sequence of words and an end. A word seen in training has its share of all tokens, less a
discount, which new words get together, each by its spelling. What stands before a word then changes its probability: words fall into 256 classes by hash, and the class
is predicted from the previous word and the previous two.

Spelling and word order work alike. A letter or a class is decided in eight binary steps. For each, a
predictor per context counts in a hashed table how often the step went either way, and says how far
that departs from what is known without a context. These log-odds are summed with weights chosen by a
gate: the step and how many contexts were seen before. Training reads everything twice: first tasks
count and their tables are added up, then each task predicts stretch by stretch, leaving out the step
itself, and corrects its weights by the error. The tasks' weights are averaged.

Word counts are a table that grows with the corpus; each task knows its most frequent part, the rest
is joined. The hashed tables have a fixed size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilstream.llm.tables import map_batches, store
from veilstream.llm.words import U64, Words, mix, text_slices
from veilstream.session import ship_package

LETTERS_BEFORE = (1, 2, 3, 5)  # letters in each context of a letter, within its word
SHARED_WORDS = 1 << 18  # so many of the most frequent words are known to every task; others are joined
SLICE = 1 << 21  # bytes of text worked on together
STRETCH = 1 << 12  # letters or words between two corrections of the weights
CHUNK = 1 << 18  # counts sent in one row
TASKS_PER_CORE = 4  # of the training, as each task sends whole tables
RATE = 0.3
SHORT = 3  # bytes of a short word
END = b"\0"
CLIP = 12.0
SALTS = np.arange(256, dtype=U64) * U64(0xD6E8FEB86659FD93)  # by step: its number and the steps before it
SEEN = np.float32(1e-30)  # log-odds of a context that was seen, but went either way equally often


class Mixer:
    """Probabilities of symbols from 0 to 255 in several contexts each.

    ``shares`` are the symbols' shares without a context, alike by default. ``prior`` is how many
    observations a context starts with on either side.
    """

    def __init__(self, contexts: int, slot_bits: int, prior: float, shares: np.ndarray | None = None):
        self.slot_bits, self.prior = slot_bits, np.float32(prior)
        self.counts = np.zeros((contexts, 2 << slot_bits), np.float32)  # zeros and ones of a slot are neighbours
        self.weights = np.full((contexts + 1, 8 * (contexts + 1)), 1 / (contexts + 1), np.float32)
        self.weights[-1, :8] = 1  # of the shares, where no context was seen before
        self.seen, self.counted = 0, False
        tree = np.append(np.zeros(256), np.ones(256) if shares is None else shares)
        for node in range(255, 0, -1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]
        self.known = np.append(0, np.log(tree[3::2] / tree[2::2][:255])).astype(np.float32)
        self.log_shares = np.log(tree[256:] / tree[1])

    def __setstate__(self, state: dict) -> None:
        """Counted tables have 16 bits for each side; zeros and ones of a slot become one number, fetched together."""
        self.__dict__ = state | {"counts": state["counts"].view("<u4").copy(), "odds": []}

    def _slots(self, contexts: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Places in the joined tables of all contexts, a row for each context."""
        slots = contexts ^ SALTS.take(node, mode="clip")
        slots *= U64(0xFF51AFD7ED558CCD)
        slots >>= U64(64 - self.slot_bits)
        slots |= np.arange(len(contexts), dtype=U64)[:, None] << U64(self.slot_bits)
        return slots.view(np.int64)

    def _log_odds(self, counts: np.ndarray) -> np.ndarray:
        ones, zeros = (counts >> 16).astype(np.float32), (counts & 0xFFFF).astype(np.float32)
        ones += self.prior
        zeros += self.prior
        ones /= zeros
        return np.log(ones, out=ones)

    def _mix(self, odds: np.ndarray, seen: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """How many contexts were seen before, and the mixed log-odds of a step being 1."""
        gate = sum(seen.view(np.int8)).astype(np.int64)
        parts = self.weights[:, bit::8].take(gate, axis=1, mode="clip")
        parts *= odds
        return gate, parts.sum(axis=0)

    def learn(self, contexts: list[np.ndarray], symbols: np.ndarray) -> None:
        """Count the symbols, or correct the weights if all were counted before; each step then leaves itself out."""
        contexts, every = np.stack(contexts), self.counts.reshape(-1)
        for at in range(0, len(symbols), STRETCH):
            some, own = symbols[at:at + STRETCH].astype(np.int64), contexts[:, at:at + STRETCH]
            odds, found = np.empty((len(own) + 1, len(some)), np.float32), []
            for bit in range(8):
                node, went = some >> (8 - bit) | 1 << bit, some >> (7 - bit) & 1
                slots = self._slots(own, node)
                if not self.counted:
                    found.append(2 * slots + went)
                    continue
                counts = every.take(slots, mode="clip")
                counts -= (went * 0xFFFF + 1).astype(np.uint32)
                odds[:-1], odds[-1] = self._log_odds(counts), self.known.take(node, mode="clip")
                gate, mixed = self._mix(odds, counts != 0, bit)
                error = went.astype(np.float32) - 1 / (1 + np.exp(-mixed))
                groups = np.arange(len(odds))[:, None] == gate
                self.weights[:, bit::8] += RATE * (odds * error @ groups.T.astype(np.float32)) / (groups.sum(axis=1) + 8)
            if found:  # one table after the other
                np.add.at(every, np.stack(found, axis=1).reshape(-1), np.float32(1))
            self.seen += len(some)

    def log_probability(self, contexts: list[np.ndarray], symbols: np.ndarray) -> np.ndarray:
        """Natural logarithm of each symbol's probability."""
        if not self.odds:  # the same for all texts, so worked out once
            odds = self._log_odds(self.counts.reshape(-1))
            odds[odds == 0] = SEEN
            odds[self.counts.reshape(-1) == 0] = 0
            self.odds.append(odds)
        contexts, out = np.stack(contexts), np.zeros(len(symbols))
        for at in range(0, len(symbols), STRETCH):
            some, own = symbols[at:at + STRETCH].astype(np.int64), contexts[:, at:at + STRETCH]
            odds, chance = np.empty((len(own) + 1, len(some)), np.float32), np.ones(len(some))
            for bit in range(8):
                node, side = some >> (8 - bit) | 1 << bit, 1 - 2 * (some >> (7 - bit) & 1)
                self.odds[0].take(self._slots(own, node), mode="clip", out=odds[:-1])
                self.known.take(node, mode="clip", out=odds[-1])
                mixed = self._mix(odds, odds[:-1] != 0, bit)[1].clip(-CLIP, CLIP)
                mixed *= side.astype(np.float32)
                chance *= 1 + np.exp(mixed)
            out[at:at + STRETCH] = -np.log(chance)
        return out


def spelling_mixer() -> Mixer:
    return Mixer(len(LETTERS_BEFORE), 20, 0.02)


def order_mixer(shares: np.ndarray) -> Mixer:
    return Mixer(3, 21, 1.0, shares)


def spell(words: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Contexts and letters of words with a space after each, and where each word begins."""
    lengths = np.array([len(w) + 1 for w in words], np.int64)
    letters = np.frombuffer(b" ".join(words) + b" " if words else b"", np.uint8)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    context, contexts = np.zeros(len(letters), U64), []
    for k in range(1, max(LETTERS_BEFORE) + 1):
        inside = np.flatnonzero(place >= k)
        context[inside] = (context[inside] + letters[inside - k] + U64(1)) * U64(0x9E3779B97F4A7C15)
        context[place == k - 1] += U64(k << 40)  # the beginning of the word
        if k in LETTERS_BEFORE:
            contexts.append(mix(context + U64(k)))
    return contexts, letters, first


def in_order(words: Words) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Contexts and classes of all words and ends of a run of texts, and where each text begins.

    The contexts are the previous word, the previous two, and the last short word, which tells the
    language and often the grammar. Nothing before a text counts as context.
    """
    texts = np.arange(len(words.first) - 1)
    tokens = np.zeros(len(words) + len(texts), U64)
    ends = words.first[1:] + texts
    inside = np.ones(len(tokens), bool)
    inside[ends] = False
    tokens[inside] = words.hash
    stops = ~inside
    stops[inside] = words.end - words.start <= SHORT
    last, second = np.append(U64(0), tokens[:-1]), np.append(np.zeros(2, U64), tokens[:-2])[:len(tokens)]
    second[last == 0] = 0
    near = np.maximum.accumulate(np.where(stops, np.arange(1, len(tokens) + 1), 0))  # place of the last short word or end, from 1
    short = np.append(U64(0), tokens)[np.append(0, near[:-1])]
    contexts = [mix(last + U64(1)), mix(last * U64(0x9E3779B97F4A7C15) + second + U64(2)), mix(short + U64(3))]
    return contexts, (tokens >> U64(56)).astype(np.uint8), words.first[:-1] + texts


def count_words(docs: DataFrame) -> DataFrame:
    """``hash, word, n`` of every distinct word in column ``text``, and of the end mark (hash 0)."""
    def count(batch: pa.RecordBatch):
        found = [(np.zeros(1, U64), np.array([len(batch)]), pa.array([END], pa.binary()))]
        for _, raw, offsets in text_slices(batch.column(0), SLICE):
            words = Words(raw, offsets)
            keys, where, n = np.unique(words.hash, return_index=True, return_counts=True)
            found.append((keys, n, words.texts(where)))
        keys, n, texts = zip(*found)
        keys, where, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        n = np.bincount(which, np.concatenate(n)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.concat_arrays(texts).take(pa.array(where)), pa.array(n)], ["hash", "word", "n"])

    return map_batches(docs.select("text"), count, "hash long, word binary, n long").groupBy("hash", "word").agg(F.sum("n").alias("n"))


def _pack(counts: np.ndarray) -> bytes:
    """Zeros and ones of slots as numbers of 16 bits; greater ones are scaled down together."""
    most, pairs = np.iinfo(np.uint16).max, counts.reshape(-1, 2)
    scaled = np.ceil(pairs * (most / np.maximum(pairs.max(axis=1, keepdims=True), most)))
    return np.minimum(scaled, most).astype(np.uint16).tobytes()


def train(rows: DataFrame, new_mixer, learn) -> tuple[Broadcast, np.ndarray]:
    """Tables and weights of the mixer that ``learn(mixer, batch)`` teaches, for ``trained``.

    Tasks send tables of fixed size, whatever the number of rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)

    def count(batches):
        mixer = new_mixer()
        for batch in batches:
            learn(mixer, batch)
        if mixer.seen:
            counts = mixer.counts.reshape(-1)
            starts = range(0, len(counts), CHUNK)
            parts = [_pack(counts[i:i + CHUNK]) for i in starts]
            yield pa.RecordBatch.from_arrays([pa.array(starts), pa.array(parts)], ["first", "part"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CHUNK)
        for part in group["part"]:
            total += np.frombuffer(part, np.uint16)
        return pd.DataFrame({"first": group["first"].iloc[:1], "part": [_pack(total)]})

    mixer = new_mixer()
    counts = np.zeros(mixer.counts.size, np.uint16)
    for first, part in (rows.mapInArrow(count, "first long, part binary").groupBy("first")
                        .applyInPandas(add, "first long, part binary").toLocalIterator()):
        counts[first:first + CHUNK] = np.frombuffer(part, np.uint16)
    mixer.counts, mixer.counted = counts.reshape(len(mixer.counts), -1), True
    shared, weights = spark.sparkContext.broadcast(mixer), mixer.weights

    def refine(batches):
        own = trained(shared, weights)
        for batch in batches:
            learn(own, batch)
        yield pa.RecordBatch.from_arrays([pa.array([own.weights.tobytes()]), pa.array([own.seen])], ["weights", "seen"])

    found = [r for r in rows.mapInArrow(refine, "weights binary, seen long").collect() if r["seen"]]
    if found:
        weights = np.average([np.frombuffer(r["weights"], np.float32).reshape(weights.shape) for r in found], axis=0,
                             weights=[r["seen"] for r in found]).astype(np.float32)
    return shared, weights


def trained(shared: Broadcast, weights: np.ndarray) -> Mixer:
    mixer = object.__new__(Mixer)
    mixer.__dict__ = shared.value.__dict__ | {"weights": weights.copy(), "seen": 0}
    return mixer


def _learn_spelling(mixer: Mixer, batch: pa.RecordBatch) -> None:
    mixer.learn(*spell(batch.column(0).to_pylist())[:2])


def _learn_order(mixer: Mixer, batch: pa.RecordBatch) -> None:
    for _, raw, offsets in text_slices(batch.column(0), SLICE):
        mixer.learn(*in_order(Words(raw, offsets))[:2])


def score_documents(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text by a model of the rows for which ``held_out`` is not true.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.
    Tokens are the lower-cased words and one end per text. ``base_score`` is the log10 probability
    by token counts alone, each count raised by a half, ``score`` that of the context-mixing model,
    ``bits_per_byte`` the latter in bits over the text's bytes (null without bytes). A null text
    counts as empty, its end is scored. Repeated rows are scored alike and all returned.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    spark, training = docs.sparkSession, rows.filter(~F.col("held_out")).select("text")
    words = store(count_words(training).sortWithinPartitions("hash"), "words")
    total = lambda value, rows: F.coalesce(F.sum(F.when(rows, value)), F.lit(0))
    train_tokens, distinct, ends, once, twice = words.agg(
        total(F.col("n"), F.lit(True)), F.count(F.lit(1)), total(F.col("n"), F.col("hash") == 0),
        *(total(F.lit(1), F.col("n") == k) for k in (1, 2))).first()
    discount = min(max(once, 1) / max(once + 2 * twice, 1), 0.95)  # of every count, in favour of new words
    tokens, new = max(train_tokens, 1), max(discount * distinct, 0.05)
    classes = np.full(256, new / 256)  # new words are spread evenly over the classes
    for r in (words.groupBy(F.shiftrightunsigned("hash", 56).alias("class"))
              .agg(F.sum(F.col("n") - F.lit(discount)).alias("n")).collect()):
        classes[r["class"]] += r["n"]
    by_letters = train(words.select("word"), spelling_mixer, _learn_spelling)
    by_order = train(training, lambda: order_mixer(classes), _learn_order)
    least, above = 1, 0
    for r in words.groupBy("n").count().orderBy(F.desc("n")).limit(SHARED_WORDS).collect():
        above += r["count"]
        if above > SHARED_WORDS:
            least = r["n"] + 1
            break
    frequent = words.filter(F.col("n") >= least).select("hash", "n").toPandas()
    keys, order = frequent["hash"].to_numpy(np.int64).view(U64), np.argsort(frequent["hash"].to_numpy(np.int64).view(U64))
    shared = spark.sparkContext.broadcast((np.append(keys[order], U64(2**64 - 1)), np.append(frequent["n"].to_numpy(np.int64)[order], 0)))
    end_score = float(np.log10(max(ends - discount, 0.05) / tokens))

    def spelled(batch: pa.RecordBatch):
        contexts, letters, first = spell(batch.column(1).to_pylist())
        scores = np.log10(new / tokens) + np.add.reduceat(trained(*by_letters).log_probability(contexts, letters), first) / np.log(10)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["hash", "spelled"])

    # Words of held-out texts only, each spelled once, however many texts have it.
    unseen = count_words(rows.filter("held_out")).filter("hash <> 0").join(words.select("hash"), "hash", "left_anti")
    unseen = map_batches(unseen.select("hash", "word"), spelled, "hash long, spelled double")

    def score(batch: pa.RecordBatch):
        (known, counts), columns, word_order = shared.value, [[] for _ in range(6)], trained(*by_order)
        for _, raw, offsets in text_slices(batch.column(2), SLICE):
            words = Words(raw, offsets)
            keys, which = np.unique(words.hash, return_inverse=True)
            n = np.where(known[at := np.searchsorted(known, keys)] == keys, counts[at], 0)
            scores = np.where(n > 0, np.log10(np.maximum(n - discount, 0.05) / tokens), 0.0)[which]
            logs, n = np.where(n > 0, np.log10(n + 0.5), 0.0)[which], n[which]
            contexts, classes, first = in_order(words)
            gains = np.add.reduceat(word_order.log_probability(contexts, classes) - word_order.log_shares[classes], first) / np.log(10)
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                rest = np.flatnonzero(n[a:b] == 0) + a
                for column, value in zip(columns, (b - a + 1, b - a - len(rest), logs[a:b].sum(), scores[a:b].sum() + end_score + gains[i],
                                                   offsets[i + 1] - offsets[i], words.hash[rest].view(np.int64))):
                    column.append(value)
        types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                         ["doc_id", "held_out", "n_tokens", "common", "logs", "score", "bytes", "rest"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = store(map_batches(rows, score, f"doc_id {id_type}, held_out boolean, n_tokens long, common long, logs double, score double, "
                                            "bytes long, rest array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "scores")
    # The words that tasks don't know: rare ones have their share, new ones their spelling.
    share = F.log10((F.col("n") - F.lit(discount)) / tokens)
    others = (words.filter(F.col("n") < least).select("hash", "n", share.alias("word_score"))
              .unionByName(unseen.select("hash", F.lit(0).cast("long").alias("n"), F.col("spelled").alias("word_score"))))
    rare = (scored.select("row", F.explode("rest").alias("hash")).join(others, "hash")
            .groupBy("row").agg(F.count_if(F.col("n") > 0).alias("found"), F.sum(F.log10(F.col("n") + 0.5)).alias("rest_logs"),
                                F.sum("word_score").alias("rest_score")))
    all_counts = F.log10(F.lit(train_tokens + 0.5 * (distinct + 1)))
    base = (F.col("logs") + F.coalesce("rest_logs", F.lit(0.0)) + F.log10(F.lit(ends + 0.5))
            - F.col("n_tokens") * all_counts)
    return (scored.join(rare, "row", "left").withColumn("score", F.col("score") + F.coalesce("rest_score", F.lit(0.0)))
            .select("doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("found", F.lit(0)) + int(ends > 0)).cast("long").alias("n_known"),
                    F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
                    F.when(F.col("bytes") > 0, -F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte")))
