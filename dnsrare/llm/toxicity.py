"""Toxicity scores from a small convolutional text classifier.

Words are looked up by hash in a table of embeddings.  Filters of one to three
words slide over the whole text, each keeps its highest response (max
pooling), and a logistic output turns the responses into a score.  The network
is trained with numpy on a bounded sample of labelled documents.  A threshold
per language, calibrated on sampled documents kept out of the training, is
built into the score, so that 0.5 separates the classes in every language.
The language is recognized from the text's own function words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrare.llm.wordhash import split_words, text_slices
from dnsrare.tables import read_table

# About this many labelled documents of each class are used to fit the model.
SAMPLE_PER_CLASS = 4000
# Words in fewer sampled documents share one embedding.
LEAST_DOCUMENTS = 4
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
EPOCHS = 3
_PAD = max(WIDTHS) - 1
# Frequent function words by which a text's language is recognized.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it was with as on are this by be from",
    "fr": "le la les des et une du dans pour que qui est pas sur avec au",
    "de": "der die und das von den mit zu ist nicht ein eine auf dem des für",
    "es": "el los las y una por con para es del se lo su como más al",
}
LANGUAGES = (*FUNCTION_WORDS, "other")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _hashes(words: str) -> np.ndarray:
    return split_words(pa.array([words])).hashes


@dataclass
class Classifier:
    vocabulary: np.ndarray       # sorted word hashes; row i of the embeddings belongs to hash i
    embeddings: np.ndarray       # two more rows: rare words, and the padding after a text
    filters: list[np.ndarray]    # per width: (width, DIMENSIONS, FILTERS)
    bias: np.ndarray             # (widths, FILTERS)
    output: np.ndarray
    constant: float
    thresholds: np.ndarray       # by language

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def responses(self) -> list[list[np.ndarray]]:
        """What every word adds to every filter, by width and place in the filter."""
        return [[(self.embeddings @ part).astype(np.float32) for part in by_place] for by_place in self.filters]


def _logits(model: Classifier, responses, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Raw scores of texts given end to end; every text is followed by padding."""
    n = len(counts)
    begin = np.cumsum(counts + _PAD + 1) - (counts + _PAD + 1)
    rows = np.full(int((counts + _PAD + 1).sum()) + _PAD, len(model.vocabulary) + 1, np.int64)
    rows[np.arange(len(hashes)) + np.repeat(begin - (np.cumsum(counts) - counts), counts)] = model.rows(hashes)
    edges = np.stack([begin, begin + np.maximum(counts, 1)], 1).reshape(-1)
    logit, size = np.full(n, model.constant), len(rows) - _PAD
    for k, by_place in enumerate(responses):
        found = by_place[0][rows[:size]]
        for place in range(1, len(by_place)):
            found += by_place[place][rows[place:size + place]]
        best = np.maximum.reduceat(found, edges, axis=0)[::2] + model.bias[k]
        logit += np.maximum(best, 0) @ model.output[k]
    return logit


def _languages(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Index into LANGUAGES: where most function words belong; ``other`` without any."""
    edge = np.concatenate(([0], np.cumsum(counts)))
    votes = [np.diff(np.concatenate(([0], np.cumsum(np.isin(hashes, _hashes(w)))))[edge]) for w in FUNCTION_WORDS.values()]
    votes = np.stack(votes, 1)
    return np.where(votes.max(1) > 0, votes.argmax(1), len(FUNCTION_WORDS))


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> Classifier:
    """Fit the network and its thresholds to texts given as word hashes.

    Every fifth text calibrates the thresholds and is not trained on.
    """
    rng = np.random.default_rng(seed)
    seen, documents = np.unique(np.concatenate([np.unique(t) for t in texts] + [np.zeros(1, np.uint64)]), return_counts=True)
    vocabulary = seen[documents >= LEAST_DOCUMENTS]
    vocabulary = vocabulary if len(vocabulary) else seen[:1]
    model = Classifier(
        vocabulary, rng.normal(0, 0.1, (len(vocabulary) + 2, DIMENSIONS)),
        [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS], np.zeros((len(WIDTHS), FILTERS)),
        rng.normal(0, 0.3, (len(WIDTHS), FILTERS)), 0.0, np.zeros(len(LANGUAGES)))
    model.embeddings[-2:] = 0
    calibrates = np.arange(len(texts)) % 5 == 4
    # The first dimension starts as each word's log odds of toxic texts, weakened for rare words.
    among = np.full((2, len(vocabulary) + 1), 4.0) * [[(labels == 0).mean()], [(labels == 1).mean()]] + 1e-6
    for i in np.flatnonzero(~calibrates):
        among[int(labels[i]), np.unique(model.rows(texts[i]))] += 1
    prior = ((labels == 0).sum() + 1) / ((labels == 1).sum() + 1)
    model.embeddings[:-2, 0] = np.log(among[1] / among[0] * prior)[:-1] / 2
    order = np.flatnonzero(~calibrates)
    rate = 0.1
    memory = [np.full_like(a, 1e-2) for a in (model.embeddings, *model.filters, model.bias, model.output)]
    every = np.arange(FILTERS)

    def step(value, past, at, gradient):
        past[at] += gradient**2
        value[at] -= rate * gradient / np.sqrt(past[at])

    for _ in range(EPOCHS):
        for i in rng.permutation(order):
            n = max(len(texts[i]), 1)
            rows = np.full(n + _PAD, len(vocabulary) + 1)
            rows[:len(texts[i])] = model.rows(texts[i])
            x = model.embeddings[rows]
            best, peak = [], []
            for k, by_place in enumerate(model.filters):
                found = sum(x[place:n + place] @ part for place, part in enumerate(by_place))
                peak.append(found.argmax(0))
                best.append(found[peak[-1], every] + model.bias[k])
            best = np.array(best)
            active = np.maximum(best, 0)
            logit = model.constant + (active * model.output).sum()
            error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[i]
            if abs(error) < 1e-3:
                continue
            back = error * model.output * (best > 0)
            for k, by_place in enumerate(model.filters):
                for place in range(len(by_place)):
                    word = rows[peak[k] + place]
                    toward = (by_place[place] * back[k]).T
                    step(by_place, memory[1 + k], place, x[peak[k] + place].T * back[k])
                    gathered = np.zeros((FILTERS, DIMENSIONS))
                    distinct, where = np.unique(word, return_inverse=True)
                    np.add.at(gathered, where, toward)
                    learned = distinct < len(vocabulary)
                    step(model.embeddings, memory[0], distinct[learned], gathered[:len(distinct)][learned])
            step(model.bias, memory[-2], slice(None), back)
            step(model.output, memory[-1], slice(None), error * active)
            model.constant -= 0.02 * error
    _calibrate(model, [texts[i] for i in np.flatnonzero(calibrates)], labels[calibrates])
    return model


def _calibrate(model: Classifier, texts: list[np.ndarray], labels: np.ndarray) -> None:
    """Per language, the threshold with the fewest errors; halfway between its neighbours."""
    if not texts:
        return
    hashes, counts = np.concatenate(texts), np.array([len(t) for t in texts])
    logit, language = _logits(model, model.responses(), hashes, counts), _languages(hashes, counts)

    def threshold(values, toxic):
        order = np.argsort(values)
        values, toxic = values[order], toxic[order]
        errors = np.concatenate(([0], np.cumsum(toxic))) + (toxic == 0).sum() - np.concatenate(([0], np.cumsum(toxic == 0)))
        fewest = np.flatnonzero(errors == errors.min())
        at = fewest[len(fewest) // 2]
        edge = np.concatenate(([values[0] - 1], values, [values[-1] + 1]))
        return (edge[at] + edge[at + 1]) / 2

    common = threshold(logit, labels)
    for i in range(len(LANGUAGES)):
        own = language == i
        enough = min((labels[own] == 1).sum(), (labels[own] == 0).sum()) >= 20
        model.thresholds[i] = threshold(logit[own], labels[own]) if enough else common


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Classifier:
    """Train on about ``per_class`` labelled documents of each class, chosen by a hash of their id.

    Labels other than 0 and 1, and those of held-out documents, are not used.
    Only the word hashes of the sample reach the driver.  Where a class has no
    labelled document, toxic texts can't be told from others, and none is predicted.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {row.toxic: row["count"] for row in usable.groupBy("toxic").count().collect()}
    # Among 2**40 places a share is never rounded to nothing, however many labels there are.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**40))
    chosen = F.lit(False)
    for label, size in sizes.items():
        chosen = chosen | ((F.col("toxic") == label) & (place < int(min(1.0, per_class / size) * 2**40)))
    # Bounded by per_class, so it can be sent to every executor.
    sample = F.broadcast(usable.filter(chosen).select("doc_id", "toxic"))

    def hashed(batches):
        for batch in batches:
            for piece in text_slices(batch):
                words = split_words(piece.column("text"), lower=True, bare=True)
                parts = [words.hashes[a:b].tobytes() for a, b in zip(words.first, words.first[1:])]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("toxic").cast(pa.int32()), pa.array(parts, pa.binary())],
                                                 ["doc_id", "toxic", "words"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(sample, "doc_id").select("doc_id", "toxic", "text").mapInArrow(
        hashed, "doc_id long, toxic int, words binary").toArrow().sort_by([("doc_id", "ascending")])
    texts = [np.frombuffer(w.as_py(), np.uint64) for w in rows["words"]]
    toxic = rows["toxic"].to_numpy().astype(float)
    model = train(texts, toxic)
    if len(np.unique(toxic)) < 2:
        model.thresholds[:] = np.inf
    return model


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id, score and language of every document, from its whole text alone.

    Null and empty texts are scored like a text without known words; repeated
    rows get equal scores.
    """
    def scored(batches):
        responses = model.responses()
        for batch in batches:
            for piece in text_slices(batch):
                words = split_words(piece.column("text"), lower=True, bare=True)
                language = _languages(words.hashes, words.counts())
                logit = _logits(model, responses, words.hashes, words.counts()) - model.thresholds[language]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logit, -500, 500)))),
                     pa.array([LANGUAGES[i] for i in language], pa.string())],
                    ["doc_id", "score", "language"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scored, "doc_id long, score double, language string")


def toxicity_job(spark, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "language")
