"""Topic model (LDA) fitted with EM on Spark.

The corpus is a table of (doc, word, n).  Each EM step gives every pair a
topic responsibility

    g[d,w,k] ∝ (N_wk + beta - 1) * (N_dk + alpha - 1) / (N_k + V * (beta - 1))

normalized over k, and recomputes the counts N_dk = sum_w n * g,
N_wk = sum_d n * g and N_k = sum_w N_wk.  This is the MAP update of EM for
LDA (Asuncion et al., UAI 2009), the same update MLlib's EM optimizer uses.
The fit returns the topic mixes the EM run itself learned,
theta[d,k] = N_dk / sum_k N_dk, and the word distributions
phi[w,k] = N_wk / N_k, so scoring uses exactly the fitted mixes.

The start is deterministic: g ∝ 1 + (first 8 hex digits of
md5('seed|d|w|k') as an integer) mod 1000.

One model is spread over blocks of pairs.  The pairs are partitioned once by
the side with more members, documents or words, so the counts of that side
stay in their block for the whole fit.  The counts of the smaller side are
summed and returned by a shuffle in which every task owns a range of them.
No table of counts passes through the driver.  The blocks are checkpointed
every few iterations, which cuts the lineage and bounds the work redone
after the loss of an executor.

Of many independent models, those small enough are each fitted by the task
that holds their pairs, all in one pass; a larger one is spread like a
single model.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrare.operators.joins import broadcast_if_small
from dnsrare.operators.ranking import dense_ids
from dnsrare.session import checkpoint_dir, materialize


@dataclass
class TopicModel:
    """Fitted topic model: theta (doc, probs) and phi (word, probs), K topics."""

    theta: DataFrame
    phi: DataFrame
    k: int


# Most bytes of topic counts (K doubles each) that one task takes in: a model with
# a larger word side is spread over tasks, and so is the summing of shared counts.
WORD_SIDE_MAX_BYTES = 32 * 1024 * 1024
# Most client-word pairs of a model that is fitted by a single task.
MODEL_PAIRS_IN_TASK = 1_000_000
# Most pairs in a block of a spread model, and the fewest worth a core.
PAIRS_PER_PARTITION = 2_000_000
MIN_PAIRS_PER_PARTITION = 5_000
# Iterations between reliable checkpoints of the blocks.
CHECKPOINT_EVERY = 10
# Pairs whose responsibilities are held at once.
PAIRS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Prior:
    """Concentrations of the document and word sides, and the vocabulary size."""

    alpha: float
    beta: float
    vocabulary: int = 0

    def factor(self, side: str, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """What a side's K × m counts contribute to the responsibilities."""
        if side == "doc":
            return counts + (self.alpha - 1.0)
        return (counts + (self.beta - 1.0)) / (totals + self.vocabulary * (self.beta - 1.0))[:, None]


def _probabilities(side: str, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """theta (each document sums to 1) or phi (each topic sums to 1), K × m."""
    return counts / (counts.sum(axis=0) if side == "doc" else totals[:, None])


def _start_weights(k: int, seed: str, model_sep: str | None = None) -> Column:
    """The K start weights of a pair, from md5('seed|doc|word|k'); in a
    many-model fit the model prefix is left out, so each model starts as its
    own fit would."""
    doc, word = F.col("doc"), F.col("word")
    if model_sep is not None:
        doc, word = F.substring_index(doc, model_sep, -1), F.substring_index(word, model_sep, -1)
    weights = []
    for t in range(k):
        digest = F.md5(F.concat_ws("|", F.lit(seed), doc, word, F.lit(str(t))))
        value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
        weights.append((F.lit(1) + F.pmod(value, F.lit(1000))).cast("short"))
    return F.array(*weights)


# Weighted pairs of two sides: positions in the first side, ascending, positions in the second, and weights.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _counts(pairs: Pairs, shares, k: int, firsts: int, seconds: int) -> tuple[np.ndarray, np.ndarray]:
    """K × m topic counts of both sides; ``shares`` gives K rows for a slice of pairs."""
    first, second, n = pairs
    of_first, of_second = np.zeros((k, firsts)), np.zeros((k, seconds))
    for at in range(0, len(n), PAIRS_AT_ONCE):
        part = slice(at, at + PAIRS_AT_ONCE)
        share = shares(part)
        scale = n[part] / sum(share)
        i, j = first[part].astype(np.intp), second[part].astype(np.intp)
        low, high = i[0], i[-1] + 1
        for t in range(k):
            weight = share[t] * scale
            of_first[t, low:high] += np.bincount(i - low, weight, high - low)
            of_second[t] += np.bincount(j, weight, seconds)
    return of_first, of_second


def _start(pairs: Pairs, weights: np.ndarray, firsts: int, seconds: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts from the start weights, one row for each pair."""
    return _counts(pairs, lambda part: weights[part].T.astype(float), weights.shape[1], firsts, seconds)


def _step(pairs: Pairs, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts after one EM step from the factors of both sides."""
    def shares(part):
        i, j = pairs[0][part], pairs[1][part]
        return [a.take(i) * b.take(j) for a, b in zip(first, second)]

    return _counts(pairs, shares, len(first), first.shape[1], second.shape[1])


def _read_pairs(table: pa.Table, first: str, second: str, k: int):
    """Pairs sorted by ``first`` with both sides' members and the start weights."""
    sides = [table[name].combine_chunks().dictionary_encode() for name in (first, second)]
    codes = [side.indices.to_numpy(zero_copy_only=False) for side in sides]
    order = np.argsort(codes[0], kind="stable")
    pairs = codes[0][order], codes[1][order], table["n"].to_numpy()[order]
    weights = table["start"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
    return pairs, sides[0].dictionary, sides[1].dictionary, weights[order]


def fit_lda(corpus: DataFrame, k: int = 20, alpha: float = 1.02, beta: float = 1.001,
            max_iterations: int = 50, seed: str = "0", doc_col: str = "doc",
            word_col: str = "word", count_col: str = "n", partitions: int | None = None,
            model_sep: str | None = None) -> TopicModel:
    """Fit LDA by EM on a (doc, word, count) table; returns theta and phi tables.

    With ``model_sep`` the table holds many independent corpora: doc and word
    values are '<model><sep><name>' and each model is fitted on its own.
    """
    if alpha <= 1 or beta <= 1:
        raise ValueError("EM needs alpha > 1 and beta > 1")
    checkpoint_dir(corpus.sparkSession)
    pairs = corpus.select(
        F.col(doc_col).cast("string").alias("doc"),
        F.col(word_col).cast("string").alias("word"),
        F.col(count_col).cast("double").alias("n"),
    ).filter(F.col("n") > 0).persist(StorageLevel.MEMORY_AND_DISK)
    prior = Prior(alpha, beta)
    try:
        if model_sep is None:
            return _fit_spread(pairs, k, prior, max_iterations, seed, partitions)
        return _fit_models(pairs, k, prior, max_iterations, seed, partitions, model_sep)
    finally:
        pairs.unpersist()


# --- many models ---------------------------------------------------------------

def _fit_models(pairs: DataFrame, k: int, prior: Prior, max_iterations: int, seed: str,
                partitions: int | None, model_sep: str) -> TopicModel:
    model = F.substring_index("word", model_sep, 1)
    sizes = pairs.groupBy(model.alias("model")).agg(
        F.count(F.lit(1)).alias("pairs"), F.approx_count_distinct("word").alias("words"))
    fits_task = (F.col("pairs") <= MODEL_PAIRS_IN_TASK) & (F.col("words") * 8 * k <= WORD_SIDE_MAX_BYTES)
    sizes = materialize(sizes.withColumn("whole", fits_task))
    large = [r["model"] for r in sizes.filter(~F.col("whole")).select("model").collect()]

    def fit(table: pa.Table) -> pa.Table:
        data, docs, words, weights = _read_pairs(table, "doc", "word", k)
        own = replace(prior, vocabulary=len(words))
        of_docs, of_words = _start(data, weights, len(docs), len(words))
        for _ in range(max_iterations):
            totals = of_words.sum(axis=1)
            of_docs, of_words = _step(data, own.factor("doc", of_docs, totals), own.factor("word", of_words, totals))
        totals = of_words.sum(axis=1)
        probs = np.hstack([_probabilities("doc", of_docs, totals), _probabilities("word", of_words, totals)])
        return pa.table({
            "is_doc": np.arange(probs.shape[1]) < len(docs),
            "name": pa.concat_arrays([docs, words]),
            "probs": pa.ListArray.from_arrays(np.arange(probs.shape[1] + 1, dtype="int32") * k, probs.T.ravel()),
        })

    # One task for each few models, however small their data: the work is in the iterations.
    tasks = max(1, min(sizes.count(), 4 * pairs.sparkSession.sparkContext.defaultParallelism))
    grouped = pairs.withColumn("model", model).filter(~F.col("model").isin(large)).repartition(tasks, "model")
    fitted = materialize(
        grouped.select("model", "doc", "word", "n", _start_weights(k, seed, model_sep).alias("start"))
        .groupBy("model").applyInArrow(fit, "is_doc boolean, name string, probs array<double>"))
    fits = [TopicModel(theta=fitted.filter("is_doc").select(F.col("name").alias("doc"), "probs"),
                       phi=fitted.filter("NOT is_doc").select(F.col("name").alias("word"), "probs"), k=k)]
    fits += [_fit_spread(pairs.filter(model == name), k, prior, max_iterations, seed, partitions, model_sep)
             for name in large]
    return TopicModel(theta=reduce(DataFrame.union, [f.theta for f in fits]),
                      phi=reduce(DataFrame.union, [f.phi for f in fits]), k=k)


# --- one model over many tasks -----------------------------------------------------

# A block is a dict: its pairs, the names and all counts of its own members, the ids
# of the other side's members that occur in it (shared), and its part of their counts (sums).

def _pack(k: int):
    """One pickled block from all rows (name, id, n, start) of a partition."""
    def pack(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            pairs, names, ids, weights = _read_pairs(pa.Table.from_batches(batches), "name", "id", k)
            shared, position = np.unique(ids.to_numpy(), return_inverse=True)
            pairs = pairs[0], position.astype("int32")[pairs[1]], pairs[2]
            counts, sums = _start(pairs, weights, len(names), len(shared))
            block = {"names": names.to_pylist(), "pairs": pairs, "shared": shared, "counts": counts, "sums": sums}
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})

    return pack


def _totals_by_owner(blocks: RDD, owners: int, members: int) -> RDD:
    """The blocks' sums, dealt to the tasks that each own a range of the shared side."""
    bounds = np.linspace(0, members, owners + 1).astype(int)

    def send(item):
        number, block = item
        if block is not None:
            cuts = np.searchsorted(block["shared"], bounds)
            for owner in range(owners):
                part = slice(cuts[owner], cuts[owner + 1])
                yield owner, (number, block["shared"][part], block["sums"][:, part], block["counts"].sum(axis=1))

    def add(messages):
        # In the order of the blocks, so that repeated runs add up alike.
        messages = sorted(messages, key=lambda m: (m[0], m[1][0]))
        if messages:
            owner, (_, _, sums, totals) = messages[0]
            low, high = bounds[owner], bounds[owner + 1]
            counts, totals = np.zeros((len(sums), high - low)), np.zeros_like(totals)
            for _, (_, ids, sums, part) in messages:
                counts[:, ids - low] += sums
                totals += part
            yield owner, low, counts, totals, [(number, ids) for _, (number, ids, _, _) in messages]

    return blocks.flatMap(send).partitionBy(owners).mapPartitions(add)


def _fit_spread(pairs: DataFrame, k: int, prior: Prior, max_iterations: int, seed: str,
                partitions: int | None, model_sep: str | None = None) -> TopicModel:
    """EM for one model of any size, in blocks of pairs."""
    spark = pairs.sparkSession
    size = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.approx_count_distinct("doc").alias("doc"),
                     F.approx_count_distinct("word").alias("word")).first()
    own, shared = ("word", "doc") if size["doc"] < size["word"] else ("doc", "word")
    if partitions is None:
        cores = max(1, spark.sparkContext.defaultParallelism)
        partitions = max(1, -(-size["pairs"] // PAIRS_PER_PARTITION),
                         min(cores, -(-size["pairs"] // MIN_PAIRS_PER_PARTITION)))
    ids = materialize(dense_ids(pairs, shared, "id"))
    members = ids.count()
    packed = (
        pairs.join(broadcast_if_small(ids, members, 64), shared).repartition(partitions, own)
        .select(F.col(own).alias("name"), "id", "n", _start_weights(k, seed, model_sep).alias("start"))
        .mapInArrow(_pack(k), "block binary"))

    def numbered(number, rows):
        # Exactly one block in each partition, so that blocks and replies can be zipped.
        return [(number, next((pickle.loads(r["block"]) for r in rows), None))]

    blocks = packed.rdd.mapPartitionsWithIndex(numbered).persist(StorageLevel.MEMORY_AND_DISK)
    vocabulary = members if shared == "word" else blocks.map(lambda b: len(b[1]["names"]) if b[1] else 0).sum()
    prior = replace(prior, vocabulary=vocabulary)
    count = blocks.getNumPartitions()
    owners = max(1, min(partitions, -(-partitions * members * 8 * k // max(1, WORD_SIDE_MAX_BYTES))))

    def reply(total):
        owner, low, counts, totals, asked = total
        for number, used in asked:
            yield number, (owner, counts[:, used - low], totals)

    def step(item):
        (number, block), replies = item
        if block is None:
            return number, None
        parts = [part for _, part in sorted(replies, key=lambda r: r[1][0])]
        totals = parts[0][2]
        counts, sums = _step(block["pairs"], prior.factor(own, block["counts"], totals),
                             prior.factor(shared, np.hstack([p[1] for p in parts]), totals))
        return number, {**block, "counts": counts, "sums": sums}

    earlier = []
    for done in range(1, max_iterations + 1):
        replies = _totals_by_owner(blocks, owners, members).flatMap(reply).partitionBy(count)
        earlier.append(blocks)
        blocks = blocks.zip(replies.mapPartitions(lambda part: [list(part)])).map(step).persist(
            StorageLevel.MEMORY_AND_DISK)
        if done % CHECKPOINT_EVERY == 0 or done == max_iterations:
            blocks.checkpoint()
            blocks.count()
            for old in earlier:
                old.unpersist()
            earlier = []

    topic_totals = blocks.map(lambda b: b[1]["counts"].sum(axis=1) if b[1] else np.zeros(k)).fold(np.zeros(k), np.add)

    def own_rows(item):
        block = item[1]
        return zip(block["names"], _probabilities(own, block["counts"], topic_totals).T.tolist()) if block else ()

    def shared_rows(total):
        _, low, counts, totals, _ = total
        return zip(range(low, low + counts.shape[1]), _probabilities(shared, counts, totals).T.tolist())

    tables = {own: materialize(spark.createDataFrame(
        blocks.flatMap(own_rows), f"{own} string, probs array<double>", verifySchema=False))}
    by_id = spark.createDataFrame(_totals_by_owner(blocks, owners, members).flatMap(shared_rows),
                                  "id long, probs array<double>", verifySchema=False)
    tables[shared] = materialize(ids.join(by_id, "id").select(shared, "probs"))
    blocks.unpersist()
    return TopicModel(theta=tables["doc"], phi=tables["word"], k=k)


def topic_product(theta_col: str = "topic_mix", phi_col: str = "topic_probs"):
    """sum over k of theta[k] * phi[k], capped at 1 (the cap guards rounding)."""
    dot = F.aggregate(
        F.zip_with(F.col(theta_col), F.col(phi_col), lambda a, b: a * b), F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return F.least(dot, F.lit(1.0))
