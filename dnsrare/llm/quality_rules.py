"""Quality rules whose cutoffs bound the share of good documents they reject.

Documents get a junk level from counts of their own text.  A labelled holdout
then picks, per stratum, the cutoff on that level: only cutoffs whose false
rejection rate is proven to stay below ``MOST_REJECTED`` may be used.  The
proof is an exact binomial test per stratum and cutoff, with the error
probability divided by the number of tests (Bonferroni), so that all choices
hold together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrare.llm.text import SPACES, let, words
from dnsrare.session import materialize
from dnsrare.tables import read_table

SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]+"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# At most this share of a stratum's good documents may be rejected ...
MOST_REJECTED = 0.05
# ... in all strata at once, except with this probability.
ERROR_PROBABILITY = 0.05
# Losing a share of the good documents weighs this much more than catching as large a share of the bad.
LOSS_WEIGHT = 10
# Junk levels that are tried as cutoffs.
CUTOFFS = tuple(round(0.05 * i, 2) for i in range(2, 21))


def repeated_words(tokens: Column, size: int = WINDOW_WORDS) -> Column:
    """Words covered by windows of ``size`` words, a power of two, that occur twice or more."""
    def joined(hashes, by):
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + by))))

    def hashes(w):
        # Each step joins neighbouring hashes, doubling the words they stand for.
        found, reach = F.transform(w, lambda word: F.xxhash64(word)), 1
        while reach < size:
            found, reach = joined(found, reach), reach * 2
        return F.slice(found, F.lit(1), F.size(w) - size + 1)

    def covered(windows):
        # Sorted by hash, equal windows are neighbours.
        marked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(marked, lambda s: F.filter(s, lambda x, k: F.coalesce(
            x.h == F.get(s, k - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(s, k + 1).h, F.lit(False))))
        starts = F.sort_array(F.transform(repeats, lambda x: x.i))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")),
            lambda acc, i: F.struct((acc.n + F.least(F.lit(size), i - acc.last)).alias("n"), i.alias("last")),
            lambda acc: acc.n)

    return let(tokens, lambda w: F.when(F.size(w) < size, F.lit(0)).otherwise(
        let(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))))


def text_counts(text: Column) -> Column:
    """Struct of all counts of one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    matched = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    return let(words(text), lambda w: let(lines, lambda x: F.struct(*[
        count.cast("long").alias(name) for name, count in {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": matched(SYMBOLS),
            "n_dup_lines": F.size(x) - F.size(F.array_distinct(x)),
            "n_repeat_words": repeated_words(w),
            "n_lines": F.size(x),
            "n_capitals": matched(CAPITALS),
        }.items()])))


def base_failed(counts: Column) -> Column:
    return (counts.n_words < LEAST_WORDS) | (100 * counts.n_repeat_words > MOST_REPEATED_PERCENT * counts.n_words)


def junk_level(counts: Column) -> Column:
    """The worst of four shares: symbols per word, capitals, repeated lines, repeated words."""
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return F.greatest(
        share(counts.n_symbols, counts.n_words), share(counts.n_capitals, counts.word_chars),
        share(counts.n_dup_lines, counts.n_lines), share(counts.n_repeat_words, counts.n_words))


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """P(X <= successes) for X ~ Binomial(trials, probability), summed in logarithms."""
    odds = F.log(F.lit(probability / (1 - probability)))
    first = trials * F.log(F.lit(1 - probability))
    add = lambda a, b: F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))

    def step(acc, j):
        term = acc.term + F.log((trials - j + 1) / j) + odds
        return F.struct(term.alias("term"), add(acc.total, term).alias("total"))

    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes.cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), step, lambda acc: acc.total))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, most_rejected: float = MOST_REJECTED,
                error_probability: float = ERROR_PROBABILITY) -> DataFrame:
    """One row (stratum, cutoff) for every stratum with a proven cutoff.

    ``measured`` has doc_id, stratum, failed, junk and content, a hash of the
    text; ``labels`` has doc_id and quality (1 good, 0 bad; others are ignored).
    Copies of a text are no independent trials, so each text counts once in its
    stratum, as good if any of its copies is labelled good.  Of the proven cutoffs
    the one is taken that best separates bad from good labelled documents;
    among equals, the one that rejects least.  A stratum with too few good
    labels for any proof has no row, and nothing is rejected there.
    """
    known = (
        measured.filter(~F.col("failed"))
        .join(labels.filter("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
        .groupBy("stratum", "content").agg(F.max("quality").alias("quality"), F.max("junk").alias("junk"))
        .withColumn("level", F.floor(F.least(F.col("junk"), F.lit(2.0)) * 1000)))
    by_level = known.groupBy("stratum", "level").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    cut = F.explode(F.array(*map(F.lit, CUTOFFS)))
    over = lambda c: F.sum(F.when(F.col("level") >= F.round(F.col("cutoff") * 1000), F.col(c)).otherwise(0))
    tests = by_level.select("*", cut.alias("cutoff")).groupBy("stratum", "cutoff").agg(
        F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"), over("good").alias("lost"), over("bad").alias("caught"))
    n_tests = tests.agg(F.count("*").alias("n_tests"))
    possible = F.col("lost") < F.lit(most_rejected) * F.col("n_good")
    tail = F.when(possible, binomial_tail(F.col("lost"), F.col("n_good"), most_rejected))
    gain = F.coalesce(F.try_divide("caught", "n_bad"), F.lit(0.0)) - LOSS_WEIGHT * F.try_divide("lost", "n_good")
    return (
        tests.join(F.broadcast(n_tests))
        .filter(tail <= F.lit(error_probability) / F.col("n_tests"))
        .groupBy("stratum").agg(F.max(F.struct(gain.alias("gain"), "cutoff")).getField("cutoff").alias("cutoff")))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, stratum (the language; null is one of its own), content (a hash of the text), counts, failed and junk."""
    return (
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"),
                    F.xxhash64("text").alias("content"), text_counts(F.col("text")).alias("counts"))
        .select("*", base_failed(F.col("counts")).alias("failed"), junk_level(F.col("counts")).alias("junk")))


def _below(junk: Column, cutoff: Column) -> Column:
    """Whether a junk level is below the cutoff; true where there is none."""
    return F.coalesce(F.floor(F.least(junk, F.lit(2.0)) * 1000) < F.round(cutoff * 1000), F.lit(True))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: not failed, and below the stratum's cutoff where there is one."""
    return measured.join(F.broadcast(cutoffs), "stratum", "left").withColumn(
        "kept", ~F.col("failed") & _below(F.col("junk"), F.col("cutoff")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Null and empty texts fail; repeated rows are judged alike; an empty table
    stays empty.
    """
    cutoffs = materialize(fit_cutoffs(measure(docs), labels))
    row = docs.select(F.struct("*").alias("row"), F.coalesce("lang", F.lit("")).alias("stratum"))
    # One expression, so that every text is counted once.
    kept = let(text_counts(F.col("row.text")), lambda c: ~base_failed(c) & _below(junk_level(c), F.col("cutoff")))
    return row.join(F.broadcast(cutoffs), "stratum", "left").filter(kept).select("row.*")


def quality_rules_job(spark, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    measured = materialize(measure(read_table(spark, data_dir, "documents")))
    cutoffs = fit_cutoffs(measured, read_table(spark, data_dir, "labels"))
    return judge(measured, cutoffs).select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
        "counts.n_repeat_words", F.col("failed").alias("base_failed"), "kept")
