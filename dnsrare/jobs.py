"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet file per table: ``dns_log``, ``dns_capture``,
``analyst_feedback``, ``top_domains`` and, for the jobs that reuse the same
methods on other data, ``events``, ``pages`` and ``lineitem``.

Fitting the model is the expensive step and many jobs read the same fit, so
fitted runs are kept per session, data folder and settings (see
``fitted_analysis``); the inputs are read-only snapshots, so a kept fit
stays valid for the life of the session.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrare.config import AnalysisConfig
from dnsrare.functions.numbers import as_double
from dnsrare.operators import profiles as P
from dnsrare.operators.corpus import (
    corpus_encode,
    corpus_vectors,
    document_dictionary,
    word_dictionary,
)
from dnsrare.operators.domains import (
    add_domain_features,
    domain_class_table,
    domain_split,
    domain_stats,
    page_host_domains,
    popular_domains,
    subdomain_entropy,
)
from dnsrare.operators.feedback import feedback_benign, threshold_tradeoff, training_records
from dnsrare.operators.investigation import beacon_suspects, client_volume_bands, passive_dns
from dnsrare.operators.lda import fit_lda
from dnsrare.operators.quality import (
    clean_records,
    corrupt_records,
    index_quality_summary,
    invalid_records,
    reject_counts,
)
from dnsrare.operators.quantiles import cuts_frame, ecdf, quantiles
from dnsrare.operators.scoring import rank_by_score, score_pairs, score_threshold, topic_mix_precision
from dnsrare.operators.sketches import approx_quantiles, heavy_hitters
from dnsrare.operators.words import (
    BIN_COLUMNS,
    DECILE_FEATURES,
    FEATURE_LEVELS,
    QUINTILE_FEATURES,
    add_features,
    feature_values,
)
from dnsrare.operators.worklist import analyst_worklist
from dnsrare.plans.analysis import AnalysisResult, publish, suspicious_connects
from dnsrare.plans.capture_run import capture_suspicious_connects as run_capture
from dnsrare.plans.daily import client_word_novelty, daily_words, model_stability
from dnsrare.plans.model import DnsModel, WordedCorpus, train_dns_model, word_corpus
from dnsrare.plans.selection import topic_count_selection
from dnsrare.plans.windowed import replay_windows
from dnsrare.schema import DECILES, QUINTILES
from dnsrare.session import scratch_path
from dnsrare.sinks.files import write_quarantine, write_single_report, write_worklist
from dnsrare.sources.capture import capture_flatten
from dnsrare.sources.dns_records import read_dns_parquet, schema_report
from dnsrare.tables import read_table, table_path

# Settings of the deployment the bundled jobs serve: the operator's own
# domain label is 'norvane'; everything else is the analysis default.
CONFIG = AnalysisConfig(user_domain="norvane")
# Levels of the capture-time quantile report.
TIME_LEVELS = (0.001, 0.01, 0.25, 0.5, 0.75, 0.99, 0.999, 1.0)
# The scheduled run's clock: 2026-03-05 12:00 UTC, in epoch milliseconds.
CAPTURE_AS_OF_MS = 1772712000000
# Days the later-records job trains on.
TRAINING_INDEXES = tuple(f"capture-{d:02d}-03-2026" for d in range(2, 8))


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _clean(spark, data_dir) -> DataFrame:
    return clean_records(_t(spark, data_dir, "dns_log"))


def _popular(spark, data_dir) -> DataFrame:
    return popular_domains(_t(spark, data_dir, "top_domains"))


def _benign(spark, data_dir, config: AnalysisConfig = CONFIG) -> DataFrame:
    return feedback_benign(_t(spark, data_dir, "analyst_feedback"), config.dup_factor)


_FITS: dict = {}


def fitted_analysis(spark: SparkSession, data_dir: str, config: AnalysisConfig = CONFIG,
                    with_feedback: bool = True) -> AnalysisResult:
    """The whole analysis over ``data_dir``, fitted once per session and settings."""
    key = (spark.sparkContext.applicationId, os.path.realpath(data_dir), config, with_feedback)
    if key not in _FITS:
        feedback = _t(spark, data_dir, "analyst_feedback") if with_feedback else None
        _FITS[key] = suspicious_connects(_t(spark, data_dir, "dns_log"), feedback,
                                         _t(spark, data_dir, "top_domains"), config)
    return _FITS[key]


def fitted_words(spark: SparkSession, data_dir: str, config: AnalysisConfig = CONFIG,
                 with_records: bool = True) -> WordedCorpus:
    """The cuts, words and counts over ``data_dir``, without a topic model; once per session and settings.

    Jobs that need only cuts or counts ask for them without the records' own columns.
    """
    key = ("words", spark.sparkContext.applicationId, os.path.realpath(data_dir), config)
    if not with_records and (*key, True) in _FITS:
        with_records = True
    key = (*key, with_records)
    if key not in _FITS:
        _FITS[key] = word_corpus(_clean(spark, data_dir), _benign(spark, data_dir, config), _popular(spark, data_dir),
                                 config, with_records)
    return _FITS[key]


def _counts(spark, data_dir) -> DataFrame:
    return fitted_words(spark, data_dir, with_records=False).counts


# --- quality -----------------------------------------------------------------

def clean_records_job(spark, data_dir):
    """Valid records with defaults for missing class, type and rcode."""
    return _clean(spark, data_dir)


def invalid_records_job(spark, data_dir):
    """Records failing validation, unchanged; also quarantined as JSON."""
    rows = invalid_records(_t(spark, data_dir, "dns_log"))
    write_quarantine(rows, scratch_path(spark, "invalid_records"))
    return rows


def corrupt_records_job(spark, data_dir):
    """Clean records that cannot become a word, with score -1; also quarantined as JSON."""
    rows = corrupt_records(_clean(spark, data_dir))
    write_quarantine(rows, scratch_path(spark, "corrupt_records"))
    return rows


def reject_counts_job(spark, data_dir):
    """Total, clean, invalid and corrupt records in one pass."""
    return reject_counts(_t(spark, data_dir, "dns_log"))


def index_quality_summary_job(spark, data_dir):
    """The reject counts per capture index."""
    return index_quality_summary(_t(spark, data_dir, "dns_log"))


# --- domain features ---------------------------------------------------------

def popular_domains_job(spark, data_dir):
    """First labels of the ranked host list, deduplicated."""
    return _popular(spark, data_dir)


def domain_split_job(spark, data_dir):
    return domain_split(_clean(spark, data_dir))


def domain_class_job(spark, data_dir):
    return domain_class_table(_clean(spark, data_dir), _popular(spark, data_dir), CONFIG.user_domain)


def subdomain_entropy_job(spark, data_dir):
    return subdomain_entropy(_clean(spark, data_dir))


def domain_stats_job(spark, data_dir):
    return domain_stats(_clean(spark, data_dir), _popular(spark, data_dir), CONFIG.user_domain)


def page_host_domains_job(spark, data_dir):
    """Domain features of the hosts of crawled pages."""
    return page_host_domains(_t(spark, data_dir, "pages"), _popular(spark, data_dir), CONFIG.user_domain)


# --- distributions and cuts --------------------------------------------------

def ecdf_job(spark, data_dir):
    """ECDF of numeric frame lengths of clean records."""
    values = _clean(spark, data_dir).select(as_double("frame_len").alias("value"))
    return ecdf(values, "value")


def exact_quantiles_job(spark, data_dir):
    """Exact quantiles of numeric capture times at fixed levels."""
    values = _clean(spark, data_dir).select(as_double("unix_tstamp").alias("value"))
    cuts = quantiles(values, "value", TIME_LEVELS)[""]
    return spark.createDataFrame([(float(t), float(c)) for t, c in zip(TIME_LEVELS, cuts)],
                                 "t double, quantile double")


def decile_cuts_job(spark, data_dir):
    """Decile cuts of frame length and capture time over clean records."""
    feats = _clean(spark, data_dir).select(
        as_double("frame_len").alias("frame_len"), as_double("unix_tstamp").alias("unix_tstamp"))
    long = feats.unpivot([], list(DECILE_FEATURES), "feature", "value")
    cuts = quantiles(long, "value", DECILES, group_col="feature", groups=DECILE_FEATURES)
    return cuts_frame(spark, cuts)


def quintile_cuts_job(spark, data_dir):
    """Quintile cuts of the three domain features over their positive values."""
    stats = domain_stats(_clean(spark, data_dir), _popular(spark, data_dir), CONFIG.user_domain)
    long = stats.select(*[F.col(f).cast("double") for f in QUINTILE_FEATURES]).unpivot(
        [], list(QUINTILE_FEATURES), "feature", "value").filter(F.col("value") > 0)
    cuts = quantiles(long, "value", QUINTILES, group_col="feature", groups=QUINTILE_FEATURES)
    return cuts_frame(spark, cuts)


def feature_cuts_job(spark, data_dir):
    """The model's 35 cuts, fitted on clean records plus weighted benign feedback."""
    return cuts_frame(spark, fitted_words(spark, data_dir, with_records=False).cuts)


def approx_feature_cuts_job(spark, data_dir):
    """The 35 cuts from bounded per-batch summaries (rank error under 0.001)."""
    training = training_records(_clean(spark, data_dir), _benign(spark, data_dir))
    feats = add_features(training, _popular(spark, data_dir), CONFIG.user_domain)
    cuts = approx_quantiles(feature_values(feats), FEATURE_LEVELS)
    return cuts_frame(spark, cuts)


def weighted_price_deciles_job(spark, data_dir):
    """Exact quantity-weighted deciles of line prices."""
    lines = _t(spark, data_dir, "lineitem").filter(
        F.col("l_extendedprice").isNotNull() & F.col("l_quantity").isNotNull()
        & (F.col("l_quantity") > 0))
    # Quantities are whole numbers of units in hundredths at most: scale to integers.
    weighted = lines.select(
        F.col("l_extendedprice").alias("value"),
        (F.col("l_quantity").cast("decimal(20,2)") * 100).cast("long").alias("weight"))
    cuts = quantiles(weighted, "value", DECILES, weight_col="weight")[""]
    return spark.createDataFrame(
        [(i, float(t), float(c)) for i, (t, c) in enumerate(zip(DECILES, cuts))],
        "position int, t double, cut double")


# --- words and corpus --------------------------------------------------------

def _records_worded(spark, data_dir) -> DataFrame:
    return fitted_words(spark, data_dir).worded.filter(F.col("origin") == "record")


def feature_bins_job(spark, data_dir):
    """The five bins of every clean record against the fitted cuts."""
    return _records_worded(spark, data_dir).select("id", *BIN_COLUMNS.values())


def dns_words_job(spark, data_dir):
    """The word of every clean record ('word_error' when time or length is not a number)."""
    return _records_worded(spark, data_dir).select("id", "ip_dst", "word")


def client_word_counts_job(spark, data_dir):
    return _counts(spark, data_dir)


def word_dictionary_job(spark, data_dir):
    return word_dictionary(_counts(spark, data_dir))


def document_dictionary_job(spark, data_dir):
    return document_dictionary(_counts(spark, data_dir))


def corpus_encode_job(spark, data_dir):
    counts = _counts(spark, data_dir)
    return corpus_encode(counts, document_dictionary(counts), word_dictionary(counts))


def corpus_vectors_job(spark, data_dir):
    counts = _counts(spark, data_dir)
    return corpus_vectors(counts, word_dictionary(counts))


# --- topic model and scores --------------------------------------------------

def lda_fit_job(spark, data_dir):
    """Theta per client (kind 'doc') and phi per word (kind 'word')."""
    topics = fitted_analysis(spark, data_dir).model.topics
    return topics.theta.select(F.lit("doc").alias("kind"), F.col("doc").alias("name"), "probs").unionByName(
        topics.phi.select(F.lit("word").alias("kind"), F.col("word").alias("name"), "probs"))


def client_topic_mix_job(spark, data_dir):
    return fitted_analysis(spark, data_dir).model.topics.theta.select(
        "doc", F.col("probs").alias("topic_mix"))


def word_topic_probs_job(spark, data_dir):
    return fitted_analysis(spark, data_dir).model.topics.phi.select(
        "word", F.col("probs").alias("topic_probs"))


def score_pairs_job(spark, data_dir):
    run = fitted_analysis(spark, data_dir).run
    return score_pairs(run.counts.select("ip_dst", "word"), run.model.topics, run.model.vocabulary_size)


def score_dns_records_job(spark, data_dir):
    return fitted_analysis(spark, data_dir).scored.select("id", "ip_dst", "word", "dns_score")


def score_threshold_job(spark, data_dir):
    return score_threshold(fitted_analysis(spark, data_dir).scored, CONFIG.threshold).select(
        "id", "dns_score")


def rank_by_score_job(spark, data_dir):
    return rank_by_score(score_threshold(fitted_analysis(spark, data_dir).scored, CONFIG.threshold))


def topic_mix_precision_job(spark, data_dir):
    return topic_mix_precision(client_topic_mix_job(spark, data_dir))


def dns_suspicious_connects_job(spark, data_dir):
    """Whole analysis: published scores least likely first, with quarantines written."""
    result = fitted_analysis(spark, data_dir)
    publish(result, _t(spark, data_dir, "dns_log"), scratch_path(spark, "dns_suspicious_connects"), CONFIG)
    return result.ranked


def top_suspicious_records_job(spark, data_dir):
    """The 100 least likely records, written as one CSV file."""
    ranked = fitted_analysis(spark, data_dir).ranked.limit(100)
    write_single_report(ranked, scratch_path(spark, "top_suspicious"))
    return ranked


def capture_suspicious_connects_job(spark, data_dir):
    """The scheduled 30-minute run over capture hits, with write-back."""
    return run_capture(_t(spark, data_dir, "dns_capture"), _t(spark, data_dir, "analyst_feedback"),
                       _t(spark, data_dir, "top_domains"), CAPTURE_AS_OF_MS,
                       scratch_path(spark, "capture_run"), config=CONFIG)


def window_scores_job(spark, data_dir):
    """Every 30-minute indexing window of all days, fitted and scored on its own."""
    return replay_windows(_t(spark, data_dir, "dns_capture"), _t(spark, data_dir, "analyst_feedback"),
                          _t(spark, data_dir, "top_domains"), scratch_path(spark, "window_scores"), config=CONFIG)


def client_word_novelty_job(spark, data_dir):
    """Share of each client's words that it had on no earlier day."""
    return client_word_novelty(_daily_words(spark, data_dir))


def model_stability_job(spark, data_dir):
    """How far each client's topic mix moves from one day's model to the next."""
    return model_stability(_daily_words(spark, data_dir), CONFIG)


def _daily_words(spark, data_dir) -> DataFrame:
    return daily_words(_t(spark, data_dir, "dns_log"), _popular(spark, data_dir), CONFIG.user_domain)


def topic_count_selection_job(spark, data_dir):
    """Perplexity of held-out records for 5, 10, 20 and 40 topics."""
    return topic_count_selection(fitted_words(spark, data_dir).worded, config=CONFIG)


def dns_model_train_job(spark, data_dir, path: str | None = None):
    """Fit the model and save it under ``path``, by default a new folder.

    Returns its 35 cuts, each with the ``model_path`` that ``DnsModel.load`` reads.
    """
    path = path or scratch_path(spark, "dns_model")
    model = fitted_analysis(spark, data_dir).model
    model.save(path)
    return model.cuts_table(spark).withColumn("model_path", F.lit(path))


def analyst_worklist_job(spark, data_dir):
    """Every scored record as a row of the analysts' review file, which is written too."""
    scored = score_threshold(fitted_analysis(spark, data_dir).scored, 1.0)
    rows = analyst_worklist(scored)
    write_worklist(rows, scratch_path(spark, "worklist"))
    return rows


def score_later_records_job(spark, data_dir):
    """Train on six days, save the model, load it and score the other days' records."""
    clean = _clean(spark, data_dir)
    in_training = F.col("index").isin(*TRAINING_INDEXES)
    run = train_dns_model(clean.filter(in_training), _benign(spark, data_dir), _popular(spark, data_dir),
                          CONFIG)
    path = scratch_path(spark, "dns_model")
    run.model.save(path)
    model = DnsModel.load(spark, path)
    later = clean.filter(~in_training)
    return model.score(later, _popular(spark, data_dir), keep=("id", "index", "word"))


def feedback_effect_job(spark, data_dir):
    """Scores of the records benign feedback vouches for, fitted with and without it."""
    key = ["index", "id"]
    with_fb = fitted_analysis(spark, data_dir).scored.select(*key, F.col("dns_score").alias("score_with"))
    without = fitted_analysis(spark, data_dir, with_feedback=False).scored.select(
        *key, F.col("dns_score").alias("score_without"))
    benign = _benign(spark, data_dir).select("ip_dst", "dns_qry_name", "dns_qry_type", "dns_qry_rcode").distinct()
    vouched = _clean(spark, data_dir).join(
        benign, ["ip_dst", "dns_qry_name", "dns_qry_type", "dns_qry_rcode"], "left_semi").select(*key)
    # Rows equal in index and id are copies; one id in two indexes may be two records.
    return vouched.join(without.dropDuplicates(key), key).join(with_fb.dropDuplicates(key), key).select(
        "id", "score_without", "score_with")


# --- feedback ------------------------------------------------------------------

def feedback_benign_job(spark, data_dir):
    return _benign(spark, data_dir)


def training_records_job(spark, data_dir):
    return training_records(_clean(spark, data_dir), _benign(spark, data_dir))


def feedback_coverage_job(spark, data_dir):
    return P.feedback_coverage(_benign(spark, data_dir), _clean(spark, data_dir))


def threshold_tradeoff_job(spark, data_dir):
    """Threats and benign records that each threshold would have published."""
    return threshold_tradeoff(_t(spark, data_dir, "analyst_feedback"))


# --- investigation -------------------------------------------------------------

def passive_dns_job(spark, data_dir):
    """Lookup history: names, their addresses, clients and first and last sight."""
    return passive_dns(_t(spark, data_dir, "dns_log"))


def beacon_suspects_job(spark, data_dir):
    """Clients and names looked up at regular intervals."""
    return beacon_suspects(_clean(spark, data_dir))


def client_volume_bands_job(spark, data_dir):
    """Clients and rows per band of volume, in powers of five."""
    return client_volume_bands(_clean(spark, data_dir), base=5)


# --- profiles and reports ------------------------------------------------------

def log_bucket_profile_job(spark, data_dir):
    return P.log_bucket_profile(_clean(spark, data_dir))


def time_of_day_profile_job(spark, data_dir):
    return P.time_of_day_profile(_clean(spark, data_dir))


def _stats_with_records(spark, data_dir) -> DataFrame:
    clean = _clean(spark, data_dir)
    return add_features(clean, _popular(spark, data_dir), CONFIG.user_domain)


def client_profile_job(spark, data_dir):
    return P.client_profile(_stats_with_records(spark, data_dir))


def tunnel_suspects_job(spark, data_dir):
    return P.tunnel_suspects(_stats_with_records(spark, data_dir))


def high_entropy_names_job(spark, data_dir):
    return P.high_entropy_names(_records_worded(spark, data_dir))


def nxdomain_domains_job(spark, data_dir):
    return P.nxdomain_domains(add_domain_features(_clean(spark, data_dir), None, None))


def query_type_daily_job(spark, data_dir):
    return P.query_type_daily(_clean(spark, data_dir))


def word_frequencies_job(spark, data_dir):
    return P.word_frequencies(_records_worded(spark, data_dir))


def rare_client_words_job(spark, data_dir):
    return P.rare_client_words(_counts(spark, data_dir))


def domain_suspicion_job(spark, data_dir):
    return P.domain_suspicion(fitted_analysis(spark, data_dir).scored)


def approx_distinct_clients_job(spark, data_dir):
    return P.approx_distinct_clients(_clean(spark, data_dir))


def approx_heavy_domains_job(spark, data_dir):
    """Domains with at least 1% of clean records, from mergeable Misra-Gries summaries."""
    domains = domain_split(_clean(spark, data_dir)).select("domain")
    return heavy_hitters(domains, "domain", share=0.0095)


# --- sources -------------------------------------------------------------------

def dns_schema_check_job(spark, data_dir):
    """Schema problems of the three DNS-shaped tables (none for a good DNS log)."""
    tables = {name: _t(spark, data_dir, name) for name in ("dns_log", "dns_capture", "analyst_feedback")}
    return schema_report(spark, tables)


def scan_dns_parquet_job(spark, data_dir):
    """DNS records read from Parquet after the schema check (fails listing every problem)."""
    return read_dns_parquet(spark, table_path(data_dir, "dns_log"))


def result_indexes_job(spark, data_dir):
    """The capture indexes that published scores belong to, with their scored rows."""
    scored = score_threshold(fitted_analysis(spark, data_dir).scored, CONFIG.threshold)
    return scored.groupBy("index").agg(F.count(F.lit(1)).alias("rows"))


def capture_flatten_job(spark, data_dir):
    return capture_flatten(_t(spark, data_dir, "dns_capture"))


# --- the same methods on the shared tables ----------------------------------------

EVENTS_TOPICS = 3


def _events_model(spark, data_dir):
    key = ("events", spark.sparkContext.applicationId, os.path.realpath(data_dir))
    if key not in _FITS:
        events = _t(spark, data_dir, "events")
        corpus = (
            events.filter(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
            .groupBy(F.col("user_id").cast("string").alias("doc"), F.col("event_type").alias("word"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        _FITS[key] = fit_lda(corpus, k=EVENTS_TOPICS, alpha=CONFIG.alpha, beta=CONFIG.beta,
                             max_iterations=CONFIG.max_iterations, seed=CONFIG.seed)
    return _FITS[key]


def events_topic_model_job(spark, data_dir):
    topics = _events_model(spark, data_dir)
    return topics.theta.select(F.lit("doc").alias("kind"), F.col("doc").alias("name"), "probs").unionByName(
        topics.phi.select(F.lit("word").alias("kind"), F.col("word").alias("name"), "probs"))


def event_rarity_scores_job(spark, data_dir):
    """Every event scored by how likely its type is for its user."""
    topics = _events_model(spark, data_dir)
    events = _t(spark, data_dir, "events").select("event_id", "user_id", "event_type")
    pairs = events.select(F.col("user_id").cast("string").alias("ip_dst"),
                          F.col("event_type").alias("word")).filter(
        F.col("ip_dst").isNotNull() & F.col("word").isNotNull()).distinct()
    scored = score_pairs(pairs, topics).select(
        F.col("ip_dst").alias("_user"), F.col("word").alias("_type"), "score")
    joined = events.join(
        scored,
        (F.col("user_id").cast("string") == F.col("_user")) & (F.col("event_type") == F.col("_type")),
        "left")
    return joined.select("event_id", "user_id", "event_type", "score")
