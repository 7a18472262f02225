"""The whole batch analysis: clean, train with feedback, score, rank, publish.

Records are cleaned and quarantined, benign feedback is weighted in, the
model is fitted on records plus feedback, every clean record is scored with
the fit, and the scores are published least likely first.  Feedback rows
shape the fit but are never scored or published.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.config import AnalysisConfig
from dnsrare.operators.domains import popular_domains
from dnsrare.operators.feedback import feedback_benign
from dnsrare.operators.quality import clean_records, corrupt_records, invalid_records
from dnsrare.operators.scoring import rank_by_score, score_records, score_threshold
from dnsrare.plans.model import DnsModel, TrainingRun, train_dns_model
from dnsrare.schema import MODEL_COLUMNS
from dnsrare.sinks.files import write_quarantine, write_scores_csv, write_single_report
from dnsrare.sources.dns_records import require_dns_schema


# Columns kept beside dns_score for every scored record.
SCORED_COLUMNS = ("id", "index", *MODEL_COLUMNS, "word", "domain")


class EmptyInputError(ValueError):
    """The analysis was given no DNS records."""


@dataclass
class AnalysisResult:
    ranked: DataFrame          # (id, dns_score) least likely first, threshold applied
    scored: DataFrame          # every clean record: id, ip_dst, word, dns_score, ...
    run: TrainingRun
    invalid_count: int | None = None
    corrupt_count: int | None = None

    @property
    def model(self) -> DnsModel:
        return self.run.model


def score_clean_records(clean: DataFrame, feedback: DataFrame | None, top_domains: DataFrame | None,
                        config: AnalysisConfig = AnalysisConfig(),
                        keep: tuple[str, ...] = ("id", "ip_dst", "word")) -> tuple[DataFrame, TrainingRun]:
    """Fit on clean records plus benign feedback; score every clean record."""
    popular = popular_domains(top_domains) if top_domains is not None else None
    benign = feedback_benign(feedback, config.dup_factor) if feedback is not None else None
    run = train_dns_model(clean, benign, popular, config)
    records = run.worded.filter(F.col("origin") == "record")
    scored = score_records(records, run.model.topics, run.model.vocabulary_size, keep)
    return scored, run


def suspicious_connects(records: DataFrame, feedback: DataFrame | None, top_domains: DataFrame | None,
                        config: AnalysisConfig = AnalysisConfig(), out_dir: str | None = None,
                        check_empty: bool = True) -> AnalysisResult:
    """Run the whole analysis on raw DNS records.

    Records that do not fit the DNS record schema, in which every column is a
    string, stop the run before any work with all problems listed.

    With ``out_dir`` the run publishes ``scores/`` (headerless CSV, least
    likely first, overwritten), ``invalid_records/`` and ``corrupt_records/``
    (JSON, only when there are such rows) and returns their counts.
    """
    require_dns_schema(records)
    if check_empty and records.isEmpty():
        raise EmptyInputError("no DNS records to analyse")
    scored, run = score_clean_records(clean_records(records), feedback, top_domains, config, keep=SCORED_COLUMNS)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    kept = score_threshold(scored, config.threshold)
    ranked = rank_by_score(kept)
    if config.max_results > 0:
        ranked = ranked.limit(config.max_results)
    result = AnalysisResult(ranked=ranked, scored=scored, run=run)
    if out_dir is not None:
        publish(result, records, out_dir, config)
    return result


def publish(result: AnalysisResult, records: DataFrame, out_dir: str,
            config: AnalysisConfig = AnalysisConfig()) -> AnalysisResult:
    """Write ``scores/`` (headerless CSV, least likely first, overwritten),
    ``invalid_records/`` and ``corrupt_records/`` (JSON, only when there are
    such rows) under ``out_dir``, and record the quarantine counts."""
    if config.max_results > 0:
        write_single_report(result.ranked, os.path.join(out_dir, "scores"), config.delimiter)
    else:
        write_scores_csv(result.ranked, os.path.join(out_dir, "scores"), config.delimiter)
    result.invalid_count = write_quarantine(invalid_records(records),
                                            os.path.join(out_dir, "invalid_records"))
    result.corrupt_count = write_quarantine(corrupt_records(clean_records(records)),
                                            os.path.join(out_dir, "corrupt_records"))
    return result
