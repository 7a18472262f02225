"""Plan shape: scoring stays JVM-side and no window runs over one partition."""

from dnsrare.config import AnalysisConfig
from dnsrare.operators.feedback import feedback_benign
from dnsrare.operators.quality import clean_records
from dnsrare.operators.scoring import rank_by_score, score_threshold
from dnsrare.plans.analysis import suspicious_connects
from dnsrare.plans.model import word_corpus
from dnsrare.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    log = read_table(spark, sf001, "dns_log")
    plan = _plan(clean_records(log).filter("index = 'capture-02-03-2026'").select("id"))
    assert "PushedFilters: [IsNotNull(index), EqualTo(index,capture-02-03-2026)" in plan
    assert "dns_a" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_scoring_has_no_python_and_no_global_window(spark, sf001):
    config = AnalysisConfig(user_domain="norvane", max_iterations=2)
    result = suspicious_connects(read_table(spark, sf001, "dns_log"),
                                 read_table(spark, sf001, "analyst_feedback"),
                                 read_table(spark, sf001, "top_domains"), config)
    ranked = rank_by_score(score_threshold(result.scored.select("id", "ip_dst", "word", "dns_score"), 1.0))
    plan = _plan(ranked)
    assert "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_counts_need_no_record_columns(spark, sf001):
    clean = clean_records(read_table(spark, sf001, "dns_log"))
    benign = feedback_benign(read_table(spark, sf001, "analyst_feedback"))
    whole, narrow = (word_corpus(clean, benign, None, with_records=kept) for kept in (True, False))
    assert not {"id", "index", "frame_time", "dns_qry_name", "subdomain"} & set(narrow.worded.columns)
    assert narrow.cuts == whole.cuts
    assert narrow.counts.exceptAll(whole.counts).isEmpty() and whole.counts.exceptAll(narrow.counts).isEmpty()

def test_analysis_holds_the_records_once(spark, sf001):
    log = read_table(spark, sf001, "dns_log").limit(500)
    suspicious_connects(log, None, None, AnalysisConfig(max_iterations=1))
    assert not clean_records(log).storageLevel.useMemory
