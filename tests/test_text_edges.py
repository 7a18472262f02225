"""Records and files at the edges of their text formats."""

import os

import dnsrare.plans.model as model
from dnsrare import jobs
from dnsrare.functions.numbers import is_number
from dnsrare.sinks.files import write_scores_csv
from dnsrare.sources.dns_records import read_dns_json
from dnsrare.sources.scores import read_scores_csv


def test_a_number_ends_where_its_text_ends(spark):
    table = spark.createDataFrame([("74",), ("74\n",), ("74\n\n",), ("-.5",)], "v string")
    assert [r[0] for r in table.select(is_number("v")).collect()] == [True, False, False, True]


def test_bare_numbers_keep_leading_zeros(spark, tmp_path):
    (tmp_path / "log.json").write_text('{"id":"a","frame_len":074}\n{"id":"b","frame_len":"x"}\n')
    got = {r.id: r.frame_len for r in read_dns_json(spark, str(tmp_path / "log.json")).collect()}
    assert got == {"a": "074", "b": "x"}


def test_published_ids_come_back_unchanged(spark, tmp_path):
    ids = [" a", "b ", "", "c,d", 'e"f']
    table = spark.createDataFrame([(i, 0.5) for i in ids], "id string, dns_score double")
    write_scores_csv(table, os.path.join(tmp_path, "scores"))
    assert {r.id for r in read_scores_csv(spark, os.path.join(tmp_path, "scores")).collect()} == set(ids)


def test_word_jobs_fit_no_topic_model(spark, sf001, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a topic model was fitted")

    monkeypatch.setattr(model, "fit_lda", refuse)
    monkeypatch.setattr(jobs, "_FITS", {})
    assert jobs.feature_cuts_job(spark, sf001).count() == 35
    counts = jobs.client_word_counts_job(spark, sf001)
    words, clients = jobs.word_dictionary_job(spark, sf001), jobs.document_dictionary_job(spark, sf001)
    assert words.count() == counts.select("word").distinct().count()
    assert clients.count() == counts.select("ip_dst").distinct().count()
    assert jobs.corpus_encode_job(spark, sf001).count() == counts.count()
    assert jobs.corpus_vectors_job(spark, sf001).count() == clients.count()
