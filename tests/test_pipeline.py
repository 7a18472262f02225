import os

import pytest

from dnsrare.config import AnalysisConfig
from dnsrare.operators.domains import popular_domains
from dnsrare.plans.analysis import EmptyInputError, suspicious_connects
from dnsrare.plans.model import DnsModel
from dnsrare.schema import DNS_RECORD_SCHEMA, FEEDBACK_SCHEMA
from dnsrare.sources.dns_records import SchemaError


def record(rid, name, frame_len, qtype, rcode, client="10.0.0.1"):
    return (rid, "capture-01-01-2024", "Jan  1, 2024 00:00:00 UTC", "1704067200", frame_len, client,
            name, "0x00000001", qtype, rcode, None, None, None, None)


@pytest.fixture(scope="module")
def ten_rows(spark):
    # Nine ordinary lookups and one odd one from a single client (made up for the test).
    rows = [record(f"r{i}", "www.popular.com", "80", "1", "0") for i in range(9)]
    rows.append(record("odd", "abcd.x.io", "400", "16", "3"))
    return spark.createDataFrame(rows, DNS_RECORD_SCHEMA)


@pytest.fixture(scope="module")
def top(spark):
    return spark.createDataFrame([(1, "popular.com"), (2, "media.org")], "rank long, host string")


CONFIG = AnalysisConfig(user_domain="corp", topic_count=3, max_iterations=4)


def test_single_client_scores_are_word_shares(spark, ten_rows, top, tmp_path):
    result = suspicious_connects(ten_rows, None, top, CONFIG, out_dir=str(tmp_path))
    ranked = result.ranked.collect()
    assert ranked[0]["id"] == "odd"
    assert ranked[0]["dns_score"] == pytest.approx(0.1)
    assert all(r["dns_score"] == pytest.approx(0.9) for r in ranked[1:])
    words = {r["id"]: r["word"] for r in result.scored.collect()}
    assert words["r0"] == "1_0_0_0_0_0_1_0" and words["odd"] == "0_9_0_4_0_0_16_3"
    lines = spark.read.csv(os.path.join(str(tmp_path), "scores")).collect()
    assert len(lines) == 10


def test_benign_feedback_makes_the_odd_row_normal(spark, ten_rows, top):
    fb_row = ["Jan  1, 2024 00:00:00 UTC", "400", "10.0.0.1", "abcd.x.io", "0x00000001", "16", "3"]
    fb_row += [None] * 5 + [" 3 "] + [None] * 4 + ["1704067200"]
    feedback = spark.createDataFrame([tuple(fb_row)], FEEDBACK_SCHEMA)
    result = suspicious_connects(ten_rows, feedback, top, CONFIG)
    scores = {r["id"]: r["dns_score"] for r in result.ranked.collect()}
    assert len(scores) == 10
    assert scores["odd"] == pytest.approx(1001 / 1010)
    assert scores["r0"] == pytest.approx(9 / 1010)


def test_corrupt_rows_are_kept_out_and_quarantined(spark, top, tmp_path):
    rows = [record(f"r{i}", "www.popular.com", "80", "1", "0") for i in range(5)]
    rows.append(record("bad", "www.popular.com", "n/a", "1", "0"))
    rows.append(record("invalid", "-", "80", "1", "0"))
    df = spark.createDataFrame(rows, DNS_RECORD_SCHEMA)
    result = suspicious_connects(df, None, top, CONFIG, out_dir=str(tmp_path))
    assert {r["id"] for r in result.ranked.collect()} == {f"r{i}" for i in range(5)}
    assert result.invalid_count == 1 and result.corrupt_count == 1
    corrupt = spark.read.json(os.path.join(str(tmp_path), "corrupt_records")).collect()
    assert [(r["id"], r["dns_score"]) for r in corrupt] == [("bad", -1.0)]


def test_empty_input_is_an_error(spark, top):
    with pytest.raises(EmptyInputError):
        suspicious_connects(spark.createDataFrame([], DNS_RECORD_SCHEMA), None, top, CONFIG)


def test_saved_model_scores_later_rows_without_refit(spark, ten_rows, top, tmp_path):
    result = suspicious_connects(ten_rows, None, top, CONFIG)
    result.model.save(str(tmp_path / "model"))
    model = DnsModel.load(spark, str(tmp_path / "model"))
    assert model.cuts == result.model.cuts
    later = spark.createDataFrame([
        record("same", "www.popular.com", "80", "1", "0"),
        ("late", "capture-02-01-2024", "t", "1704153600", "80", "10.0.0.1", "www.popular.com",
         "0x00000001", "1", "0", None, None, None, None),
        record("stranger", "www.popular.com", "80", "1", "0", client="10.9.9.9"),
    ], DNS_RECORD_SCHEMA)
    got = {r["id"]: r["dns_score"] for r in model.score(later, popular_domains(top)).collect()}
    assert got["same"] == pytest.approx(0.9)
    assert got["late"] == 0.0 and got["stranger"] == 0.0


def test_mistyped_table_stops_the_analysis(ten_rows, top):
    wrong = ten_rows.withColumn("frame_len", ten_rows.frame_len.cast("int")).drop("dns_a")
    with pytest.raises(SchemaError, match=r"frame_len \(type\), dns_a \(missing\)"):
        suspicious_connects(wrong, None, top, CONFIG)
