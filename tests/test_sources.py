import json

import pytest
from pyspark.sql import functions as F

from dnsrare.schema import DNS_RECORD_SCHEMA
from dnsrare.sinks.writeback import merge_scores, write_back
from dnsrare.sources.dns_records import SchemaError, read_dns_json, require_dns_schema, schema_problems
from dnsrare.sources.feedback import read_feedback_tsv


def test_json_numbers_read_as_text(spark, tmp_path):
    path = tmp_path / "records.json"
    lines = [
        {"id": "a", "frame_len": 74, "unix_tstamp": "1.5", "dns_qry_name": " Mixed.Case "},
        {"id": "b", "frame_len": "n/a"},
        {"id": "c"},
    ]
    path.write_text("\n".join(json.dumps(x) for x in lines) + "\n")
    rows = {r["id"]: r for r in read_dns_json(spark, str(path)).collect()}
    assert rows["a"]["frame_len"] == "74" and rows["a"]["dns_qry_name"] == " Mixed.Case "
    assert rows["b"]["frame_len"] == "n/a" and rows["c"]["frame_len"] is None


def test_json_empty_input_is_an_error(spark, tmp_path):
    path = tmp_path / "empty.json"
    path.write_text("")
    with pytest.raises(ValueError):
        read_dns_json(spark, str(path))


def test_damaged_json_lines_never_become_records(spark, tmp_path):
    # The second and the last line are cut off on purpose.
    lines = ['{"id": "a", "frame_len": 0074}', '{"id": "b", "frame_l', "", '{"id": "c", "dns_a": ["1.2.3.4"]}', '{"id"']
    (tmp_path / "log.json").write_text("\n".join(lines) + "\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_dns_json(spark, str(tmp_path / "log.json")).collect()
    kept = read_dns_json(spark, str(tmp_path / "log.json"), quarantine=str(tmp_path / "damaged"))
    assert {(r.id, r.dns_a) for r in kept.collect()} == {("a", None), ("c", '["1.2.3.4"]')}
    assert kept.columns == DNS_RECORD_SCHEMA.names
    assert {r.value for r in spark.read.text(str(tmp_path / "damaged")).collect()} == {lines[1], lines[4]}


def test_feedback_tsv(spark, tmp_path):
    header = "\t".join(f"c{i}" for i in range(18))
    # Analyst verdict rows made up for the test; the second has quotes and empty fields.
    first = "\t".join(["t", "80", "10.0.0.1", "x.com", "0x1", "1", "0", "0.1", "com", "", "3", "0",
                       " 3", "IN", "A", "NOERROR", "", "1704067200"])
    second = "\t".join(['"q"', "", "", "a b", "", "", "", "", "", "", "", "", "", "", "", "", "", ""])
    (tmp_path / "fb.tsv").write_text("\n".join([header, first, second]) + "\n")
    rows = read_feedback_tsv(spark, str(tmp_path / "fb.tsv")).collect()
    assert len(rows) == 2
    assert rows[0]["dns_sev"] == " 3" and rows[0]["query_rep"] is None
    assert rows[1]["frame_time"] == '"q"' and rows[1]["dns_qry_name"] == "a b"
    assert read_feedback_tsv(spark, str(tmp_path / "missing.tsv")).count() == 0


def test_schema_check(spark, sf001):
    from dnsrare.tables import read_table

    assert schema_problems(read_table(spark, sf001, "dns_log")) == []
    fb = schema_problems(read_table(spark, sf001, "analyst_feedback"))
    assert sorted(c for c, _ in fb) == ["dns_a", "id", "index", "ip_src"]
    typed = spark.createDataFrame([(1,)], "frame_len int")
    problems = dict(schema_problems(typed))
    assert problems["frame_len"] == "type" and problems["id"] == "missing"
    with pytest.raises(SchemaError):
        require_dns_schema(typed)


CAPTURE_SCHEMA = """_id string, _index string, _type string, _source struct<timestamp: bigint,
  layers: struct<ip: struct<ip_ip_src: string, ip_ip_dst: string>,
    dns: struct<text_dns_qry_name: string, text_dns_resp_type: string, text_dns_qry_class: string,
      text_dns_qry_name_len: string, text_dns_qry_type: string, text_dns_a: array<string>,
      dns_flags_dns_flags_rcode: string>,
    frame: struct<frame_frame_time: string, frame_frame_len: string, frame_frame_time_epoch: string>>>"""


def hit(i, ts, name="x.com", answers=None, ip=True):
    ip_layer = ("10.0.0.5", "10.200.0.53") if ip else None
    dns = (name, None, "0x00000001", "5", "1", answers, "0")
    frame = ("t", "80", "1704067200.5")
    return (f"id{i}", "capture-01-01-2024", "metadata", (ts, (ip_layer, dns, frame)))


def test_writeback_updates_only_existing_documents(spark):
    cap = spark.createDataFrame([("d1", "i1", 1), ("d1", "i1", 1), ("d2", "i1", 2), ("d1", "i2", 3)],
                                "_id string, _index string, payload int")
    scores = spark.createDataFrame([("i1", "d1", 0.25), ("i9", "d9", 0.5)],
                                   "index string, id string, dns_score double")
    out = merge_scores(cap, scores)
    rows = sorted((r["_index"], r["_id"], r["payload"], r["dns_score"]) for r in out.collect())
    assert rows == [("i1", "d1", 1, 0.25), ("i1", "d1", 1, 0.25), ("i1", "d2", 2, None),
                    ("i2", "d1", 3, None)]
    assert out.columns == ["_id", "_index", "payload", "dns_score"]
    assert out.filter(F.col("_id") == "d9").count() == 0


def test_writeback_leaves_other_days_alone(spark, tmp_path):
    path = str(tmp_path / "scored")
    cap = spark.createDataFrame([("d1", "i1", 1), ("d2", "i1", 2), ("d1", "i2", 3), ("d1", None, 4)], "_id string, _index string, payload int")
    scores = spark.createDataFrame([("i1", "d1", 0.25), ("i2", "d1", 0.5)], "index string, id string, dns_score double")
    write_back(cap, scores.filter("index = 'i1'"), path)
    write_back(cap, scores.filter("index = 'i2'"), path)
    write_back(cap, scores.limit(0), path)
    rows = {(r["_index"], r["_id"], r["payload"], r["dns_score"]) for r in spark.read.parquet(path).collect()}
    assert rows == {("i1", "d1", 1, 0.25), ("i1", "d2", 2, None), ("i2", "d1", 3, 0.5)}
