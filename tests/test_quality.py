from dnsrare.operators.quality import clean_records, corrupt_records, invalid_records, reject_counts
from dnsrare.schema import DNS_RECORD_SCHEMA

BASE = ["i", "capture-01-01-2024", "Jan  1, 2024 00:00:00 UTC", "1704067200", "80", "10.0.0.1",
        "www.x.com", "0x00000001", "1", "0", None, None, None, None]
COLS = [f.name for f in DNS_RECORD_SCHEMA.fields]


def row(rid, **changes):
    r = list(BASE)
    r[0] = rid
    for k, v in changes.items():
        r[COLS.index(k)] = v
    return tuple(r)


# Each row changes one field of an otherwise valid record (values made up for the test).
ROWS = [
    (row("ok"), "clean"),
    (row("ft_null", frame_time=None), "invalid"),
    (row("ft_empty", frame_time=""), "invalid"),
    (row("ip_dash", ip_dst="-"), "invalid"),
    (row("name_empty_marker", dns_qry_name="(empty)"), "invalid"),
    (row("name_dash", dns_qry_name="-"), "invalid"),
    (row("ts_null", unix_tstamp=None), "invalid"),
    (row("len_null", frame_len=None), "invalid"),
    (row("ts_dash", unix_tstamp="-"), "corrupt"),
    (row("len_na", frame_len="n/a"), "corrupt"),
    (row("len_nan", frame_len="NaN"), "corrupt"),
    (row("ts_exp", unix_tstamp="1e9"), "corrupt"),
    (row("len_space", frame_len=" 80"), "corrupt"),
    (row("class_dash", dns_qry_class="-", dns_qry_type=None, dns_qry_rcode=None), "invalid"),
    (row("class_rcode_null", dns_qry_class=None, dns_qry_type="", dns_qry_rcode=None), "clean"),
    (row("all_codes_null", dns_qry_class=None, dns_qry_type=None, dns_qry_rcode=None), "invalid"),
    (row("frac", unix_tstamp=".5", frame_len="7."), "clean"),
    (row("signed", unix_tstamp="+12", frame_len="-3.5"), "clean"),
]


def test_validity_cases(spark):
    df = spark.createDataFrame([r for r, _ in ROWS] + [ROWS[0][0]], DNS_RECORD_SCHEMA)
    clean = clean_records(df)
    clean_ids = [r["id"] for r in clean.collect()]
    invalid_ids = {r["id"] for r in invalid_records(df).collect()}
    corrupt_ids = {r["id"] for r in corrupt_records(clean).collect()}
    for r, outcome in ROWS:
        rid = r[0]
        assert (rid in invalid_ids) == (outcome == "invalid"), rid
        assert (rid in corrupt_ids) == (outcome == "corrupt"), rid
    assert clean_ids.count("ok") == 2
    defaults = clean.filter("id = 'class_rcode_null'").first()
    assert (defaults["dns_qry_class"], defaults["dns_qry_type"], defaults["dns_qry_rcode"]) == (
        "unknown", "", "-1")
    counts = reject_counts(df).first()
    assert counts["clean"] + counts["invalid"] == counts["total"] == len(ROWS) + 1
    assert counts["corrupt"] == len(corrupt_ids)


def test_partition_law_on_tables(spark, sf001):
    from dnsrare.tables import read_table

    log = read_table(spark, sf001, "dns_log")
    c = reject_counts(log).first()
    assert c["clean"] == clean_records(log).count()
    assert c["invalid"] == invalid_records(log).count()
    assert c["clean"] + c["invalid"] == log.count()
