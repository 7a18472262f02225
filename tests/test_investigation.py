"""Lookup history, regular lookups, volume bands, thresholds, and the readers of raw exports."""

import os

import duckdb
import pytest

from dnsrare import jobs
from dnsrare.operators import feedback, investigation
from dnsrare.reference_sql import render
from dnsrare.sources.hosts import read_ranked_hosts

CASES = {
    "passive_dns": (jobs.passive_dns_job, render(investigation.PASSIVE_DNS_SQL), 2),
    "beacon_suspects": (jobs.beacon_suspects_job, render(investigation.BEACON_SUSPECTS_SQL), 2),
    "client_volume_bands": (jobs.client_volume_bands_job, render(investigation.CLIENT_VOLUME_BANDS_SQL), 1),
    "threshold_tradeoff": (jobs.threshold_tradeoff_job, feedback.THRESHOLD_TRADEOFF_SQL, 1),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_equals_reference_sql(spark, data_root, name, folder):
    job, sql, keys = CASES[name]
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("dns_log", "analyst_feedback"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}/{table}.parquet'")
    want = {r[:keys]: r[keys:] for r in con.execute(sql).fetchall()}
    rows = job(spark, path).collect()
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, values in want.items():
        for mine, theirs in zip(got[key], values, strict=True):
            assert mine == theirs or mine == pytest.approx(theirs, rel=1e-9, abs=1e-9), key


def test_answers_that_are_no_list_are_one_address(spark):
    texts = ['["a", "b", null, "", "a"]', "[1]", '["a"] x', "[]", "plain", '["\\u0041"]']
    row = ("t", "1", "1", "c", "Name.X..", "1")
    df = spark.createDataFrame([(*row, t) for t in texts],
                               "frame_time string, unix_tstamp string, frame_len string, ip_dst string, "
                               "dns_qry_name string, dns_qry_class string, dns_a string").selectExpr(
        "*", "'1' AS dns_qry_type", "'0' AS dns_qry_rcode")
    got = {(r["name"], r["address"]): r["rows"] for r in investigation.passive_dns(df).collect()}
    assert got == {("name.x", a): 1 for a in ("a", "b", "[1]", '["a"] x', "plain", "A")}


def test_an_even_rhythm_over_days_has_no_spread(spark):
    times = [("c", "n", str(7200 * i)) for i in range(40)] + [("d", "n", str(i)) for i in range(10)]
    df = spark.createDataFrame(times + times, "ip_dst string, dns_qry_name string, unix_tstamp string")
    assert [tuple(r) for r in investigation.beacon_suspects(df).collect()] == [("c", "n", 40, 7200.0, 0.0)]


def test_an_exact_power_can_fall_a_band_lower(spark):
    df = spark.createDataFrame([(str(n),) for n in (25, 125) for _ in range(n)], "ip_dst string")
    assert [tuple(r) for r in investigation.client_volume_bands(df, 5).collect()] == [(2, 2, 150)]
    with pytest.raises(ValueError):
        investigation.client_volume_bands(df, 1)


def test_ranked_hosts_are_read_by_position(spark, tmp_path):
    # Lines made up for the test.
    (tmp_path / "hosts.csv").write_text('1, Brand.com \n2,\n3,"q".net,extra,more\n4\n')
    assert [tuple(r) for r in read_ranked_hosts(spark, str(tmp_path / "hosts.csv")).collect()] == [
        (1, " Brand.com "), (2, None), (3, '"q".net'), (4, None)]
