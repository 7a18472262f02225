import pytest
from dnsrare.operators.domains import add_domain_features, popular_domains

# Worked cases: own domain 'corp', popular domains 'popular' and 'media'.
CASES = [
    ("www.popular.com", "popular", 1, "www", 3, 0.0, 3),
    ("popular.com", "popular", 1, "None", 0, 0.0, 2),
    ("a.b.corp.com", "corp", 2, "a.b", 3, 1.584962501, 4),
    ("pay.shop.com.au", "shop", 0, "pay", 3, 1.584962501, 4),
    ("www.shop.co.uk", "co", 0, "www.shop", 8, 2.405639062, 4),
    ("abcd.x.io", "x", 0, "abcd", 4, 2.0, 3),
    ("4.3.2.1.in-addr.arpa", "None", 0, "None", 0, 0.0, 6),
    ("a.site.info", "None", 0, "None", 0, 0.0, 3),
    ("localhost", "None", 0, "None", 0, 0.0, 1),
    ("com.au", "None", 0, "None", 0, 0.0, 2),
    ("www.popular.com.", "popular", 1, "www", 3, 0.0, 3),
    ("WWW.POPULAR.COM", "None", 0, "None", 0, 0.0, 3),
    ("None.popular.com", "popular", 1, "None", 0, 0.0, 3),
    ("a..b.com", "b", 0, "a.", 2, 1.0, 4),
    (".com", "", 0, "None", 0, 0.0, 2),
    (".", "None", 0, "None", 0, 0.0, 0),
    (None, "None", 0, "None", 0, 0.0, 0),
]


@pytest.fixture(scope="module")
def features(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "dns_qry_name string")
    top = spark.createDataFrame([(1, "popular.com"), (2, "media.org"), (3, "popular.co.uk")],
                                "rank long, host string")
    out = add_domain_features(df, popular_domains(top), "corp").collect()
    return {r["dns_qry_name"]: r for r in out}


@pytest.mark.parametrize("case", CASES, ids=[str(c[0]) for c in CASES])
def test_domain_features(features, case):
    name, domain, top, sub, length, entropy, periods = case
    r = features[name]
    assert (r["domain"], r["top_domain"], r["subdomain"], r["subdomain_length"], r["num_periods"]) == (
        domain, top, sub, length, periods)
    assert r["subdomain_entropy"] == pytest.approx(entropy, abs=1e-9)


def test_popular_domains_keep_case_and_spaces(spark):
    top = spark.createDataFrame(
        [(1, "brand.com"), (2, " brand.co.uk"), (3, "BRAND.com"), (4, "www.x.com"), (5, None), (6, "solo")],
        "rank long, host string")
    got = sorted(r["domain"] for r in popular_domains(top).collect())
    assert got == sorted(["brand", " brand", "BRAND", "www", "solo"])
