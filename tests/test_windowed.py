import datetime
import os

from pyspark.sql import functions as F

from dnsrare.config import AnalysisConfig
from dnsrare.plans.capture_run import capture_suspicious_connects
from dnsrare.plans.windowed import replay_windows, score_windows
from dnsrare.tables import read_table

CONFIG = AnalysisConfig(user_domain="norvane", max_iterations=3)


def test_joint_window_fit_equals_single_window_run(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    cap, fb, top = (read_table(spark, folder, t) for t in ("dns_capture", "analyst_feedback", "top_domains"))
    rows = score_windows(cap, fb, top, CONFIG).collect()
    by_window = {}
    for r in rows:
        by_window.setdefault(r["window_end"], []).append(r)
    assert all(0.0 <= r["dns_score"] <= 1.0 for r in rows)
    busiest = max(by_window, key=lambda w: len(by_window[w]))
    as_of = int(busiest.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)
    single = capture_suspicious_connects(cap, fb, top, as_of, str(tmp_path / "run"), config=CONFIG).collect()
    mine = sorted((r["_index"], r["_id"], round(r["dns_score"], 9)) for r in by_window[busiest])
    theirs = sorted((r["_index"], r["_id"], round(r["dns_score"], 9)) for r in single)
    assert mine == theirs


def read(spark, folder):
    reader = spark.read.parquet if folder.endswith("scored") else spark.read.json
    return sorted(r[0] for r in reader(folder).select(F.to_json(F.struct("*"))).collect())


def test_replayed_days_replace_their_scores_only(spark, data_root, tmp_path):
    first, second = datetime.date(2026, 3, 3), datetime.date(2026, 3, 4)
    hour = F.pmod(F.floor(F.col("_source.timestamp") / 3600000), F.lit(24))
    cap = read_table(spark, os.path.join(data_root, "sf0.001"), "dns_capture").filter(hour == 9)
    # Made up: a quarter of the hits lose their client, so that every day has invalid records.
    client = F.when(F.crc32("_id") % 4 > 0, F.col("_source.layers.ip.ip_ip_src"))
    cap = cap.withColumn("_source", F.col("_source").withField("layers.ip.ip_ip_src", client))
    config = AnalysisConfig(topic_count=2, max_iterations=1)
    both = sorted(map(tuple, replay_windows(cap, None, None, str(tmp_path), [first, second], config).collect()))
    folders = [str(tmp_path / name) for name in ("capture_scored", "invalid_records")]
    before = [read(spark, folder) for folder in folders]
    one = sorted(map(tuple, replay_windows(cap, None, None, str(tmp_path), [second], config).collect()))
    assert one and one == [r for r in both if r[2].date() == second] and len(one) < len(both)
    kept = spark.read.parquet(str(tmp_path / "scores")).select("_index", "_id", "window_end", "dns_score")
    assert sorted(map(tuple, kept.collect())) == both
    assert all(before) and [read(spark, folder) for folder in folders] == before
