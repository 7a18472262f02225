"""Models of single days: how much clients change from one day to the next."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrare.config import AnalysisConfig
from dnsrare.operators.quality import clean_records
from dnsrare.plans.many_models import key_parts, topics_by_model, words_by_model
from dnsrare.schema import MODEL_COLUMNS, WORD_ERROR


def daily_words(records: DataFrame, popular: DataFrame | None, user_domain: str | None) -> DataFrame:
    """Clean records with the words of their own day's cuts, without feedback.

    ``day`` is the date in the capture index, as days since 1970; records
    whose index has no such date are left out.
    """
    text = F.regexp_extract("index", r"\Acapture-([0-9]{2}-[0-9]{2}-[0-9]{4})\z", 1)
    day = F.unix_date(F.try_to_timestamp(text, F.lit("dd-MM-yyyy")).cast("date"))
    rows = clean_records(records).select(
        day.alias("day"), *MODEL_COLUMNS, F.lit(1).cast("long").alias("weight")).filter(F.col("day").isNotNull())
    return words_by_model(rows, popular, user_domain, "day")


def client_word_novelty(worded: DataFrame) -> DataFrame:
    """Per client and day, how many of its words it had on no earlier day."""
    pairs = worded.filter(F.col("word") != WORD_ERROR).select("day", "ip_dst", "word").distinct()
    first = F.min("day").over(Window.partitionBy("ip_dst", "word"))
    return pairs.withColumn("new", F.col("day") == first).groupBy("day", "ip_dst").agg(
        F.count(F.lit(1)).alias("words"), F.count_if("new").alias("new_words")).select(
        F.date_from_unix_date("day").alias("day"), "ip_dst", "words", "new_words",
        (F.col("new_words") / F.col("words")).alias("novelty"))


def cheapest_pairing(cost: np.ndarray) -> np.ndarray:
    """The column of every row in a one-to-one pairing of least total cost.

    Rows join one by one, each along the cheapest path of exchanges.
    """
    n = len(cost)
    row_price, column_price = np.zeros(n), np.zeros(n)
    owner = np.full(n, -1)  # row of each column
    for row in range(n):
        dearness, came_from = np.full(n, np.inf), np.full(n, -1)
        done, at, column = np.zeros(n, bool), row, -1
        reached = 0.0
        while True:
            offer = reached + cost[at] - row_price[at] - column_price
            better = ~done & (offer < dearness)
            dearness[better], came_from[better] = offer[better], column
            column = int(np.argmin(np.where(done, np.inf, dearness)))
            reached, done[column] = dearness[column], True
            if owner[column] < 0:
                break
            at = owner[column]
        row_price[row] += reached
        passed = done & (owner >= 0)
        row_price[owner[passed]] += reached - dearness[passed]
        column_price[done] -= reached - dearness[done]
        while column >= 0:
            before = came_from[column]
            owner[column] = row if before < 0 else owner[before]
            column = before
    return np.argsort(owner)


def model_stability(worded: DataFrame, config: AnalysisConfig = AnalysisConfig()) -> DataFrame:
    """Distance between a client's topic mixes of two successive dates, 0 to 2.

    Topics of two fits are paired so that their word probabilities differ
    least; only clients present in both fits are compared.
    """
    model, k = topics_by_model(worded, config, "day"), config.topic_count

    def dated(table: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """The table for the later day, and under the next day's number for the earlier one."""
        day, text = key_parts(name)
        later = table.select(day.alias("day"), text.alias("name"), F.col("probs").alias("later"))
        return later, later.select((F.col("day") + 1).alias("day"), "name", F.col("later").alias("earlier"))

    later, earlier = dated(model.phi, "word")
    both = later.select("day").distinct().intersect(earlier.select("day").distinct())
    none = F.array_repeat(F.lit(0.0), k)
    words = later.join(earlier, ["day", "name"], "full").join(F.broadcast(both), "day", "left_semi").select(
        "day", F.coalesce("earlier", none).alias("earlier"), F.coalesce("later", none).alias("later"))

    def differences(batches):
        for batch in batches:
            for day, part in batch.groupby("day"):
                total = np.zeros((k, k))
                for a, b in zip(part["earlier"], part["later"]):
                    total += np.abs(np.subtract.outer(a, b))
                yield pd.DataFrame({"day": day, "pair": np.arange(k * k), "cost": total.ravel()})

    def paired(costs: pd.DataFrame) -> pd.DataFrame:
        table = costs.sort_values("pair")["cost"].to_numpy().reshape(k, k)
        return pd.DataFrame({"day": costs["day"].iloc[:1], "partner": [cheapest_pairing(table).tolist()]})

    # K * K sums for each day are all that the pairing needs.
    costs = words.mapInPandas(differences, "day long, pair int, cost double").groupBy("day", "pair").agg(F.sum("cost").alias("cost"))
    pairing = costs.groupBy("day").applyInPandas(paired, "day long, partner array<int>")
    later, earlier = dated(model.theta, "doc")
    matched = F.transform("partner", lambda i: F.get("later", i))
    gaps = F.zip_with("earlier", matched, lambda a, b: F.abs(a - b))
    return later.join(earlier, ["day", "name"]).join(F.broadcast(pairing), "day").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("name").alias("ip_dst"),
        F.least(F.aggregate(gaps, F.lit(0.0), lambda s, x: s + x), F.lit(2.0)).alias("distance"))
