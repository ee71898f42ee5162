"""Human sentiment labels: agreed labels, annotator agreement and checks of the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("positive", "negative", "neutral")


def counted_votes(sentiment_labels: DataFrame) -> DataFrame:
    """One vote per (post, annotator): their latest valid label by labeled_at, ties by larger label_id."""
    norm = F.lower(F.regexp_replace("label", r"\A\s+|\s+\z", ""))
    rows = (sentiment_labels.select("label_id", "post_id", "annotator", "labeled_at", norm.alias("label"))
            .where(F.col("label").isin(*LABELS)).distinct())
    latest = rows.groupBy("post_id", "annotator").agg(F.max(F.struct("labeled_at", "label_id", "label")).alias("v"))
    return latest.select("post_id", "annotator", F.col("v")["label"].alias("label"))


def gold_labels(votes: DataFrame) -> DataFrame:
    """Per post the label with strictly more votes than each other; ties give no row."""
    counts = votes.groupBy("post_id").agg(
        *[F.count(F.when(F.col("label") == lab, 1)).alias(lab) for lab in LABELS],
        F.count(F.lit(1)).alias("votes"))
    p, n, u = F.col("positive"), F.col("negative"), F.col("neutral")
    gold = (F.when((p > n) & (p > u), "positive").when((n > p) & (n > u), "negative")
            .when((u > p) & (u > n), "neutral"))
    agree = F.greatest(p, n, u)
    return (counts.select("post_id", gold.alias("gold"), "votes", agree.alias("agree"))
            .where(F.col("gold").isNotNull()))


def annotator_agreement(votes: DataFrame, gold: DataFrame) -> DataFrame:
    joined = votes.join(gold.select("post_id", "gold"), "post_id")
    agg = joined.groupBy("annotator").agg(F.count(F.lit(1)).alias("labels"),
                                          F.count(F.when(F.col("label") == F.col("gold"), 1)).alias("agreed"))
    return agg.withColumn("agreement", F.col("agreed") / F.col("labels"))


def confusion(labelled: DataFrame) -> DataFrame:
    """(gold, predicted, posts) over rows holding both labels."""
    return labelled.groupBy("gold", "predicted").agg(F.count(F.lit(1)).alias("posts"))


def word_log_odds(examples: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Log-odds of each keyword between positive and negative gold examples.

    ``examples`` has post_id, gold and keywords; the two class sizes are two
    numbers brought to the driver.
    """
    totals = examples.groupBy().agg(F.count(F.when(F.col("gold") == "positive", 1)).alias("p"),
                                    F.count(F.when(F.col("gold") == "negative", 1)).alias("n")).first()
    big_p, big_n = totals["p"], totals["n"]
    terms = examples.select("gold", F.explode(F.array_distinct("keywords")).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.when(F.col("gold") == "positive", 1)).alias("pos_posts"),
                                       F.count(F.when(F.col("gold") == "negative", 1)).alias("neg_posts"))
    pos, neg = F.col("pos_posts"), F.col("neg_posts")
    log_odds = (F.log((pos + 1.0) / (F.lit(big_p) - pos + 1.0)) - F.log((neg + 1.0) / (F.lit(big_n) - neg + 1.0)))
    polarity = (lexicon.groupBy(F.col("word").alias("term"))
                .agg(F.when(F.countDistinct("polarity") > 1, 0).otherwise(F.max("polarity")).cast("int")
                     .alias("polarity")))
    return counts.withColumn("log_odds", log_odds).join(polarity, "term", "left").select(
        "term", "pos_posts", "neg_posts", "log_odds", "polarity")


def lexicon_conflicts(entries: DataFrame) -> DataFrame:
    """(word, problem): both_lists, unmatchable (characters sentiment tokens never hold) or repeated."""
    both = (entries.where(F.col("list_name").isin("positive", "negative"))
            .groupBy("word").agg(F.countDistinct("list_name").alias("lists"))
            .where(F.col("lists") > 1).select("word", F.lit("both_lists").alias("problem")))
    unmatchable = (entries.where(F.col("word").rlike("[^a-z0-9]")).select("word")
                   .withColumn("problem", F.lit("unmatchable")))
    repeated = (entries.groupBy("list_name", "word").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("word", F.lit("repeated").alias("problem")))
    return both.unionByName(unmatchable).unionByName(repeated).distinct()

