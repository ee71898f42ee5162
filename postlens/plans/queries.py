"""Batch jobs over a folder of input tables: ``job(spark, data_dir, **parameters)``.

Each job reads the tables it needs (``tweet_feed``, ``opinion_lexicon``,
``stop_words``, ``panel_catalog``, ``sentiment_labels``, ``index_export``) and
returns a DataFrame.  Jobs that store tables write them under a fresh folder of
the session's checkpoint root and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import geo, text
from ..operators import (approx, authors, classifier, clustering, delivery, enrich, facts, graph, labels,
                         panels, places, posts, profiles, terms, threads)
from ..sources import feed, lexicon, search_store, store
from .inputs import Inputs

# ---------------------------------------------------------------- feed and posts


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post fields for every feed message; dirt gives nulls instead of failing."""
    return Inputs(spark, data_dir).posts


def valid_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed messages with both a post time and a text; repeated deliveries kept."""
    return Inputs(spark, data_dir).valid


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed message that is not a valid post, with its reason, stored as a quarantine table."""
    rejected = feed.rejected_messages(Inputs(spark, data_dir).feed)
    path = f"{session.new_work_dir(spark, 'rejected_messages')}/rejected"
    store.overwrite_table(rejected, path)
    return store.read_table(spark, path)


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post id once, from its earliest delivery."""
    return Inputs(spark, data_dir).distinct


# ---------------------------------------------------------------- word lists


def load_lexicon(spark: SparkSession, data_dir: str, revision: int | None = None) -> DataFrame:
    """(word, polarity) of both opinion lists of one revision, the latest by default."""
    return lexicon.load_lexicon(Inputs(spark, data_dir).opinion_lexicon, revision)


# ---------------------------------------------------------------- enrichment


def keyword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and keywords of every valid post delivery."""
    return Inputs(spark, data_dir).enriched.select("id", "keywords")


def place_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex mean of the place's bounding ring, for posts that have a ring."""
    valid = Inputs(spark, data_dir).valid.where(F.size("ring") > 0)
    center = geo.ring_center(F.col("ring"))
    return valid.select(F.col("post_id").alias("id"), center["lat"].alias("lat"), center["lon"].alias("lon"))


def post_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact point, else place centre, else nulls, with the source used."""
    located = enrich.with_coordinates(Inputs(spark, data_dir).valid)
    return located.select(F.col("post_id").alias("id"), F.col("geo_lat").alias("lat"),
                          F.col("geo_lon").alias("lon"), F.col("geo_source").alias("source"))


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reposts plus likes per valid post delivery."""
    return enrich.with_engagement(Inputs(spark, data_dir).valid).select(
        F.col("post_id").alias("id"), "retweets", "favorites", "engagement")


def influence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric mean of reach and engagement per valid post delivery."""
    scored = enrich.with_influence(Inputs(spark, data_dir).valid)
    return scored.select(F.col("post_id").alias("id"), "author_id",
                         F.coalesce("followers", F.lit(0)).alias("followers"), "engagement", "influence")


def lexicon_hits(spark: SparkSession, data_dir: str, revision: int | None = None) -> DataFrame:
    """Positive and negative opinion words found in each post's text."""
    inputs = Inputs(spark, data_dir, revision)
    return enrich.with_lexicon_hits(inputs.valid, inputs.lexicon_sets).select(
        F.col("post_id").alias("id"), "pos_hits", "neg_hits")


def sentiment_score(spark: SparkSession, data_dir: str, revision: int | None = None) -> DataFrame:
    """tanh(pos_hits - neg_hits) per valid post delivery."""
    inputs = Inputs(spark, data_dir, revision)
    return enrich.with_sentiment(inputs.valid, inputs.lexicon_sets).select(
        F.col("post_id").alias("id"), "pos_hits", "neg_hits", "score")


def sentiment_label(spark: SparkSession, data_dir: str, positive_above: float = 0.3,
                    negative_below: float = 0.3, revision: int | None = None) -> DataFrame:
    """Positive above ``positive_above``, else Negative below ``negative_below``, else Neutral."""
    inputs = Inputs(spark, data_dir, revision)
    return enrich.with_sentiment(inputs.valid, inputs.lexicon_sets, positive_above, negative_below).select(
        F.col("post_id").alias("id"), "score", "sentiment")


def sentiment_label_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric thresholds (+0.3, -0.3): posts without net opinion are Neutral."""
    return sentiment_label(spark, data_dir, positive_above=0.3, negative_below=-0.3)


def enriched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per valid post delivery with every enrichment, stored as a table."""
    enriched = Inputs(spark, data_dir).enriched
    path = f"{session.new_work_dir(spark, 'enriched_posts')}/enriched_posts"
    store.overwrite_table(enriched, path)
    return store.read_table(spark, path)


# ---------------------------------------------------------------- fact tables


def _stored_fact(spark: SparkSession, data_dir: str, name: str, output_root: str | None) -> DataFrame:
    """The whole table after this run's rows were added; without ``output_root`` it is a new one."""
    rows = Inputs(spark, data_dir).facts[name]
    path = f"{output_root or session.new_work_dir(spark, 'facts')}/{name}"
    store.append_table(rows, path)
    return store.read_table(spark, path)


def write_locations(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Location facts (id, time, country, lat, lon), appended to the stored locations table."""
    return _stored_fact(spark, data_dir, "locations", output_root)


def write_sentiments(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Sentiment label facts (id, time, sentiment), appended to the stored sentiments table."""
    return _stored_fact(spark, data_dir, "sentiments", output_root)


def write_hashtags(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Hashtag-list facts (id, time, hashtags), appended to the stored hashtags table."""
    return _stored_fact(spark, data_dir, "hashtags", output_root)


def write_keywords(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Keyword-list facts (id, time, keywords), appended to the stored keywords table."""
    return _stored_fact(spark, data_dir, "keywords", output_root)


# ---------------------------------------------------------------- panels


def post_count(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Number of analysed posts: rows of the sentiments facts, optionally in [start, end)."""
    facts = panels.in_time_range(Inputs(spark, data_dir).facts["sentiments"], start, end)
    return panels.row_count(facts)


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed posts per sentiment label, the 3 largest."""
    counts = panels.value_counts(Inputs(spark, data_dir).facts["sentiments"], "sentiment", 3)
    return counts.select(F.col("bucket").alias("sentiment"), "post_count")


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 countries with the most location facts."""
    counts = panels.value_counts(Inputs(spark, data_dir).facts["locations"], "country", 10)
    return counts.select(F.col("bucket").alias("country"), "post_count")


def post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct lower-cased term of every stored hashtag and keyword row."""
    facts = Inputs(spark, data_dir).facts
    return terms.post_terms(facts["hashtags"], facts["keywords"])


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 hashtags found in the most stored posts, regardless of case."""
    return terms.top_terms(Inputs(spark, data_dir).facts["hashtags"], "hashtags", 15)


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 keywords found in the most stored posts."""
    return terms.top_terms(Inputs(spark, data_dir).facts["keywords"], "keywords", 15)


def geo_grid(spark: SparkSession, data_dir: str, precision: int = 2) -> DataFrame:
    """Located posts per geohash cell with the mean point of each cell."""
    return panels.geo_grid(Inputs(spark, data_dir).facts["locations"], precision)


def dashboard(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Every saved panel over the fact tables, under one optional time range."""
    inputs = Inputs(spark, data_dir)
    return panels.dashboard(panels.read_panels(inputs.table("panel_catalog")), facts.fact_rows(inputs.enriched),
                            start, end)


# ---------------------------------------------------------------- delivery checks


def late_posts(spark: SparkSession, data_dir: str, threshold: int = 600) -> DataFrame:
    """Deliveries that reached the broker more than ``threshold`` seconds after creation."""
    return delivery.late_posts(Inputs(spark, data_dir).valid, threshold)


def partition_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, repeats, keyless and rejected messages, time range."""
    return delivery.partition_delivery_stats(feed.parse_posts(Inputs(spark, data_dir).feed, keep=("msg_key",)))


def duplicate_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts delivered more than once, by redelivery or by a resend."""
    return delivery.duplicate_post_ids(Inputs(spark, data_dir).valid)


def posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, distinct posts and reposts per day of post time."""
    return delivery.posts_per_day(Inputs(spark, data_dir).valid)


def retweet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of reposts among distinct posts."""
    return delivery.retweet_share(Inputs(spark, data_dir).distinct)


# ---------------------------------------------------------------- authors and posts


def _scored_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.with_influence(Inputs(spark, data_dir).distinct)


def top_engaged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 distinct posts with the most engagement."""
    return authors.top_engaged_posts(_scored_distinct(spark, data_dir))


def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 authors with the best influence score of any of their posts."""
    return authors.top_influencers(_scored_distinct(spark, data_dir))


def author_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's follower count at the first and last post, and its peak."""
    return authors.author_follower_growth(Inputs(spark, data_dir).distinct)


def top_authors_by_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 authors with the most distinct posts."""
    return authors.top_authors_by_posts(Inputs(spark, data_dir).distinct)


def top_retweeted_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 originals reposted most often within the feed."""
    return authors.top_retweeted_originals(Inputs(spark, data_dir).distinct)


def copy_paste_campaigns(spark: SparkSession, data_dir: str, min_authors: int = 3) -> DataFrame:
    """Identical texts posted by at least ``min_authors`` accounts."""
    return authors.copy_paste_campaigns(Inputs(spark, data_dir).distinct, min_authors)


def top_mentioned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 accounts mentioned in the most distinct posts."""
    return authors.top_mentioned_accounts(Inputs(spark, data_dir).distinct)


def upsert_author_profiles(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """One current profile per author, merged into the author table stored under ``output_root``, or a new one."""
    root = output_root or session.new_work_dir(spark, "author_profiles")
    return profiles.merge_profiles(spark, Inputs(spark, data_dir).valid, root)


# ---------------------------------------------------------------- sentiment views


def sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts per hour of post time."""
    facts = Inputs(spark, data_dir).facts["sentiments"]
    return facts.groupBy(F.date_trunc("hour", "time").alias("hour"), "sentiment").agg(
        F.count(F.lit(1)).alias("post_count"))


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = Inputs(spark, data_dir).enriched
    return enriched.where(F.col("country").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())


def sentiment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and mean score per country of located posts."""
    return _located(spark, data_dir).groupBy("country", "sentiment").agg(
        F.count(F.lit(1)).alias("post_count"), F.avg("score").alias("avg_score"))


def geo_grid_sentiment(spark: SparkSession, data_dir: str, precision: int = 2) -> DataFrame:
    """Label counts per geohash cell of located posts."""
    located = _located(spark, data_dir)
    return located.groupBy(geo.geohash(F.col("lat"), F.col("lon"), precision).alias("geohash"), "sentiment").agg(
        F.count(F.lit(1)).alias("post_count"))


def _term_sentiment(enriched: DataFrame, terms_col) -> DataFrame:
    terms_rows = enriched.select(F.explode(terms_col).alias("term"), "score", "sentiment")
    return terms_rows.groupBy("term").agg(
        F.count(F.lit(1)).alias("post_count"), F.avg("score").alias("avg_score"),
        F.count(F.when(F.col("sentiment") == "Positive", 1)).alias("positive_count"))


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword: posts, mean score and positive posts."""
    return _term_sentiment(Inputs(spark, data_dir).enriched, F.array_distinct("keywords"))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag regardless of case: posts, mean score and positive posts."""
    return _term_sentiment(Inputs(spark, data_dir).enriched, text.distinct_lower_terms(F.col("hashtags")))


# ---------------------------------------------------------------- hashtags and countries


def hashtag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per day and hashtag, regardless of case."""
    return terms.daily_term_counts(Inputs(spark, data_dir).facts["hashtags"], "hashtags")


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the 10 hashtags whose post count grew most over the day before."""
    return terms.trending_terms(hashtag_daily_counts(spark, data_dir), 10)


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts using each pair of different hashtags together."""
    return terms.term_pairs(Inputs(spark, data_dir).facts["hashtags"], "hashtags")


def hashtag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags written under more than one spelling."""
    return terms.case_variants(Inputs(spark, data_dir).facts["hashtags"], "hashtags")


def country_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location facts per day and country."""
    facts = Inputs(spark, data_dir).facts["locations"]
    return facts.groupBy(F.to_date("time").alias("post_date"), "country").agg(F.count(F.lit(1)).alias("post_count"))


# ---------------------------------------------------------------- lexicon upkeep and human labels


def lexicon_gap_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The 50 most used keywords that neither opinion list holds."""
    inputs = Inputs(spark, data_dir)
    kw = terms.row_terms(inputs.facts["keywords"], "keywords")
    known = inputs.lexicon.select(F.col("word").alias("term")).distinct()
    return terms.top_k(terms.term_counts(kw.join(known, "term", "left_anti")), "term", k)


def lexicon_conflicts(spark: SparkSession, data_dir: str, revision: int | None = None) -> DataFrame:
    """Opinion-list entries that cancel out, can never match, or repeat."""
    entries = lexicon.lexicon_entries(Inputs(spark, data_dir).opinion_lexicon, revision)
    return labels.lexicon_conflicts(entries)


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.counted_votes(Inputs(spark, data_dir).table("sentiment_labels"))


def gold_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed label per post that has a strict majority."""
    return labels.gold_labels(_votes(spark, data_dir))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each annotator's counted vote equals the agreed label."""
    votes = _votes(spark, data_dir)
    return labels.annotator_agreement(votes, labels.gold_labels(votes))


def _gold_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreed labels joined to the distinct posts they label."""
    inputs = Inputs(spark, data_dir)
    gold = labels.gold_labels(labels.counted_votes(inputs.table("sentiment_labels")))
    return inputs.distinct.join(gold.select("post_id", "gold"), "post_id")


def sentiment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the three-way lexicon labels against the agreed labels."""
    inputs = Inputs(spark, data_dir)
    scored = enrich.with_sentiment(_gold_posts(spark, data_dir), inputs.lexicon_sets, 0.3, -0.3)
    return labels.confusion(scored.select("gold", F.lower("sentiment").alias("predicted")))


def label_word_log_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords ranked by log-odds between positive and negative agreed labels."""
    inputs = Inputs(spark, data_dir)
    examples = _gold_posts(spark, data_dir).where(F.col("gold").isin("positive", "negative"))
    examples = enrich.with_keywords(examples, inputs.stop_words)
    return labels.word_log_odds(examples.select("post_id", "gold", "keywords"), inputs.lexicon)


# ---------------------------------------------------------------- legacy store and export


def migrate_index_export(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Typed fact rows from the legacy store's export, merged by document id into the tables under ``output_root``."""
    migrated = search_store.migrate_export(Inputs(spark, data_dir).table("index_export"))
    root = f"{output_root or session.new_work_dir(spark, 'legacy')}/legacy_facts"
    return search_store.merge_legacy(spark, migrated, root)


def dashboard_with_history(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Dashboard panels over legacy documents and new fact rows together."""
    inputs = Inputs(spark, data_dir)
    legacy = search_store.legacy_facts(search_store.migrate_export(inputs.table("index_export")))
    combined = facts.fact_rows(inputs.enriched).unionByName(facts.long_fact_rows(legacy))
    return panels.dashboard(panels.read_panels(inputs.table("panel_catalog")), combined, start, end)


def export_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four fact tables as all-string documents, one JSON folder per index."""
    documents = search_store.as_documents(Inputs(spark, data_dir).facts)
    root = f"{session.new_work_dir(spark, 'export')}/documents"
    search_store.write_documents(documents, root)
    return (spark.read.schema("time_ms string, country string, geolocation string, sentiment string, "
                              "terms string, index_name string").json(root)
            .select("index_name", "time_ms", "country", "geolocation", "sentiment", "terms"))


# ---------------------------------------------------------------- bounded-memory estimates


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per day of post time (HyperLogLog++, 1% standard error)."""
    valid = Inputs(spark, data_dir).valid
    return approx.approx_distinct_by(valid, F.to_date("created_at").alias("post_date"), "author_id", "authors")


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 15 most used hashtags from merged Misra-Gries summaries."""
    return approx.heavy_hitters(terms.row_terms(Inputs(spark, data_dir).facts["hashtags"], "hashtags"), 15)


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement at the 50th, 90th, 99th and 99.9th percentiles of distinct posts."""
    return approx.quantiles(enrich.with_engagement(Inputs(spark, data_dir).distinct), "engagement")


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per hashtag, regardless of case."""
    distinct = Inputs(spark, data_dir).distinct.where(F.col("author_id").isNotNull() & (F.size("hashtags") > 0))
    tagged = distinct.select(F.explode(text.distinct_lower_terms(F.col("hashtags"))).alias("term"), "author_id")
    return approx.approx_distinct_by(tagged, "term", "author_id", "authors")


# ---------------------------------------------------------------- graphs and clusters


def retweet_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of authors in the repost graph: reposting passes rank to the original author."""
    columns = ["post_id", "is_retweet", "author_id", "retweeted_author_id"]
    parsed = feed.parse_posts(Inputs(spark, data_dir).feed, columns=[*columns, "created_at", "text"])
    reposts = posts.distinct_posts(feed.valid_posts(parsed), columns).where(
        F.col("is_retweet") & F.col("author_id").isNotNull() & F.col("retweeted_author_id").isNotNull()
        & (F.col("author_id") != F.col("retweeted_author_id")))
    edges = reposts.select(F.col("author_id").alias("src"), F.col("retweeted_author_id").alias("dst"),
                           F.lit(1.0).alias("w"))
    return graph.pagerank(edges).select(F.col("node").alias("author_id"), "rank")


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags grouped into communities connected by being used in the same post."""
    tags = terms.row_terms(Inputs(spark, data_dir).facts["hashtags"], "hashtags").where(F.col("term").isNotNull())
    per_row = (Inputs(spark, data_dir).facts["hashtags"]
               .select(F.array_sort(F.filter(text.distinct_lower_terms(F.col("hashtags")),
                                             lambda t: t.isNotNull())).alias("t"))
               .where(F.size("t") > 1))
    # Each row links its tags to its smallest tag: a star, never all pairs.
    edges = per_row.select(F.col("t")[0].alias("a"), F.explode(F.slice("t", F.lit(2), F.size("t"))).alias("b"))
    nodes = tags.select(F.col("term").alias("node")).distinct()
    components = graph.connected_components(edges, nodes)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(F.col("node").alias("term"),
                                                      F.col("component").alias("community"), "size")


def location_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """K-means clusters of located posts from the points of the k smallest post ids."""
    locations = Inputs(spark, data_dir).facts["locations"]
    points = locations.groupBy("id").agg(F.min(F.struct("lat", "lon")).alias("p")).select(
        "id", F.col("p")["lat"].alias("lat"), F.col("p")["lon"].alias("lon"))
    return clustering.kmeans(points, k)


# ---------------------------------------------------------------- trained classifier


def _labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    examples = _gold_posts(spark, data_dir)
    examples = enrich.with_keywords(examples, inputs.stop_words)
    return enrich.with_lexicon_hits(examples, inputs.lexicon_sets)


def train_sentiment_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None,
                               held_out=None) -> DataFrame:
    """Train on agreed labels of posts outside the held-out set; predict the held-out posts; save the model.

    The held-out set is post_id % 5 = 0 unless another condition is given.
    """
    examples = _labelled_examples(spark, data_dir).checkpoint()
    held_out = ((F.col("post_id") % 5) == 0) if held_out is None else held_out
    model = classifier.train(examples.where(~held_out))
    classifier.save(model, model_path or f"{session.new_work_dir(spark, 'sentiment_model')}/model")
    return classifier.predict(model, examples.where(held_out)).select("post_id", "gold", "predicted")


def score_posts_with_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Label every valid post delivery with the trained classifier (training it first if no model is given)."""
    inputs = Inputs(spark, data_dir)
    if model_path is None:
        model_path = f"{session.new_work_dir(spark, 'sentiment_model')}/model"
        train_sentiment_classifier(spark, data_dir, model_path)
    posts = enrich.with_lexicon_hits(enrich.with_keywords(inputs.valid, inputs.stop_words), inputs.lexicon_sets)
    scored = classifier.predict(classifier.load(model_path), posts)
    return scored.select(F.col("post_id").alias("id"), F.col("created_at").alias("time"),
                         F.col("predicted").alias("sentiment"), "confidence")


# ---------------------------------------------------------------- conversations and countries


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations put together from replies: how many posts and people each drew, its depth and its end."""
    inputs = Inputs(spark, data_dir)
    columns = ["post_id", "created_at", "text", "author_id", "reply_to"]
    both = None
    for turn, name in enumerate(("tweet_feed", "reply_feed")):
        valid = feed.valid_posts(feed.parse_posts(feed.spread_feed(inputs.table(name)), columns=columns))
        valid = valid.drop("text").withColumn("feed", F.lit(turn))
        both = valid if both is None else both.unionByName(valid)
    once = posts.distinct_posts(both.where(F.col("post_id").isNotNull()), ["post_id", "created_at", "author_id", "reply_to"],
                                order=["broker_ts", "feed", "part_no", "msg_offset"])
    return threads.reply_threads(session.stored(once, "posts"))


def _placed_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct posts with the fields that tell where they come from."""
    columns = ["post_id", "place_id", "country", *columns]
    parsed = feed.parse_posts(Inputs(spark, data_dir).feed, columns=[*columns, "created_at", "text"])
    return session.stored(posts.distinct_posts(feed.valid_posts(parsed), columns), "placed_posts")


def country_name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place and country as written, with the one name that its country goes by."""
    return places.country_names(_placed_posts(spark, data_dir))[0]


def resolve_post_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely country of every distinct post, from its point, its place or its author's profile."""
    return places.post_countries(_placed_posts(spark, data_dir, "lon", "lat", "ring", "profile_location"))
