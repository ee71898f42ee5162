"""The post feed: topic messages in, typed post rows out.

A message value holds one JSON post object, or dirt (cut-off JSON, notices,
nulls).  ``parse_posts`` never fails on dirt: such messages get null post
fields, and ``valid_posts`` / ``rejected_messages`` split the feed into the rows
the jobs use and a quarantine that explains every other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The narrow part of the post object the jobs read.  Ids and counters are read
# as text and cast afterwards, so that a counter sent as a digit string, or one
# above 2^31, still parses and never spoils the other fields of the post.
_TAGS = T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))
_ENTITIES = T.StructType([T.StructField("hashtags", _TAGS)])
POST_JSON_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("extended_tweet", T.StructType([
        T.StructField("full_text", T.StringType()),
        T.StructField("entities", _ENTITIES),
    ])),
    T.StructField("entities", _ENTITIES),
    T.StructField("coordinates", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("place", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("bounding_box", T.StructType([
            T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        ])),
    ])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.StringType()),
        T.StructField("location", T.StringType()),
    ])),
    T.StructField("in_reply_to_status_id", T.StringType()),
    T.StructField("retweet_count", T.StringType()),
    T.StructField("favorite_count", T.StringType()),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("id", T.StringType())])),
    ])),
    T.StructField("_corrupt", T.StringType()),
])
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt"}

FEED_PARTITIONS = "spark.postlens.feedPartitions"

# Schema of the landed topic table (and of a file-backed stream of it).
FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

POST_COLUMNS = [
    "part_no", "msg_offset", "broker_ts", "post_id", "created_at", "text", "hashtags",
    "lon", "lat", "country", "ring", "author_id", "screen_name", "followers", "retweets",
    "favorites", "is_retweet", "retweeted_id", "retweeted_author_id",
]

# The fields of the post object behind each column that only some jobs read, or that jobs can do without.
_SOURCES = {
    "created_at": ["created_at"], "post_id": ["id"], "text": ["text", "full_text", "extended_tweet"],
    "hashtags": ["entities", "extended_tweet"], "lon": ["coordinates"], "lat": ["coordinates"],
    "country": ["place"], "ring": ["place"], "place_id": ["place"], "author_id": ["user"], "screen_name": ["user"],
    "followers": ["user"], "profile_location": ["user"], "retweets": ["retweet_count"], "favorites": ["favorite_count"],
    "is_retweet": ["retweeted_status"], "retweeted_id": ["retweeted_status"], "retweeted_author_id": ["retweeted_status"],
    "reply_to": ["in_reply_to_status_id"],
}

# Post time format: weekday, month, day, time, numeric offset, year.
_TIME_SHAPE = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
# HTML entities the stream escapes in post text, in the order they are undone.
_ENTITY_REPLACEMENTS = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")]


def parse_post_time(raw: Column) -> Column:
    """'Wed Mar 04 21:08:30 +0000 2026' to a UTC timestamp in whole seconds; else null.

    The weekday is checked against the date written, read in its own offset.
    """
    shaped = raw.rlike(_TIME_SHAPE)
    instant = F.try_to_timestamp(F.substring(raw, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy"))
    local = F.try_to_timestamp(F.concat(F.substring(raw, 5, 15), F.lit(" "), F.substring(raw, -4, 4)),
                               F.lit("MMM dd HH:mm:ss yyyy"))
    weekday_ok = F.date_format(local, "EEE") == F.substring(raw, 1, 3)
    return F.when(shaped & weekday_ok, instant)


def unescape_entities(text: Column) -> Column:
    for entity, char in _ENTITY_REPLACEMENTS:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def _as_bigint(text: Column) -> Column:
    return text.try_cast(T.LongType())


def _schema_for(columns: list[str]) -> T.StructType:
    """The part of the post object that the columns come from."""
    read = {field for column in columns for field in _SOURCES.get(column, [])} | {"_corrupt"}
    return T.StructType([field for field in POST_JSON_SCHEMA if field.name in read])


def _parsed_stage(feed: DataFrame, *keep: str, columns: list[str] = POST_COLUMNS) -> DataFrame:
    """Feed rows with the payload parsed once into ``j`` (null unless a JSON object).

    The payload is parsed in a projection of its own, and the generator above
    it only tests and passes on the parsed struct; the generator keeps the
    optimizer from copying ``from_json`` into every later filter on a parsed
    field.  A value that is not an object (``null``, an array,
    cut-off text) sets the corrupt-record field; only those rare rows are checked
    again for being an object with a mistyped field.
    """
    parsed = feed.select("part_no", "msg_offset", "broker_ts", "payload", *[c for c in keep if c != "payload"],
                         F.from_json("payload", _schema_for(columns), _JSON_OPTIONS).alias("_raw"))
    raw = F.col("_raw")
    is_object = raw.isNotNull() & (raw["_corrupt"].isNull() | F.json_object_keys("payload").isNotNull())
    return parsed.select(
        "part_no", "msg_offset", "broker_ts", *keep,
        F.inline(F.array(F.struct(F.when(is_object, raw).alias("j")))),
    )


def _post_fields(j: Column, columns: list[str] = POST_COLUMNS) -> list[Column]:
    ext = j["extended_tweet"]
    tags = F.when(ext.isNotNull(), ext["entities"]["hashtags"]["text"]).otherwise(
        j["entities"]["hashtags"]["text"])
    fields = {
        "post_id": _as_bigint(j["id"]),
        "created_at": parse_post_time(j["created_at"]),
        "text": unescape_entities(F.coalesce(ext["full_text"], j["full_text"], j["text"])),
        "hashtags": F.when(j.isNotNull(), F.coalesce(tags, F.array().cast("array<string>"))),
        "lon": F.get(j["coordinates"]["coordinates"], 0),
        "lat": F.get(j["coordinates"]["coordinates"], 1),
        "country": j["place"]["country"],
        "ring": F.get(j["place"]["bounding_box"]["coordinates"], 0),
        "author_id": _as_bigint(j["user"]["id"]),
        "screen_name": j["user"]["screen_name"],
        "followers": _as_bigint(j["user"]["followers_count"]),
        "retweets": _as_bigint(j["retweet_count"]),
        "favorites": _as_bigint(j["favorite_count"]),
        "is_retweet": F.when(j.isNotNull(), j["retweeted_status"].isNotNull()),
        "retweeted_id": _as_bigint(j["retweeted_status"]["id"]),
        "retweeted_author_id": _as_bigint(j["retweeted_status"]["user"]["id"]),
        "place_id": j["place"]["id"],
        "profile_location": j["user"]["location"],
        "reply_to": _as_bigint(j["in_reply_to_status_id"]),
    }
    return [fields[column].alias(column) for column in columns if column in fields]


def parse_posts(feed: DataFrame, keep: tuple[str, ...] = (), columns: list[str] | None = None) -> DataFrame:
    """Typed post fields for every feed row; repeats kept, dirt gives nulls.

    ``keep`` names extra feed columns (such as ``msg_key``) to carry along.  ``columns`` names the post
    fields to read instead of the usual ones, among them place_id, profile_location and reply_to; only
    their part of the payload is parsed.
    """
    columns = columns or POST_COLUMNS
    staged = _parsed_stage(feed, *keep, columns=columns)
    return staged.select("part_no", "msg_offset", "broker_ts", *_post_fields(F.col("j"), columns), *keep)


def spread_feed(feed: DataFrame) -> DataFrame:
    """Spread a feed over as many partitions as the session's ``spark.postlens.feedPartitions`` says, if it is set.

    Parsing and enrichment run one task per scan partition.  Set it only for a feed
    landed as a few large files that cannot be split: every payload is then
    shuffled, hashed on its topic position, which keeps a retried task's output
    identical.  For Kafka, pass the source's own ``minPartitions`` instead.
    """
    partitions = feed.sparkSession.conf.get(FEED_PARTITIONS, None)
    return feed.repartition(int(partitions), "part_no", "msg_offset") if partitions else feed


def valid_posts(posts: DataFrame) -> DataFrame:
    """Parsed rows that are usable posts: a post time and a text (empty text is kept)."""
    return posts.where(F.col("created_at").isNotNull() & F.col("text").isNotNull())


REJECT_COLUMNS = ["part_no", "msg_offset", "broker_ts", "reason", "payload"]


def checked_posts(feed: DataFrame) -> DataFrame:
    """The columns of ``parse_posts``, with a ``reason`` and the payload of every message that is not a valid post.

    Reasons, the first that applies: null_payload, not_json, notice (an object with neither a created_at
    nor a text field), bad_time, no_text.  Jobs that need both valid posts and rejects parse each message once this way.
    """
    staged = _parsed_stage(feed, "payload")
    fields = staged.select("part_no", "msg_offset", "broker_ts", "payload", "j", *_post_fields(F.col("j")))
    keys = F.json_object_keys("payload")
    reason = (F.when(F.col("payload").isNull(), "null_payload")
              .when(F.col("j").isNull(), "not_json")
              .when(F.col("created_at").isNotNull() & F.col("text").isNotNull(), F.lit(None))
              .when(~F.array_contains(keys, "created_at") & ~F.array_contains(keys, "text"), "notice")
              .when(F.col("created_at").isNull(), "bad_time")
              .otherwise("no_text"))
    checked = fields.withColumn("reason", reason)
    return checked.select(*POST_COLUMNS, "reason", F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"))


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Every feed row that ``valid_posts`` leaves out, with its reason (see ``checked_posts``).

    Together with the valid posts these are exactly the feed rows.
    """
    return checked_posts(feed).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The landed topic as a batch DataFrame."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, source: str, topic: str | None = None,
                     max_files_per_trigger: int | None = None,
                     kafka_options: dict | None = None) -> DataFrame:
    """The topic as a stream with the landed-table columns.

    ``source`` is either ``kafka`` (``kafka_options`` carry the brokers) or a folder
    of landed feed files, read in arrival order.
    """
    if source == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", topic)
        for key, value in (kafka_options or {}).items():
            reader = reader.option(key, value)
        raw = reader.load()
        return raw.select(
            F.col("topic"), F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_ts"), F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("payload"))
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _folder_and_name(spark, source)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(folder)
    if topic is not None:
        stream = stream.where(F.col("topic") == topic)
    return stream


def _folder_and_name(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders; a single landed file is read as its folder filtered to that name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None
