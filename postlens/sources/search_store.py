"""Documents of the search store the dashboard used to query.

``migrate_export`` turns documents exported from that store (all values as JSON
strings) into typed fact rows; ``as_documents`` writes fact tables back in the
store's all-string shape for loading into an external index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import store

INDEXES = ("locations", "sentiments", "hashtags", "keywords")
LEGACY_COLUMNS = ["index_name", "doc_id", "time", "country", "lat", "lon", "sentiment", "terms"]


def _doc_time(raw):
    """Epoch milliseconds when all digits, else an ISO-8601 instant; null otherwise."""
    millis = F.when(raw.rlike(r"^[0-9]+$"), F.timestamp_millis(raw.try_cast("bigint")))
    iso = F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}T"), raw.try_cast("timestamp"))
    return F.coalesce(millis, iso)


def migrate_export(index_export: DataFrame) -> DataFrame:
    """One typed row per distinct (index_name, doc_id); repeated export rows collapse."""
    docs = index_export.dropDuplicates(["index_name", "doc_id"])
    doc = F.from_json("source_doc", "map<string,string>")
    staged = docs.select("index_name", "doc_id", doc.alias("d"))
    d, index = F.col("d"), F.col("index_name")
    point = F.split(d["geolocation"], ",", 2)
    is_loc = index == "locations"
    terms = F.filter(F.split(F.coalesce(d["hashtags"], F.lit("")), " ", -1), lambda t: t != "")
    kw = F.filter(F.split(F.coalesce(d["keywords"], F.lit("")), " ", -1), lambda t: t != "")
    return staged.select(
        "index_name", "doc_id", _doc_time(d["time"]).alias("time"),
        F.when(is_loc, d["country"]).alias("country"),
        F.when(is_loc, F.trim(F.get(point, 0)).try_cast("double")).alias("lat"),
        F.when(is_loc, F.trim(F.get(point, 1)).try_cast("double")).alias("lon"),
        F.when(index == "sentiments", d["sentiment"]).alias("sentiment"),
        F.when((index == "hashtags") & d["hashtags"].isNotNull(), terms)
         .when((index == "keywords") & d["keywords"].isNotNull(), kw).alias("terms"))


def merge_legacy(spark: SparkSession, migrated: DataFrame, root: str) -> DataFrame:
    """Merge migrated rows into the typed legacy tables under ``root`` by (index_name, doc_id).

    Each merge writes a new version folder; a rerun of the same export adds no rows.
    """
    versions = _versions(spark, root)
    merged = migrated
    if versions:
        current = spark.read.parquet(f"{root}/v={versions[-1]}")
        merged = current.unionByName(migrated.join(current.select("index_name", "doc_id"),
                                                   ["index_name", "doc_id"], "left_anti"))
    target = f"{root}/v={(versions[-1] + 1) if versions else 1}"
    store.overwrite_table(merged.select(*LEGACY_COLUMNS), target, ["index_name"])
    return spark.read.parquet(target).select(*LEGACY_COLUMNS)


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def legacy_facts(migrated: DataFrame) -> dict[str, DataFrame]:
    """Migrated rows in the shape of the four fact tables (no post id)."""
    no_id = F.lit(None).cast("bigint").alias("id")
    rows = {name: migrated.where(F.col("index_name") == name) for name in INDEXES}
    return {
        "locations": rows["locations"].select(no_id, "time", "country", "lat", "lon"),
        "sentiments": rows["sentiments"].select(no_id, "time", "sentiment"),
        "hashtags": rows["hashtags"].select(no_id, "time", F.col("terms").alias("hashtags")),
        "keywords": rows["keywords"].select(no_id, "time", F.col("terms").alias("keywords")),
    }


def _terms_string(terms):
    return F.array_join(F.transform(terms, lambda t: F.concat(t, F.lit(" "))), "")


def as_documents(facts: dict[str, DataFrame]) -> DataFrame:
    """All-string documents of the four fact tables, one row per fact row.

    Numbers are written as Java's shortest round-trip decimal (``51.5``, ``1.0E-4``)
    and term lists as every term followed by one space.
    """
    none = F.lit(None).cast("string")
    millis = F.unix_millis("time").cast("string").alias("time_ms")

    def shaped(name, df, country=none, geolocation=none, sentiment=none, terms=none):
        return df.select(F.lit(name).alias("index_name"), millis, country.alias("country"),
                         geolocation.alias("geolocation"), sentiment.alias("sentiment"), terms.alias("terms"))

    loc = facts["locations"]
    return (shaped("locations", loc, country=F.col("country"),
                   geolocation=F.concat(F.col("lat").cast("string"), F.lit(","), F.col("lon").cast("string")))
            .unionByName(shaped("sentiments", facts["sentiments"], sentiment=F.col("sentiment")))
            .unionByName(shaped("hashtags", facts["hashtags"], terms=_terms_string(F.col("hashtags"))))
            .unionByName(shaped("keywords", facts["keywords"], terms=_terms_string(F.col("keywords")))))


def write_documents(documents: DataFrame, root: str) -> None:
    """One folder of JSON documents per index: ``root/index_name=<name>/``."""
    documents.write.mode("overwrite").partitionBy("index_name").json(root)
