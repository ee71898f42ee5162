"""The four stored fact tables, one row per qualifying valid post delivery.

Built from the enriched posts; column pruning keeps each table's plan to the
enrichments it needs (locations never tokenise, keywords never geolocate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the stored tables: a table that has no rows yet can only be read with them.
FACT_SCHEMAS = {
    "locations": "id bigint, time timestamp, country string, lat double, lon double",
    "sentiments": "id bigint, time timestamp, sentiment string",
    "hashtags": "id bigint, time timestamp, hashtags array<string>",
    "keywords": "id bigint, time timestamp, keywords array<string>",
}
FACT_TABLES = tuple(FACT_SCHEMAS)
TERM_FIELDS = ("hashtags", "keywords")


def location_facts(enriched: DataFrame) -> DataFrame:
    """Posts with a country and coordinates: id, time, country, lat, lon."""
    return (enriched.where(F.col("country").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("id", "time", "country", "lat", "lon"))


def sentiment_facts(enriched: DataFrame) -> DataFrame:
    """Every valid post delivery: id, time, sentiment label."""
    return enriched.select("id", "time", "sentiment")


def hashtag_facts(enriched: DataFrame) -> DataFrame:
    """Posts with at least one hashtag: id, time, hashtags (one row per post, not per tag)."""
    return enriched.where(F.size("hashtags") > 0).select("id", "time", "hashtags")


def keyword_facts(enriched: DataFrame) -> DataFrame:
    """Posts with at least one keyword: id, time, keywords."""
    return enriched.where(F.size("keywords") > 0).select("id", "time", "keywords")


def fact_tables(enriched: DataFrame) -> dict[str, DataFrame]:
    return {"locations": location_facts(enriched), "sentiments": sentiment_facts(enriched),
            "hashtags": hashtag_facts(enriched), "keywords": keyword_facts(enriched)}


# Columns of the four fact tables side by side, the shape of ``fact_rows``.
FACT_ROW_COLUMNS = ["table_name", "id", "time", "country", "lat", "lon", "sentiment", "terms"]


def fact_rows(enriched: DataFrame, *keep: str) -> DataFrame:
    """All four fact tables as one long table, from a single pass over the enriched posts.

    Each post yields one row per table it qualifies for, tagged ``table_name``;
    a job that reads several tables (the dashboard) then parses and enriches
    the feed once instead of once per table.  Columns ``keep`` come along.
    """
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    none_terms = F.lit(None).cast("array<string>")

    def entry(name, country=none_s, lat=none_d, lon=none_d, sentiment=none_s, terms=none_terms):
        return F.struct(F.lit(name).alias("table_name"), country.alias("country"), lat.alias("lat"),
                        lon.alias("lon"), sentiment.alias("sentiment"), terms.alias("terms"))

    located = F.col("country").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    entries = F.array(
        F.when(located, entry("locations", country=F.col("country"), lat=F.col("lat"), lon=F.col("lon"))),
        entry("sentiments", sentiment=F.col("sentiment")),
        F.when(F.size("hashtags") > 0, entry("hashtags", terms=F.col("hashtags"))),
        F.when(F.size("keywords") > 0, entry("keywords", terms=F.col("keywords"))),
    )
    return (enriched.select("id", "time", *keep, F.inline(F.filter(entries, lambda e: e.isNotNull())))
            .select(*FACT_ROW_COLUMNS, *keep))


def long_fact_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact tables given one by one (such as migrated legacy rows) in the shape of ``fact_rows``."""
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    none_terms = F.lit(None).cast("array<string>")
    shapes = {
        "locations": lambda df: [F.col("country"), F.col("lat"), F.col("lon"), none_s, none_terms],
        "sentiments": lambda df: [none_s, none_d, none_d, F.col("sentiment"), none_terms],
        "hashtags": lambda df: [none_s, none_d, none_d, none_s, F.col("hashtags")],
        "keywords": lambda df: [none_s, none_d, none_d, none_s, F.col("keywords")],
    }
    result = None
    for name, df in tables.items():
        country, lat, lon, sentiment, terms = shapes[name](df)
        rows = df.select(F.lit(name).alias("table_name"), "id", "time", country.alias("country"),
                         lat.alias("lat"), lon.alias("lon"), sentiment.alias("sentiment"), terms.alias("terms"))
        result = rows if result is None else result.unionByName(rows)
    return result
