"""Mix documents of several sources to target weights.

Sources share the corpus size in proportion to their weights, but none gives more
than a set number of repeats of itself; what a source cannot give is shared by the
others.  The documents of a source are dealt into blocks.  A splitting tree hands
the exact number of blocks of each source to the output shards: at every node, a
multivariate hypergeometric draw says how many blocks of each source go left.
Each shard then takes the next blocks of a permuted order, so no block is taken
twice before all are taken once, and shuffles its documents locally.

Only a table with a few rows per source and shard is kept on the driver: sources are
the components of a mixture, not keys of the data.  All draws come from hashes and a
fixed seed, so a rerun gives the same mix.

Documents without words, null texts among them, have size 0 and are not in the mix.  Null sources are one source, the last.
An empty table gives an empty mix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import session

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1024
SHARD_WORDS = 4_000_000
MAX_REPEATS = 3
SEED = 17


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Targets in proportion to ``weights`` that add up to all sizes, each at most ``max_repeats`` times its size."""
    targets = [0.0] * len(sizes)
    open_, left = list(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > max_repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each source's blocks every shard gets: an array of (shard, source)."""
    if shards == 1:
        return quotas[None, :]
    left_shards = shards // 2
    n_left = int(quotas.sum()) * left_shards // shards
    left = rng.multivariate_hypergeometric(quotas, n_left) if len(quotas) else quotas
    return np.vstack([split_quotas(left, left_shards, rng), split_quotas(quotas - left, shards - left_shards, rng)])


def _source_key(column: Column) -> Column:
    """Sources as a join key without nulls."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def draw(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         weights=lambda position: 1 + position % 3, max_repeats: int = MAX_REPEATS, blocks: int = BLOCKS,
         shard_words: int = SHARD_WORDS) -> DataFrame:
    """What the mix takes of each row of ``docs``: id, key (a hash of the row), size, source_size, target and draws.

    ``draws`` holds one (shard, words) for each time a document is taken, always whole:
    the one document of each source at which its target is reached is taken or left,
    whichever ends nearer to the target.  ``weights`` gives the weight of the source at
    a position in code-point order.
    """
    spark = docs.sparkSession
    key = F.xxhash64(*[docs[c] for c in docs.columns])
    sized = session.stored(
        docs.select(F.col(id_col).alias("id"), key.alias("key"), _source_key(F.col(source_col)).alias("source"),
                    n_words(F.col(text_col)).alias("size"))
        .withColumn("block", F.pmod(F.xxhash64("key", F.lit(SEED)), F.lit(blocks)).cast("int")), "sizes")
    block_sizes = session.stored(
        sized.groupBy("source", "block").agg(F.sum("size").alias("block_size")), "block_sizes")
    totals = [(r["source"], r["n"], r["blocks"]) for r in block_sizes.groupBy("source").agg(
        F.sum("block_size").alias("n"), F.count(F.lit(1)).alias("blocks")).collect()]
    totals.sort(key=lambda t: (t[0] == "", t[0]))
    targets = target_sizes([n for _, n, _ in totals], [weights(i) for i in range(len(totals))], max_repeats)
    shares = [(source, n, target, int(round(target)) // n if n else 0, int(round(target)) % n if n else 0)
              for (source, n, _), target in zip(totals, targets)]
    shares = F.broadcast(spark.createDataFrame(
        shares, "source string, source_size long, target double, repeats long, rest long"))

    # Blocks in permuted order; the first ones are taken once more, up to the rest of the target.
    permuted = Window.partitionBy("source").orderBy(F.xxhash64("source", "block", F.lit(SEED + 1)), "block")
    drawn = session.stored(
        block_sizes.join(shares, "source")
        .withColumn("place", F.row_number().over(permuted) - 1)
        .withColumn("before", F.sum("block_size").over(permuted) - F.col("block_size"))
        .withColumn("more", F.greatest(F.lit(0), F.least("block_size", F.col("rest") - F.col("before")))),
        "drawn_blocks")
    again = {r["source"]: r["n"] for r in drawn.where("more > 0").groupBy("source").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    repeats = {s[0]: int(round(t)) // s[1] if s[1] else 0 for s, t in zip(totals, targets)}
    shards = max(1, -(-sum(n for _, n, _ in totals) // shard_words))
    quotas = np.array([repeats[s] * n + again.get(s, 0) for s, _, n in totals], dtype=np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(SEED)), axis=0)
    shard_ends = F.broadcast(spark.createDataFrame(
        [(s, n, [int(x) for x in ends[:, i]]) for i, (s, _, n) in enumerate(totals)],
        "source string, n_blocks long, ends array<long>"))

    # Only the block at which a source reaches its target is parted, in a permuted order of its documents.
    rows = sized.join(drawn.select("source", "block", "block_size", "source_size", "target", "repeats", "place",
                                   "more"), ["source", "block"])
    cut = (F.col("more") > 0) & (F.col("more") < F.col("block_size"))
    in_block = Window.partitionBy("source", "block").orderBy(F.xxhash64("key", F.lit(SEED + 2)), "key", "id")
    before = F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    part = F.when(2 * (F.col("more") - F.coalesce(before, F.lit(0))) >= F.col("size"), F.col("size")).otherwise(0)
    rows = (rows.where(~cut).withColumn("part", F.when(F.col("more") > 0, F.col("size")).otherwise(0))
            .union(rows.where(cut).withColumn("part", part)))
    shard = lambda n: F.size(F.filter("ends", lambda end: end <= F.col("place") + F.col("n_blocks") * n))
    whole = F.transform(F.expr("sequence(1, repeats)"),
                        lambda n: F.struct(shard(n - 1).alias("shard"), F.col("size").alias("words")))
    rest = F.array(F.struct(shard(F.col("repeats")).alias("shard"), F.col("part").alias("words")))
    return rows.join(shard_ends, "source").select(
        "id", "key", "size", "source_size", "target",
        F.concat(F.when((F.col("repeats") > 0) & (F.col("size") > 0), whole).otherwise(F.array()),
                 F.when(F.col("part") > 0, rest).otherwise(F.array())).alias("draws"))


def mix(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mixed documents, in the columns of ``docs``: one row each time the mix takes a document.

    Each shard's rows are together and in random order.
    """
    taken = session.stored(draw(docs, text_col=text_col, **options).where(F.size("draws") > 0)
                           .select("key", "draws").dropDuplicates(["key"]), "draws")
    shards = (taken.agg(F.max(F.array_max("draws.shard"))).first()[0] or 0) + 1
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                         F.xxhash64(*[docs[c] for c in docs.columns]).alias("key"))
    rows = packed.join(taken, "key").select("row", "key", F.posexplode("draws").alias("turn", "draw"))
    columns = [F.col("row")[c].alias(c) for c in docs.columns]
    order = F.xxhash64("key", "turn", F.lit(SEED + 3))
    return rows.repartitionById(shards, F.col("draw.shard").cast("int")).sortWithinPartitions(order).select(*columns)
