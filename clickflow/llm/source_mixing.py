"""Mixing sources to target weights by apportioning equal blocks of words.

Every source gets a target: its share by weight of the wanted total, never more than a number
of passes over all it has. The total is cut into equal blocks, which go to the sources by
highest quotients (Sainte-Laguë); block by block they are dealt to the output shards, so
each shard has its own integer quotas. A source's documents are then taken in a seeded order,
pass after pass, for as many words as its blocks hold, and a part block more or less up to its target.

Only DataFrame operations run here. What one task sorts is the list of sources and the list
of blocks, whose length is a parameter, never the documents of a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.ranks import with_running_total
from clickflow.session import ensure_checkpoint_dir

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix for each word of the input.
SHARE = 1.5
#: Passes over a source that the mix may take at most.
MOST_PASSES = 2
#: Blocks that the mix is cut into; their number decides how finely shards are filled, not what is taken.
BLOCKS = 1 << 17
#: Output shards that blocks are dealt to.
SHARDS = 64
SEED = 17
#: Sources up to which their table is broadcast to the documents; a longer one is joined.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most_passes: int = MOST_PASSES) -> DataFrame:
    """``(source, source_no, source_size, target)`` from ``(source, size)`` rows.

    What a source would get beyond its cap is shared again by weight among those below theirs.
    Sorted by cap per unit of weight, the capped sources come first, so running sums tell
    for each source whether the level of water would rise above its cap.
    """
    every = Window.partitionBy()
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = table.withColumn("source_no", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    table = table.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most_passes)))
    table = table.withColumn("fill", F.col("cap") / F.col("weight"))
    rising = every.orderBy("fill", "source_no")
    capped = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", (F.sum("source_size").over(every) * share - capped) / open_weight)
    first_open = F.min(F.when(F.col("fill") > F.col("level"), F.struct("fill", "source_no", "level"))).over(every)
    level = first_open["level"]
    target = F.when(level.isNull() | (F.col("fill") <= level), F.col("cap")).otherwise(F.col("weight") * level)
    return table.select("source", "source_no", "source_size", target.alias("target"))


def block_quotas(targets: DataFrame, blocks: int = BLOCKS, shards: int = SHARDS) -> DataFrame:
    """``(source_no, block, shard, block_words)``: the output shard of each block of a source.

    The seats of this apportionment are blocks of ``block_words`` words. Seat k of a source has
    the quotient target / (2 k + 1), and the highest quotients win. In their order, blocks go
    to the shards in turn, so shards are equally full and each holds every source's share.
    """
    every = Window.partitionBy()
    table = targets.withColumn("total", F.sum("target").over(every))
    table = table.where("target > 0").withColumn("block_words", F.greatest(F.lit(1), F.ceil(F.col("total") / blocks)))
    # With as many seats as whole blocks fit the targets, none wins more than half a block above or below its own.
    fitting = F.round(F.col("target") / F.col("block_words"))
    table = table.withColumn("seats", F.sum(fitting).over(every).cast("long"))
    most = F.ceil(F.col("target") / F.col("block_words") + 0.5)
    seats = table.select("source_no", "block_words", "seats", "target", F.explode(F.sequence(F.lit(0), most)).alias("block"))
    order = every.orderBy((F.col("target") / (2 * F.col("block") + 1)).desc(), "source_no", "block")
    return (seats.withColumn("place", F.row_number().over(order) - 1).where("place < seats")
            .select("source_no", "block", (F.col("place") % shards).cast("int").alias("shard"), "block_words"))


def mixture(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
            seed: int = SEED, blocks: int = BLOCKS, shards: int = SHARDS, **options) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Returns ``id``, ``source``, ``place`` (the row's hash in the seeded order), ``size`` (words
    between white space; a null text has none), ``source_size``, ``target``, ``passes`` (whole
    passes over the source), ``taken`` (words, repeats counted, at most one document of a
    source in part) and ``shard`` (where its first block goes; null if nothing is taken). Null
    sources form one source, the last. Reruns on the same rows agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_column)
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), _place(id_column, text_column, seed).alias("place"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(rows, **options)
    quotas = block_quotas(targets, blocks, shards).checkpoint()
    plan = targets.crossJoin(F.broadcast(quotas.agg(F.max("block_words").alias("block_words"))))
    # A source takes the blocks it won, and a part block more or less that brings it to its target.
    plan = plan.join(quotas.groupBy("source_no").agg(F.count("*").alias("won")), "source_no", "left").withColumn("won", F.coalesce("won", F.lit(0)) * F.col("block_words"))
    part_block = F.greatest(-F.col("block_words"), F.least(F.col("block_words"), F.round("target").cast("long") - F.col("won")))
    words = F.least(F.col("won") + part_block, F.col("source_size") * options.get("most_passes", MOST_PASSES))
    plan = plan.withColumn("words", words).withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("rest", F.col("words") - F.col("passes") * F.col("source_size")).withColumnRenamed("source", "same_source")
    rows = with_running_total(rows, ["source"], F.col("place"), F.col("size"), "start")
    rows = rows.join(plan, rows["source"].eqNullSafe(plan["same_source"]))
    part = F.least("size", F.greatest(F.lit(0), F.col("rest") - F.col("start")))
    rows = rows.withColumn("taken", (F.col("passes") * F.col("size") + part).cast("long"))
    block = F.when(F.col("taken") > 0, F.floor(F.col("start") / F.col("block_words")))
    rows = rows.withColumn("block", block).join(quotas.drop("block_words"), ["source_no", "block"], "left")
    # Part blocks, which no quotient has won, go to the shards in turn as well.
    part_of = F.when(F.col("taken") > 0, F.pmod(F.col("source_no") + F.col("block"), F.lit(shards)).cast("int"))
    rows = rows.withColumn("shard", F.coalesce("shard", part_of))
    return rows.select("id", "source", "place", "size", "source_size", "target", "passes", "taken", "shard")


def _place(id_column: str, text_column: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
          seed: int = SEED, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, in whole documents.

    A source's extra pass ends at a place of the seeded order, so each row decides for itself
    and no text is shuffled unless there are more than ``BROADCAST_SOURCES`` sources. The document in which the pass ends counts as taken if at least
    half of it is.
    """
    plan = mixture(docs, id_column, text_column, source_column, seed, **options)
    extra = plan["taken"] - plan["passes"] * plan["size"]
    last = F.when((extra > 0) & (2 * extra >= plan["size"]), F.struct(_unsigned(plan["place"]).alias("order")))
    cuts = plan.groupBy("source").agg(F.max("passes").alias("passes"), F.max(last)["order"].alias("last"))
    cuts = cuts.withColumnRenamed("source", "same_source").checkpoint()
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_column).alias("of"), _unsigned(_place(id_column, text_column, seed)).alias("order"))
    rows = rows.join(cuts, rows["of"].eqNullSafe(cuts["same_source"]))
    times = F.col("passes") + F.when(F.col("order") <= F.col("last"), 1).otherwise(0)
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*")


def _unsigned(order):
    """A signed value that sorts as the hash does when read as unsigned."""
    return order.bitwiseXOR(F.lit(-(1 << 63)))


def source_mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, next to the target of its source."""
    mix = mixture(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "shard")
