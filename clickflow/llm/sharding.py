"""Even shards that keep linked documents together, by balanced label propagation.

Linked documents start in shards dealt out evenly. In each round a document looks at the
shards of its neighbours and moves to the most frequent one if more neighbours are there than
in its own shard, and if the shard has room or another document leaves it. Documents without links fill what room is left, so
that in the end the shards' row counts differ by one at most, whatever the links are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.ranks import with_places, with_running_total
from clickflow.session import ensure_checkpoint_dir

SHARDS = 40
ROUNDS = 8
SEED = 29
#: Bytes a document takes in a shard besides its text.
ROW_BYTES = 16
#: Documents of one text that a task joins with their shards at once.
BLOCK = 1000


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """``(node, shard)`` for distinct long ``nodes``, given ``links(a, b)`` between them.

    Shard counts differ by one at most. In even rounds a document follows neighbours with a smaller
    id, in odd ones those before it in an order of that round, so two linked documents never swap
    places. It ends when a pair of rounds moves nothing, or after ``rounds``. Only a number for
    each pair of shards comes to the driver.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    room = _quotas(nodes.count(), shards)
    links = links.where("a <> b").distinct()
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    linked = ends.select(F.col("a").alias("node")).distinct()
    placed = _rank(linked, seed).select("node", (F.col("rank") % shards).cast("int").alias("shard")).checkpoint()
    still = 0
    for number in range(rounds):
        moves = _wanted(placed, ends, (lambda node: F.xxhash64(F.lit(seed + number), node)) if number % 2 else (lambda node: node)).checkpoint()
        wishes = {(r.own, r.wish): r["count"] for r in moves.groupBy("own", "wish").count().collect()}
        granted = possible_moves(wishes, _left(room, placed))
        still = 0 if granted else still + 1
        if still == 2:
            break
        if not still:
            ranked = with_running_total(moves, ["own", "wish"], _order(F.col("node"), seed + number, F.col("gain")), F.lit(1), "rank")
            most = nodes.sparkSession.createDataFrame([(*pair, n) for pair, n in granted.items()], "own int, wish int, most long")
            taken = ranked.join(F.broadcast(most), ["own", "wish"]).where("rank < most").select("node", "wish")
            placed = placed.join(taken, "node", "left").select("node", F.coalesce("wish", "shard").alias("shard")).checkpoint()
    ends_at, bounds = 0, []
    for n in _left(room, placed):
        bounds.append(ends_at := ends_at + n)
    rest = _rank(nodes.join(placed, "node", "left_anti"), seed)
    shard = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda end: end <= F.col("rank")))
    return placed.unionByName(rest.select("node", shard.alias("shard")))


def possible_moves(wishes: dict[tuple[int, int], int], free: list[int]) -> dict[tuple[int, int], int]:
    """How many of the ``wishes`` to go from one shard to another can come true at once.

    Moves that form a circle of shards need no room. The others take the ``free`` places, and
    then those that are vacated by it. What is left over could only overfill a shard.
    """
    onward, granted = defaultdict(dict), Counter()
    for (a, b), n in wishes.items():
        onward[a][b] = n
    for start in list(onward):
        path = [start]
        while path:
            to = next(iter(onward[path[-1]]), None) if path[-1] in onward else None
            if to is None:  # no circle passes here
                end = path.pop()
                if path:
                    del onward[path[-1]][end]
            elif to in path:
                circle = list(pairwise([*path[path.index(to):], to]))
                n = min(onward[a][b] for a, b in circle)
                for a, b in circle:
                    granted[a, b] += n
                    onward[a][b] -= n
                    if not onward[a][b]:
                        del onward[a][b]
                del path[path.index(to) + 1:]
            else:
                path.append(to)
    waiting, room = defaultdict(dict), list(free)
    for (a, b), n in wishes.items():
        waiting[b][a] = n - granted[a, b]
    open_ = [s for s, n in enumerate(room) if n > 0]
    while open_:
        to = open_.pop()
        for a, n in waiting[to].items():
            if n := min(n, room[to]):
                granted[a, to] += n
                waiting[to][a] -= n
                room[to] -= n
                room[a] += n
                open_.append(a)
    return {pair: n for pair, n in granted.items() if n}


def _quotas(total: int, shards: int) -> list[int]:
    return [total // shards + (s < total % shards) for s in range(shards)]


def _left(room: list[int], placed: DataFrame) -> list[int]:
    """Rows that each shard can still take."""
    held = {r.shard: r.n for r in placed.groupBy("shard").agg(F.sum("n" if "n" in placed.columns else F.lit(1)).alias("n")).collect()}
    return [n - held.get(s, 0) for s, n in enumerate(room)]


def _order(node: Column, seed: int, gain: Column | None = None) -> Column:
    """A seeded order; with ``gain`` the rows that gain most come first."""
    order = F.xxhash64(F.lit(seed), node)
    if gain is None:
        return order
    behind = F.lit(15) - F.least(gain, F.lit(15))
    return F.shiftleft(behind.cast("long"), 60).bitwiseOR(F.shiftrightunsigned(order, 4))


def _rank(nodes: DataFrame, seed: int) -> DataFrame:
    return with_running_total(nodes.select("node"), [], _order(F.col("node"), seed), F.lit(1), "rank")


def _wanted(placed: DataFrame, ends: DataFrame, order: Callable[[Column], Column]) -> DataFrame:
    """``(node, own, wish, gain)`` of the documents that more neighbours, one of them earlier in ``order``, await in another shard."""
    votes = ends.join(placed.withColumnRenamed("node", "b"), "b").groupBy("a", "shard").agg(
        F.count("*").alias("n"), F.max(order(F.col("b")) < order(F.col("a"))).alias("led"))
    own = placed.select(F.col("node").alias("a"), F.col("shard").alias("own"))
    best = votes.join(own, "a").groupBy("a", "own").agg(
        F.max(F.when(F.col("shard") != F.col("own"), F.struct("n", (-F.col("shard")).alias("to"), "led"))).alias("best"),
        F.coalesce(F.max(F.when(F.col("shard") == F.col("own"), F.col("n"))), F.lit(0)).alias("here"))
    return best.where("best.led AND best.n > here").select(
        F.col("a").alias("node"), "own", (-F.col("best.to")).alias("wish"), (F.col("best.n") - F.col("here")).alias("gain"))


def gathered_groups(groups: DataFrame, total: int, shards: int = SHARDS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, list[int]]:
    """``(text_key, shard, n)`` for ``groups(text_key, size)``, all members of a group being linked, and the room left in each shard.

    It is the same propagation on one row for each group and shard: what matters of a document is where the
    others of its group are, so documents move by number, and a group of any size is a few rows. Members go to the
    shard with most of their group that isn't filled by it; the largest shards of ``total`` rows differ by one at most.
    """
    room = _quotas(total, shards)
    dealt = with_running_total(groups, [], _order(F.col("text_key"), seed), F.col("size"), "start")
    turn = F.explode(F.sequence(F.lit(0), F.least(F.col("size"), F.lit(shards)) - 1))
    held = dealt.select("text_key", "start", "size", turn.alias("i")).select(
        "text_key", ((F.col("start") + F.col("i")) % shards).cast("int").alias("shard"), F.floor((F.col("size") - F.col("i") + (shards - 1)) / shards).alias("n")).checkpoint()
    free, still = _left(room, held), 0
    for number in range(rounds):
        # Ties are settled anew in each round and for each group, so that moves form circles, which need no room.
        open_ = F.when(F.col("n") < min(room), F.struct("n", F.xxhash64(F.lit(seed + number), "text_key", "shard").alias("tie"), F.col("shard").alias("to")))
        wishes = held.withColumn("open", open_).withColumn("best", F.max("open").over(Window.partitionBy("text_key"))).where("open < best")
        wishes = wishes.select("text_key", F.col("shard").alias("own"), F.col("best.to").alias("wish"), "n").checkpoint()
        granted = possible_moves({(r.own, r.wish): r.n for r in wishes.groupBy("own", "wish").agg(F.sum("n").alias("n")).collect()}, free)
        still = 0 if granted else still + 1
        if still == 2:
            break
        if still:
            continue
        for (own, wish), n in granted.items():
            free[own], free[wish] = free[own] + n, free[wish] - n
        most = groups.sparkSession.createDataFrame([(*pair, n) for pair, n in granted.items()], "own int, wish int, most long")
        ranked = with_running_total(wishes, ["own", "wish"], _order(F.col("text_key"), seed + number), F.col("n"), "before").join(F.broadcast(most), ["own", "wish"])
        moved = ranked.withColumn("n", F.least("n", F.col("most") - F.col("before"))).where("n > 0")
        held = held.unionByName(moved.select("text_key", F.col("own").alias("shard"), (-F.col("n")).alias("n"))).unionByName(
            moved.select("text_key", F.col("wish").alias("shard"), "n")).groupBy("text_key", "shard").agg(F.sum("n").alias("n")).where("n > 0").checkpoint()
    return held, free


def document_shards(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shards: int = SHARDS, **options) -> DataFrame:
    """One row for each of ``docs``: ``id``, ``text_key``, ``node``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    Documents with equal texts are linked, and the others fill what room is left. ``size`` is the UTF-8 length
    plus ``ROW_BYTES``, with a null text as an empty one; ``slot`` is the row's place in its shard, from 0
    without gaps. ``node`` is a number of the row. Repeated rows are rows of their own. Other columns are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("node"), F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"),
                       (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = with_places(rows.withColumnRenamed("size", "bytes"), "text_key", []).checkpoint()
    total = rows.count()
    held, free = gathered_groups(rows.where("place = 0 AND size > 1").select("text_key", "size"), total, shards, **options)
    kept = ["id", "text_key", "node", F.col("bytes").alias("size"), "text_crc32"]

    # Members of a group go to its shards by their place in it. Long groups are joined block by block.
    ends = F.sum("n").over(Window.partitionBy("text_key").orderBy("shard"))
    ranges = with_running_total(held.withColumn("end", ends), ["shard"], _order(F.col("text_key"), SEED), F.col("n"), "slot")
    ranges = ranges.select("text_key", "shard", "end", (F.col("end") - F.col("n")).alias("start"), (F.col("slot") - F.col("end") + F.col("n")).alias("shift"))
    ranges = ranges.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((F.col("end") - 1) / BLOCK))))
    linked = rows.where("size > 1").withColumn("block", F.floor(F.col("place") / BLOCK)).join(ranges, ["text_key", "block"]).where("place >= start AND place < end")
    linked = linked.select(*kept, "shard", (F.col("place") + F.col("shift")).alias("slot"))

    # The documents without copies follow in every shard, from the first slot that the linked ones leave.
    ends_at = list(accumulate(free))
    shifts = [quota - end for quota, end in zip(_quotas(total, shards), ends_at)]
    rest = with_running_total(rows.where("size = 1"), [], _order(F.col("node"), SEED), F.lit(1), "rank")
    shard = F.size(F.filter(F.array(*map(F.lit, ends_at)), lambda end: end <= F.col("rank")))
    rest = rest.withColumn("shard", shard).select(*kept, "shard", (F.col("rank") + F.get(F.array(*map(F.lit, shifts)), F.col("shard"))).alias("slot"))
    return linked.unionByName(rest)


def sharded(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with their ``shard`` and ``slot`` (columns of these names are replaced)."""
    places = document_shards(docs, id_column, text_column, **options).select(
        F.col("id").alias("_id"), F.col("text_key").alias("_key"), "shard", "slot",
        F.row_number().over(Window.partitionBy("id", "text_key").orderBy("node")).alias("_copy"))
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("row"), F.col(id_column).alias("id"),
                                             F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("text_key"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("id", "text_key").orderBy(F.xxhash64("row"))))
    same = rows["id"].eqNullSafe(places["_id"]) & (rows["text_key"] == places["_key"]) & (rows["copy"] == places["_copy"])
    return rows.join(places, same).select("row.*", "shard", "slot")


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; row counts of the shards differ by one at most."""
    rows = document_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
