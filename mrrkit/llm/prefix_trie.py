"""Trie of conversation openings, for training on shared prefixes once.

Every distinct sequence of first turns is a node.  The trie is peeled from its
deepest level up: conversations that end at a level join the nodes that
survived from the level below, equal sequences merge, and the last turn is
stripped for the next level.  Counts travel up with the nodes, so one pass over
the levels finds all nodes and all sums over their subtrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.tables import Workspace, workspace

TURN_BYTES = 16  # of a turn's SHA-256 digest; a path is the digests of its turns
ID_RANGE = 10_000  # ids that are joined into text at once
HOT_SHARE = 10_000  # a node with more than this part of all nodes as children is hot


NODES = (
    "path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def _first_turns(depth: int | str) -> F.Column:
    return F.expr(f"substring(path, 1, {TURN_BYTES} * ({depth}))")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (digests of role and text, turn after turn) and ``words`` (of each turn) of every conversation.

    Turns are ordered by ``turn``, null first, then by role and text; a null
    role or text reads as empty.  ``conversations`` may list further ones
    that have no turns.
    """
    read = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256), 1, 2 * TURN_BYTES))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    each = read.select("conv_id", F.struct(order.alias("place"), digest.alias("digest"), words.alias("words")).alias("turn"))
    paths = each.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id",
        F.expr("unhex(array_join(transform(turns, t -> hex(t.digest)), ''))").alias("path"), F.col("turns.words").alias("words"),
    )
    if conversations is None:
        return paths
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return ids.join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("words", F.array().cast("array<bigint>")).alias("words")
    )


def _ended(paths: DataFrame) -> DataFrame:
    """Equal conversations as one row: their number, smallest id and a digest of all ids.

    Ids are joined into text range by range first, so that many copies of one
    conversation are spread over many tasks, and only their text meets in one.
    """
    ranges = paths.groupBy("path", F.expr(f"conv_id div {ID_RANGE}").alias("range")).agg(
        F.any_value("words").alias("words"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    # The least id orders the ranges, also where negative ids share one with others.
    joined = F.array_join(F.array_sort(F.collect_list(F.struct("least", "ids")))["ids"], ",")
    return ranges.groupBy("path").agg(
        F.any_value("words").alias("words"), F.sum("n").alias("n_convs"), F.min("least").alias("conv_id"),
        F.sha2(joined, 256).alias("ends_sha256"),
    ).withColumn("depth", F.size("words"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversation_paths``.

    For each: ``path``; ``conv_id``, the smallest conversation that starts with
    it; ``depth`` in turns; ``parent_conv_id`` (null for the root); ``n_convs``;
    ``n_children``; ``n_leaves``, the childless nodes in its subtree;
    ``saved_tokens``, the words of last turns that conversations share with
    others, added up over its subtree; and ``ends_sha256``, a digest of the
    ids, in order, of the conversations that end here.  Repeated turns are
    turns of their own.  An empty table gives no nodes.

    There is one round for each depth at which conversations end or merge.
    """
    spark = paths.sparkSession
    with workspace(spark, "trie-levels") as space:
        ended, nodes = f"{space.path}/ended", f"{space.path}/nodes"
        _ended(paths).write.partitionBy("depth").parquet(ended)
        depths = [] if paths.isEmpty() else [r[0] for r in spark.read.parquet(ended).select("depth").distinct().collect()]
        zero = F.lit(0).cast("long")
        ends = lambda depth: spark.read.parquet(ended).where(F.col("depth") == depth).select(
            "path", "words", "conv_id", "n_convs", "ends_sha256",
            zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens"),
        )
        level, depth = None, max(depths, default=-1)
        while depth >= 0:
            rows = ends(depth)
            if level is not None:
                rows = rows.unionByName(level.select(
                    _first_turns(depth).alias("path"), "words", "conv_id", "n_convs", F.lit(None).cast("string").alias("ends_sha256"),
                    F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                ))
            merged = rows.groupBy("path").agg(
                F.any_value("words").alias("words"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
                *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            )
            shared = (F.col("n_convs") - 1) * F.element_at("words", depth) if depth else zero
            merged.withColumns({
                "n_leaves": F.greatest("n_leaves", F.lit(1)), "saved_tokens": F.col("saved_tokens") + shared,
                "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)), "depth": F.lit(depth).cast("long"),
            }).write.parquet(f"{nodes}/{depth}")
            level = spark.read.parquet(f"{nodes}/{depth}")
            # Down to where the next conversations end, nodes that share no turns just lose theirs one by one.
            to = max((d for d in depths if d < depth), default=0) + 1
            if to < depth and level.agg(F.count(F.lit(1)) == F.count_distinct(_first_turns(to))).first()[0]:
                _chains(level, to).write.parquet(f"{nodes}/{to}")
                level, depth = spark.read.parquet(f"{nodes}/{to}").where(F.col("depth") == to), to
            depth -= 1
        if level is None:
            return spark.createDataFrame([], NODES)
        every = spark.read.schema(level.schema).option("recursiveFileLookup", True).parquet(nodes)
        return Workspace(spark, "trie").save(_with_parents(every).select(*[c.split()[0] for c in NODES.split(", ")]))


def _chains(level: DataFrame, to: int) -> DataFrame:
    """The nodes above those of a level, up to depth ``to``, where each has one child only."""
    above = level.withColumn("at", F.explode(F.expr(f"sequence({to}L, depth - 1)")))
    shared = F.expr("(n_convs - 1) * aggregate(slice(words, int(at), int(depth - at)), 0L, (total, n) -> total + n)")
    return above.withColumns({
        "path": _first_turns("int(at)"), "saved_tokens": F.col("saved_tokens") + shared, "n_children": F.lit(1).cast("long"),
        "ends_sha256": F.sha2(F.lit(""), 256), "depth": F.col("at"),
    }).drop("at")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``.  Parents with a large share of all nodes as
    children, of which there are ``HOT_SHARE`` at most, are broadcast."""
    parents = nodes.where("n_children > 0").select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.broadcast(parents.where(F.col("n_children") * HOT_SHARE > nodes.count()).drop("n_children"))
    children = nodes.withColumn("parent", F.when(F.col("depth") > 0, _first_turns("int(depth) - 1")))
    rest = children.join(hot, "parent", "left_anti").join(parents.drop("n_children"), "parent", "left")
    return children.join(hot, "parent").unionByName(rest)
