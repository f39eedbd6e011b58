"""Mix sources to target weights by repeating or leaving out documents.

Every source gets a target number of words.  A document's expected number of
copies is its source's target over its source's size; the whole part is taken
as it is, the fraction is rounded by pivotal sampling: two documents trade word
mass until one of them is settled at no or one more copy, and the other goes on
with what is left.  A trade keeps both the words in total and each document's
expectation, so a source ends within half a document's size of its target.

The trades form a reduction tree: groups of about ``FANOUT`` documents settle
all but one member, and those meet in the next level's groups.  No task ever
holds more than a few groups, however large a source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrecon.llm.staging import WORD, corpus_table, staged

FANOUT = 64
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2

_UNIT = "struct<doc_id:bigint,size:bigint,p:double>"
_DONE = "array<struct<doc_id:bigint,size:bigint,extra:int>>"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE
                   ) -> DataFrame:
    """Target words per source from rows (source, size).

    Sources in code-point order (null last) take the weights in turn and share
    ``share`` times all words.  No target exceeds ``MAX_REPEATS`` times its
    source; what is over goes to the others by weight.  The windows run over
    one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count("*").alias("source_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.col("source_size") * F.lit(float(MAX_REPEATS))
    rows = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    # Fill from the source that reaches its cap first; the level is the words
    # per unit of weight once all earlier sources are full.
    rows = rows.withColumn("fill", cap / F.col("weight"))
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    rows = rows.withColumn("level", level)
    final = F.min(F.when(F.col("fill") > F.col("level"), F.struct("fill", "level"))).over(whole)["level"]
    target = F.when(F.col("fill") > F.col("level"), F.col("weight") * final).otherwise(cap)
    return rows.select("source", "source_size", "source_docs", target.alias("target"))


def _trade(state: Column, new: Column, seed: int) -> Column:
    """One trade between the carried document and the next."""
    old = state["carry"]
    give = F.least(old["p"] * old["size"], (1 - new["p"]) * new["size"])
    take = F.least(new["p"] * new["size"], (1 - old["p"]) * old["size"])
    draw = F.pmod(F.xxhash64(F.lit(seed), old["doc_id"], new["doc_id"]), F.lit(1 << 40)) / float(1 << 40)
    giving = draw * (give + take) < take
    unit = lambda u, p: F.struct(u["doc_id"].alias("doc_id"), u["size"].alias("size"), p.alias("p")).cast(_UNIT)
    # What settles: the giver at no extra copy, or the taker at one.
    old_empty = giving & (old["p"] * old["size"] <= (1 - new["p"]) * new["size"])
    new_full = giving & ~old_empty
    new_empty = ~giving & (new["p"] * new["size"] <= (1 - old["p"]) * old["size"])
    carry = (F.when(old_empty, unit(new, new["p"] + give / new["size"]))
             .when(new_full, unit(old, old["p"] - give / old["size"]))
             .when(new_empty, unit(old, old["p"] + take / old["size"]))
             .otherwise(unit(new, new["p"] - take / new["size"])))
    settled = F.when(old_empty | ~(new_full | new_empty), old).otherwise(new)
    done = F.array(F.struct(settled["doc_id"], settled["size"],
                            F.when(old_empty | new_empty, 0).otherwise(1))).cast(_DONE)
    return F.when(old.isNull(), F.struct(new.cast(_UNIT).alias("carry"), state["done"].alias("done"))
                  ).otherwise(F.struct(carry.alias("carry"), F.concat(state["done"], done).alias("done")))


def _settle(units: DataFrame, level: int, seed: int) -> DataFrame:
    """Run the trades inside each group of one tree level."""
    group = F.floor(F.col("slot") / F.lit(float(FANOUT ** (level + 1))))
    start = F.struct(F.lit(None).cast(_UNIT).alias("carry"), F.array().cast(_DONE).alias("done"))
    members = F.array_sort(F.collect_list(F.struct("size", "doc_id", "p")))
    out = F.aggregate("members", start, lambda s, x: _trade(
        s, F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["p"].alias("p")), seed + level))
    return (units.groupBy("source", group.alias("grp"))
            .agg(members.alias("members"), F.min("slot").alias("slot"))
            .select("source", "slot", out.alias("out"))
            .select("source", "slot", "out.carry", "out.done"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                seed: int = 17) -> DataFrame:
    """Decide how often each document is taken.

    ``docs`` has doc_id (long), source and text; other columns are ignored.
    Returns one row per input row: doc_id, source, size (words; null text: 0),
    source_size, target, copies (0 to 2) and taken (copies times size).  A null
    source is a source of its own; empty documents are taken once if their
    source is taken at all, which changes no words.  The same rows give the
    same result on every run.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size")),
                   "mix-sizes")
    targets = staged(source_targets(sizes, weights, share).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)),
        "mix-targets")
    by = targets.select(F.col("source").alias("s"), "source_size", "source_docs", "target", "rate")
    rows = (sizes.join(by, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
            .withColumn("base", F.floor("rate").cast("int"))
            .withColumn("p", F.col("rate") - F.col("base")))
    open_ = (F.col("size") > 0) & (F.col("p") > 0)
    fixed = rows.where(~open_).select(
        "doc_id", "source", "size",
        F.when((F.col("size") == 0) & (F.col("rate") > 0), F.lit(0) + F.greatest("base", F.lit(1)) - F.col("base"))
        .otherwise(0).alias("extra"))
    slot = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.greatest("source_docs", F.lit(1)))
    units = rows.where(open_).select("source", slot.alias("slot"), "doc_id", "size", "p")
    largest = targets.agg(F.max("source_docs")).first()[0] or 1

    settled, level = [], 0
    while True:
        step = staged(_settle(units, level, seed), f"mix-level{level}")
        settled.append(step.select("source", F.explode("done").alias("d")).select("source", "d.*"))
        units = step.where("carry IS NOT NULL").select("source", "slot", "carry.*")
        level += 1
        if FANOUT ** level >= largest:
            break
    # The last document of a source has nobody to trade with and is rounded.
    settled.append(units.select("source", "doc_id", "size", (F.col("p") >= 0.5).cast("int").alias("extra")))
    decided = fixed
    for part in settled:
        decided = decided.unionByName(part.select("doc_id", "source", "size", "extra"))
    copies = (F.floor("rate") + F.col("extra")).cast("int")
    return (decided.join(by, F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def take_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` takes it.
    Rows that share a doc_id are taken equally often."""
    copies = (mix.groupBy(F.col("doc_id").alias("mix_doc_id")).agg(F.max("copies").alias("mix_copies"))
              .where("mix_copies > 0"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("mix_doc_id")))
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
            .select(*docs.columns))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mix = mix_sources(corpus_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
