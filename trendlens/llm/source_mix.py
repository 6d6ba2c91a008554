"""Mix sources to target weights, in blocks of words.

The words of each source, document after document, form blocks of a fixed length. The mix is a list
of slots, each filled with one block. Every slot falls on an output shard by an independent draw, so
a shard's counts of the sources are multinomial, while the totals meet the targets exactly. Within a
source, slot numbers become block numbers through a pseudorandom permutation, a new one for each
pass over the source. Slots and blocks then meet in a join on the block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.plans.session import ensure_checkpoint_dir

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Size of the mix over the size of all documents, and the most often a document is taken.
TOTAL_SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 512
SHARD_BLOCKS = 4096
SEED = 20240229
#: A source's documents are numbered in this many independent parts.
PARTS = 1024
#: Slots are made in runs of this length, so that a large source spreads over tasks.
SLOT_RUN = 10_000
PERMUTATION_ROUNDS = 24

WORD = r"[^\x20\x09-\x0D]+"


def _permuted(x: Column, size: Column, key: Column, inverse: bool = False) -> Column:
    """Position of x under a pseudorandom permutation of 0..size-1 chosen by `key`.

    Each round pairs the positions up by reflection at a random point and swaps a pair or not by a
    random bit. A round undoes itself, so the inverse runs the rounds backwards.
    """
    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) + size - at, size)
        return F.when(F.xxhash64(key, turn, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    last = PERMUTATION_ROUNDS - 1
    turns = F.sequence(F.lit(last if inverse else 0), F.lit(0 if inverse else last))
    return F.aggregate(turns, x.cast("long"), swap)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Number, size and target words of each source, from the sizes of its parts (source, size).

    The sources share TOTAL_SHARE of all words by weight. A target stops at MAX_PASSES times its
    source; the excess goes to the others by weight. With sources in the order in which they reach
    that limit, the words per unit of weight that remain rise up to the first source below its limit
    and fall after it, so their maximum is the final rate.
    """
    every = Window.partitionBy()
    weights = F.array(*(F.lit(w) for w in WEIGHTS))
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", number)
    sources = sources.withColumn("weight", F.element_at(weights, (number % len(WEIGHTS) + 1).cast("int")))
    limit = MAX_PASSES * F.col("source_size")
    upto = Window.orderBy(limit / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = TOTAL_SHARE * F.sum("source_size").over(every) - (F.sum(limit).over(upto) - limit)
    rate = left / (F.sum("weight").over(every) - F.sum("weight").over(upto) + F.col("weight"))
    return sources.withColumn("rate", rate).withColumn(
        "target", F.least(limit.cast("double"), F.col("weight") * F.max("rate").over(every))).drop("rate", "weight")


def _slots(targets: DataFrame) -> DataFrame:
    """(source_no, pass_no, block, words, shard) of every slot: `words` are taken from the block's start."""
    size, whole = F.col("source_size"), F.col("passes") * F.col("source_size")
    plan = (
        targets.where("source_size > 0 and target >= 1")
        .withColumn("blocks", F.ceil(size / BLOCK_WORDS))
        .withColumn("short", size - (F.col("blocks") - 1) * BLOCK_WORDS)
        .withColumn("passes", F.floor(F.col("target") / size))
        .withColumn("rest", F.floor("target") - whole)
        # Where the last, shorter block comes up in the pass that takes only `rest` words.
        .withColumn("short_at", _permuted(F.col("blocks") - 1, F.col("blocks"),
                                          F.xxhash64(F.lit(SEED), "source_no", "passes"), inverse=True))
        .withColumn("full", F.ceil(F.col("rest") / BLOCK_WORDS))
        .withColumn("extra", F.when(F.col("short_at") >= F.col("full"), F.col("full")).otherwise(
            F.ceil((F.col("rest") + BLOCK_WORDS - F.col("short")) / BLOCK_WORDS)))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.col("extra"))
        .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_BLOCKS))
        .where("slots > 0")
    )
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOT_RUN).cast("long"))))
    runs = runs.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "run")
    slot = F.explode(F.sequence("run", F.least(F.col("run") + SLOT_RUN, "slots") - 1))
    at, pass_no = F.pmod("slot", "blocks"), F.floor(F.col("slot") / F.col("blocks"))
    before = F.col("at") * BLOCK_WORDS - F.when(F.col("short_at") < F.col("at"), BLOCK_WORDS - F.col("short")).otherwise(0)
    return (
        runs.withColumn("slot", slot).withColumn("at", at).withColumn("pass_no", pass_no)
        .withColumn("block", _permuted(F.col("at"), F.col("blocks"), F.xxhash64(F.lit(SEED), "source_no", "pass_no")))
        .withColumn("words", F.when(F.col("pass_no") < F.col("passes"), F.lit(BLOCK_WORDS)).otherwise(
            F.least(F.lit(BLOCK_WORDS), F.col("rest") - before)))
        .select("source_no", "pass_no", "block", "words",
                F.pmod(F.xxhash64(F.lit(SEED + 1), "source_no", "slot"), "shards").alias("shard"))
    )


def numbered_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every row of `docs` (doc_id, text, source) with its size and first word in its source; and the targets.

    A source's documents are spread over parts by hash. Parts are numbered through by their sizes and
    documents within their part, so no task sees a whole source.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text_key = F.xxhash64("text")
    rows = docs.select(
        F.col("doc_id").cast("long"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        text_key.alias("text_key"), F.pmod(F.xxhash64("doc_id", text_key), F.lit(PARTS)).alias("part"),
    ).checkpoint()
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("size"))
    targets = source_targets(parts).checkpoint()
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("in"),
                         F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "part").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = targets.withColumnRenamed("source", "name")
    return (
        rows.withColumn("upto", F.sum("size").over(within))
        .join(parts, rows["source"].eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
        .join(named, rows["source"].eqNullSafe(F.col("name")))
        .select("doc_id", "text_key", "size", "source_no", "source_size", "target",
                (F.col("offset") + F.col("upto") - F.col("size")).alias("start")).checkpoint(), targets)


def mixed_pieces(numbered: DataFrame, targets: DataFrame) -> DataFrame:
    """What the mix takes: one row for each block that takes words of a document.

    (source_no, start, doc_id, text_key, pass_no, block, shard, first_word, taken): `taken` words from
    word `first_word` of the document, whose row (source_no, start) identifies.
    """
    end = F.col("start") + F.col("size")
    first, last = F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)
    pieces = numbered.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    opens = F.col("block") * BLOCK_WORDS
    begin = F.greatest("start", opens)
    taken = F.least(end, opens + F.col("words")) - begin
    # The slots grow with the data, which the planner can't tell from the few sources they are made of.
    return (
        pieces.join(_slots(targets).hint("merge"), ["source_no", "block"])
        .select("source_no", "start", "doc_id", "text_key", "pass_no", "block", "shard",
                (begin - F.col("start")).alias("first_word"), taken.alias("taken"))
        .where("taken > 0")
    )


def words_taken(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken, shards) of every row of `docs` (doc_id, text, source).

    `taken` counts the words that the mix takes from the document, repeats included; it never exceeds
    MAX_PASSES times the size. `shards` lists the output shards that they go to. The words taken from a source add up to its target, rounded down. Null
    is a source of its own, after the others. A text without words has size 0 and gives nothing. Rows
    that repeat a doc_id are documents of their own. Reruns give the same mix.
    """
    numbered, targets = numbered_documents(docs)
    taken = mixed_pieces(numbered, targets).groupBy("source_no", "start").agg(
        F.sum("taken").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
    # A text without words starts where the next one does, so it must not meet that one's count.
    return numbered.withColumn("at", F.when(F.col("size") > 0, F.col("start"))).join(
        taken.withColumnRenamed("start", "at"), ["source_no", "at"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("shards", F.array().cast("array<long>")).alias("shards"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: the columns of `docs`, with a row for each pass that takes words of a document.

    A pass that takes a whole document keeps its text as it is. Else the text holds the taken words,
    in order, each with the white space after it. Where `docs` has n_chars, it is counted again.
    """
    taken = mixed_pieces(*numbered_documents(docs)).select("doc_id", "text_key", "start", "pass_no", "first_word", "taken")
    spans = taken.groupBy("doc_id", "text_key", "start", "pass_no").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "taken"))).alias("_spans"), F.sum("taken").alias("_taken"))
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_spans", "_taken")
    texts = docs.withColumn("_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key"])
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    parts = F.transform("_spans", lambda s: F.array_join(F.slice(
        F.col("_words"), (s["first_word"] + 1).cast("int"), s["taken"].cast("int")), ""))
    whole = F.col("_taken") == F.regexp_count("text", F.lit(WORD))
    mixed = texts.join(spans, texts["doc_id"].eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")))
    mixed = mixed.withColumn("_words", F.when(~whole, words)).withColumn(
        "text", F.when(whole, F.col("text")).otherwise(F.array_join(parts, "")))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)
