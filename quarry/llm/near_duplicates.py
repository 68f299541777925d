"""Near-duplicate documents: a Jaccard similarity join on word n-grams.

The join filters candidates under many global token orders. Each order ranks all shingles
alike everywhere (by the shingle's hash times an odd constant), and a document's prefix
under an order is its lowest-ranked shingle: two documents of similarity ``s`` share that
prefix with probability ``s``. A candidate key holds the prefixes under three orders at
once, so a pair has passed three filters before it is ever formed, and a passage that many
documents share does not bring them together. With 32 such keys a pair of similarity 0.8
is missed with a probability of about 1e-10. Every candidate is then verified on its whole
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.graph import connected_components
from quarry.llm.words import mix, shingle_hashes, shingle_sets, text_slices
from quarry.session import scratch_path, share_package
from quarry.tables import read_table

KEYS = 32
ORDERS_PER_KEY = 3
WORDS_PER_SHINGLE = 5
MIN_PERCENT = 80
MAX_MARKS = 1 << 26

_SIGNATURE = "doc_id long, n_shingles long, set_hash_1 long, set_hash_2 long, keys array<long>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders = np.random.default_rng(23).integers(1, 2**63, KEYS * ORDERS_PER_KEY, dtype=np.uint64) | np.uint64(1)
    for whole in batches:
        for batch in text_slices(whole, max_bytes=1 << 20):
            sets = shingle_sets(batch.column("text"), WORDS_PER_SHINGLE)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(sizes)
            tokens = np.concatenate([sets[i] for i in full]) if len(full) else np.zeros(0, dtype=np.uint64)
            starts = (np.cumsum(sizes) - sizes)[full]
            hashes = np.zeros((2, len(sizes)), dtype=np.uint64)
            keys = np.zeros((len(sizes), KEYS), dtype=np.uint64)
            if len(full):
                hashes[0, full] = np.add.reduceat(mix(tokens), starts)
                hashes[1, full] = np.add.reduceat(mix(tokens ^ np.uint64(0x5BD1E995)), starts)
                for k, order in enumerate(orders):
                    prefix = np.minimum.reduceat(tokens * order, starts)
                    keys[full, k // ORDERS_PER_KEY] = mix(keys[full, k // ORDERS_PER_KEY] + prefix + np.uint64(k + 1))
            offsets = np.concatenate(([0], np.cumsum(np.where(sizes > 0, KEYS, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes),
                    pa.array(hashes[0].view(np.int64)),
                    pa.array(hashes[1].view(np.int64)),
                    pa.ListArray.from_arrays(offsets, keys[full].ravel().view(np.int64)),
                ],
                ["doc_id", "n_shingles", "set_hash_1", "set_hash_2", "keys"],
            )


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, max_bytes=1 << 20):
            sets = shingle_sets(batch.column("text"), WORDS_PER_SHINGLE)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("component"), pa.array(sizes), tokens], ["doc_id", "component", "size", "tokens"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, "text_a", 1 << 20):
            b = batch.column("b")
            # a popular partner's text comes once per row of the batch; its set is made once
            order, where = np.unique(b.to_numpy(), return_index=True)
            partners = dict(zip(order.tolist(), shingle_sets(batch.column("text_b").take(pa.array(where)), WORDS_PER_SHINGLE)))
            linked = []
            for tokens, other in zip(shingle_sets(batch.column("text_a"), WORDS_PER_SHINGLE), b.to_pylist()):
                theirs = partners[other]
                small, large = (tokens, theirs) if len(tokens) < len(theirs) else (theirs, tokens)
                at = np.searchsorted(large, small)
                common = int(np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small)) if len(large) else 0
                linked.append(common > 0 and 100 * common >= MIN_PERCENT * (len(tokens) + len(theirs) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, type=pa.bool_()))


def _marks(ids: DataFrame) -> tuple[DataFrame, int]:
    """A small table to look ``ids`` up in: one bit for each hashed doc_id, 64 to a row, and how many bits there are.

    There are 16 bits for each id as long as the table stays small. With more ids than that,
    more others pass for one of them.
    """
    n_bits = min(MAX_MARKS, 16 * ids.count() + 64)
    bit = ids.select(F.pmod(F.xxhash64("doc_id"), F.lit(n_bits)).alias("bit"))
    return bit.groupBy(F.expr("bit div 64").alias("mark_row")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("marks")), n_bits


def _marked(texts: DataFrame, marks: DataFrame, n_bits: int) -> DataFrame:
    """The texts whose doc_id is marked, and a few others: only these need to travel to their pairs."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(n_bits))
    found = texts.withColumn("bit", bit).join(F.broadcast(marks), F.expr("bit div 64 = mark_row"))
    return found.where("getbit(marks, cast(bit % 64 as int)) = 1").select("doc_id", "text")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough."""
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long")


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.8 of 5-word shingles.

    Returns per row of ``documents``: ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id`` (the smallest doc_id reachable by links, its own included).

    - Other columns are ignored, whatever their names. An empty table gives no rows.
    - Null, empty and blank texts have no shingles and link with nothing, each other included.
    - Texts of fewer than five words have their whole sequence as one shingle.
    - Equal texts link; a repeated row is returned as often as it comes. Rows with a null
      doc_id are returned with a null component and link nothing.

    Documents with equal shingle sets are joined by hash first and stand for one another.
    The rest meet by their candidate keys, and each is first compared with the most central
    document among those it meets: one pair per document, which settles most copies of one
    original. Documents of a key that are still in different components afterwards go through
    ``_missing_pairs``, so that no link between two components is left out. Texts that share no
    key with another are not shuffled.
    """
    spark = documents.sparkSession
    share_package(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = scratch_path(spark, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    signatures = stored(texts.mapInArrow(_signatures, _SIGNATURE), "signatures")
    same_set = ["set_hash_1", "set_hash_2", "n_shingles"]
    leaders = signatures.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("leader"))
    keyed = signatures.join(leaders.select(F.col("leader").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    rows = keyed.select("doc_id", F.explode("keys").alias("key"))
    shared = stored(rows.join(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"), "keys")

    marks, n_bits = _marks(shared.select("doc_id").distinct())
    texts = _marked(texts.where("doc_id is not null"), stored(marks, "marks"), n_bits)
    links = stored(_linked(_central_pairs(shared), texts), "links")
    components = connected_components(links)
    placed = shared.join(components, shared.doc_id == components.node, "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_documents = stored(placed.join(open_keys, "key", "left_semi").select("doc_id", "component").distinct(), "open_documents")
    more = stored(_linked(_missing_pairs(open_documents, texts, stored), texts), "more_links")
    if not more.isEmpty():
        components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    groups = leaders.join(components, leaders.leader == components.node, "left").select(*same_set, F.coalesce("component", "leader").alias("group"))
    return (
        signatures.drop("keys")
        .join(groups, same_set, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")).alias("component_id"))
    )


def _central_pairs(shared: DataFrame) -> DataFrame:
    """Each document with the most central one that it shares a key with.

    A document is central when its keys are popular: the original of many edited copies is
    closer to them than they are to one another.
    """
    weights = shared.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    weighted = shared.join(weights, "doc_id").select("key", "doc_id", F.struct("weight", (-F.col("doc_id")).alias("id")).alias("rank"))
    centres = weighted.groupBy("key").agg(F.max("rank").alias("centre"))
    best = weighted.join(centres, "key").groupBy("doc_id").agg(F.max("centre").alias("centre"))
    return best.select(F.col("doc_id").alias("a"), (-F.col("centre.id")).alias("b")).where("a <> b")


def _missing_pairs(open_documents: DataFrame, texts: DataFrame, stored) -> DataFrame:
    """Candidate pairs (a, b) of documents in different components, by an exact prefix filter.

    Shingles are ranked from rare to common. If two sets are similar enough, their first
    common shingle comes so early that enough shingles follow it in both. An edited copy
    starts with the shingles of its own edits, so copies that are too different from the rest
    of their group meet nobody, and the group's common shingles bring no pairs about.
    """
    tokens = stored(texts.join(open_documents, "doc_id").select("doc_id", "component", "text").mapInArrow(_token_sets, "doc_id long, component long, size long, tokens array<long>"), "open_tokens")
    single = tokens.select("doc_id", "component", "size", F.explode("tokens").alias("token"))
    common = single.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    by_document = Window.partitionBy("doc_id")
    placed = (
        single.join(common, "token")
        .withColumn("rank", F.row_number().over(by_document.orderBy("n", "token")))
        .withColumn("after", F.count("*").over(by_document) - F.col("rank"))
        .where(f"100 * (after + 1) >= {MIN_PERCENT} * size")
        .select("token", "doc_id", "component", "size", "after")
    )
    placed = stored(placed, "open_prefixes")
    sizes = placed.groupBy("token", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("token").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("n")).where("n > 1").select("token", "main.component")
    mixed = placed.join(main.withColumnRenamed("component", "main"), "token")
    outside = mixed.where("component <> main").select("token", *[F.col(c).alias(f"x_{c}") for c in ("doc_id", "component", "size", "after")])
    enough = f"{100 + MIN_PERCENT} * (1 + least(after, x_after)) >= {MIN_PERCENT} * (size + x_size)"
    pairs = outside.join(mixed, "token").where("component <> x_component").where(enough)
    return pairs.select(F.greatest("x_doc_id", "doc_id").alias("a"), F.least("x_doc_id", "doc_id").alias("b")).distinct()


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))
