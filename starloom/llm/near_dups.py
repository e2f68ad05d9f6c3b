"""Near-duplicate documents by one-permutation MinHash, banding and exact set checks.

Documents are linked when their sets of word shingles are similar enough. One
hash of each shingle fills all bins of a signature; bins that stay empty copy
another bin chosen by a fixed random sequence (optimal densification). Bands of
the signature put likely partners into common buckets. A bucket doesn't pair its
members: each is compared with one centre, the member that shares most buckets with
others, which joins nearly all copies of a text to one component.

Members that share a bucket with another component may still link to it. They are
paired only where their rarest shingles meet: two sets as similar as wanted must have
a shingle in common among the few that each can do without. A copy too far from the
centre has that many shingles of its own, so it doesn't meet the centre's whole
component. No link between members of a bucket is lost, however large the bucket is.
Many copies of one text that is itself missing can still meet each other in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import text as tx
from starloom.llm.components import connected_components
from starloom.session import checkpoint_dir

# Set sizes of one class differ by about two percent.
SIZE_CLASSES = 50


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = 32, rows: int = 4) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs (doc_id, text)``.

    Words end at white space and ignore the case of A-Z; a text with fewer than
    ``shingle_words`` words has its whole word sequence as its only shingle.
    Documents are linked when ``100 * common >= percent * united`` shingles, and
    ``component_id`` is the smallest id reachable over links. Texts that are
    null or hold no word link to nothing. Ids must be unique. Other columns are ignored. Two texts
    at the threshold miss a common bucket with a chance of about
    ``(1 - (percent / 100) ** rows) ** bands``: 6e-11 at 85 percent.
    """
    checkpoint_dir(docs.sparkSession)
    signed = _signatures(docs, shingle_words, percent, bands, rows).checkpoint()
    sets = (signed.where("n_shingles > 0").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    members = sets.where(F.size("bands") > 0).select("rep", "n", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("rep").alias("low"), F.max("rep").alias("high"),
                                           F.count("*").alias("held")).where("low < high")
    members = members.join(shared.select("bucket", "held"), "bucket").checkpoint()
    met = members.groupBy("rep").agg(F.sum("held").alias("met"))
    members = members.drop("held").join(met, "rep")
    wanted = met.select(F.col("rep").alias("doc_id"))
    shingles = _shingle_sets(docs.select("doc_id", "text").join(wanted, "doc_id"), shingle_words)
    links = _linked(members, shingles.dropDuplicates(["rep"]).checkpoint(), percent)

    least = sets.select("set_a", "set_b", "rep").join(
        links.select(F.col("id").alias("rep"), "component"), "rep", "left"
    ).select("set_a", "set_b", F.coalesce("component", "rep").alias("least"))
    return (signed.join(least, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _linked(members: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Components over all links between members of a common bucket; ``met`` counts the others a member shares buckets with."""
    centres = members.groupBy("bucket").agg(F.min_by(F.struct("rep", "n"), F.struct(-F.col("met"), "rep")).alias("c"))
    stars = (members.join(centres, "bucket")
             .where((F.col("rep") != F.col("c.rep")) & (100 * F.least("n", "c.n") >= percent * F.greatest("n", "c.n")))
             .select(F.least("c.rep", "rep").alias("a"), F.greatest("c.rep", "rep").alias("b")).distinct())
    links = _similar(stars, shingles, percent).checkpoint()
    labels = connected_components(links).withColumnRenamed("id", "rep")
    placed = members.join(labels, "rep", "left").select("bucket", "rep", "n", F.coalesce("component", "rep").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    doubtful = placed.join(mixed, "bucket").select("rep", "n", "component").distinct().checkpoint()
    more = _similar(_meetings(doubtful, shingles, percent), shingles, percent)
    return connected_components(links.union(more))


def _meetings(members: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs of members in different components that may reach the threshold, by their rarest shingles.

    Shingles are put in one order, rare ones first. If the first one that two sets share
    comes after ``at`` others in one of them, they share at most ``n - at``, which limits the size
    ``most`` of the other. Pairs are looked up by shingle and class of size, the larger set first.
    """
    each = members.join(shingles, "rep").select("rep", "n", "component", F.explode("shingles").alias("s"))
    known = each.groupBy("s").agg(F.count("*").alias("held"), (F.min("component") < F.max("component")).alias("crosses"))
    spare = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1
    rare = (each.join(known, "s").groupBy("rep", "n", "component").agg(F.sort_array(F.collect_list(F.struct("held", "s", "crosses"))).alias("found"))
            .select("rep", "n", "component", F.posexplode(F.slice("found", F.lit(1), spare.cast("int"))).alias("at", "f")).where("f.crosses")
            .select("rep", F.col("n").cast("int").alias("n"), "component", "f.s", F.floor((100 + percent) * (F.col("n") - F.col("at")) / percent - F.col("n")).cast("int").alias("most"))
            .checkpoint())
    size_class = lambda n: F.floor(F.log(n) * SIZE_CLASSES).cast("int")
    least, most = F.ceil(percent * F.col("n") / 100), F.least("most", "n")
    present = rare.groupBy("s").agg(F.collect_set(size_class(F.col("n"))).alias("sizes"), F.count("*").alias("held")).where("held > 1")
    larger = (rare.where(least <= most).join(present, "s")
              .select(F.struct("rep", "n", "component", "most").alias("x"), "s",
                      F.explode(F.filter("sizes", lambda size: size.between(size_class(least), size_class(most)))).alias("size")))
    smaller = rare.select(F.struct("rep", "n", "component", "most").alias("y"), "s", size_class(F.col("n")).alias("size"))
    return (larger.join(smaller, ["s", "size"])
            .where((F.col("x.component") != F.col("y.component")) & (F.col("y.n") <= F.col("x.most")) & (F.col("x.n") <= F.col("y.most"))
                   & (F.struct("y.n", "y.rep") < F.struct("x.n", "x.rep")))
            .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct())


def _similar(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose full shingle sets reach the threshold."""
    a = shingles.select(F.col("rep").alias("a"), F.col("shingles").alias("in_a"))
    b = shingles.select(F.col("rep").alias("b"), F.col("shingles").alias("in_b"))
    common = F.size(F.array_intersect("in_a", "in_b"))
    return (pairs.join(b, "b").join(a, "a").withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("in_a") + F.size("in_b") - F.col("common")))
            .select("a", "b"))


def _distinct_shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    table = tx.spaced_words()
    for first, end, data, offsets in tx.text_slices(column):
        data = tx.lower_ascii(data)
        starts, ends, firsts = tx.word_bounds(data, offsets, table)
        hashes, before = tx.shingle_hashes(tx.word_hashes(data, starts, ends), firsts, size)
        for i in range(end - first):
            yield np.unique(hashes[before[i] : before[i + 1]])


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    def sets(batches):
        for batch in batches:
            rows = list(_distinct_shingles(batch.column("text"), size))
            ends = np.concatenate(([0], np.cumsum([len(r) for r in rows], dtype=np.int64)))
            values = np.concatenate([*rows, np.empty(0, np.uint64)]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["rep", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "rep long, shingles array<long>")


def _signatures(docs: DataFrame, size: int, percent: int, bands: int, rows: int) -> DataFrame:
    """Set size, a 128-bit digest of the set and the band keys of every document.

    Sets so small that only equal ones can reach the threshold need no bands.
    """
    bins = bands * rows
    edges = np.array([(i << 64) // bins for i in range(bins)], dtype=np.uint64)
    starts = np.arange(bands, dtype=np.int64) * rows

    def sign(batches):
        order = np.random.default_rng(7).integers(0, bins, (64, bins))
        for batch in batches:
            out = {"n": [], "a": [], "b": [], "bands": []}
            for shingles in _distinct_shingles(batch.column("text"), size):
                scrambled = tx.mix(shingles + np.uint64(1))
                out["n"].append(len(shingles))
                out["a"].append(int(scrambled.sum().view(np.int64)) if len(shingles) else None)
                out["b"].append(int(tx.mix(scrambled).sum().view(np.int64)) if len(shingles) else None)
                keys = []
                # The most similar other set has one shingle more.
                if len(shingles) and 100 * len(shingles) >= percent * (len(shingles) + 1):
                    signature = _densified(scrambled, edges, order)
                    keys = (tx.run_hashes(signature, starts, starts + rows) + starts.astype(np.uint64)).view(np.int64)
                out["bands"].append(keys)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out["n"], pa.int64()), pa.array(out["a"], pa.int64()),
                 pa.array(out["b"], pa.int64()), pa.array(out["bands"], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _densified(hashes: np.ndarray, edges: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Smallest hash of each bin; an empty bin copies the first filled one in its own random order."""
    hashes = np.sort(hashes)
    first = np.searchsorted(hashes, edges)
    filled = np.append(first[1:], len(hashes)) > first
    signature = hashes[np.minimum(first, len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    for donors in order:
        if not len(empty):
            return signature
        donor = donors[empty]
        hit = filled[donor]
        signature[empty[hit]] = signature[donor[hit]]
        empty = empty[~hit]
    # With very few shingles some bins find no filled one in that many draws.
    ranks = tx.mix(hashes[:, None] ^ tx.mix(empty.astype(np.uint64) + np.uint64(1)))
    signature[empty] = hashes[ranks.argmin(axis=0)]
    return signature


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents`` on three-word shingles at 85 percent."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=3, percent=85)
