"""Near-duplicate documents by tensored MinHash banding, with exact verification.

Two documents are linked when the sets of their five-word shingles have a Jaccard
similarity of at least ``percent`` / 100. Plain banding with L tables of k hashes
needs L*k minhashes per document. Here two collections of ``side`` bands are drawn,
each band joining ``rows`` minhashes, and a table key joins one band of either
collection: side**2 tables of 2*rows hashes for 2*side*rows minhashes, about the
square root of the usual work. At the defaults (20, 3) two documents at exactly 0.75
share no table with probability 0.00004.

Nothing lists all pairs of a group, and no hot group meets in one task:

1. Documents with equal shingle sets collapse into a class; its smallest id stands
   for it.
2. A band that only one class has cannot match, so keys are formed from shared bands
   alone, which leaves out nearly all documents without a near copy.
3. For each of the remaining classes ``shared`` counts the shingles it has in common
   with any other. Two classes can have at most min(shared) shingles in common, an
   upper bound on their similarity that needs no set. A class that shares too little of
   its own set can have no link and is done.
4. Every class is verified against the most central class of its tables (the one with
   the largest part of its set shared). That joins each group in linear work.
5. Classes that share a table but are not linked yet are compared block by block. Blocks
   hold a bounded number of sets, so a task's memory does not follow the group. All are
   compared: no cap, no sampling. Only links that join two parts come out, fewer than a
   pair of blocks has members.

Verification intersects full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datatrail.llm import words as W
from datatrail.operators.graph import connected_components
from datatrail.session import checkpoint_dir

ID_BITS = 1 << 24
#: Most classes and shingles of a block, on average.
BLOCK_CLASSES, BLOCK_SHINGLES = 512, 1 << 20
_MULTIPLIERS = np.random.default_rng(75).integers(1, 1 << 62, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _shingled(batches: Iterator[pa.RecordBatch], size: int):
    """(ids, sets) for runs of documents."""
    for batch in batches:
        for row, end, data, offsets in W.text_slices(batch.column(1)):
            starts, ends, first = W.word_spans(data, offsets)
            hashes = W.span_hashes(data, starts, ends)
            yield batch.column(0).slice(row, end - row), W.shingle_sets(hashes, first, size)


def _bands(flat: np.ndarray, starts: np.ndarray, count: int, rows: int) -> np.ndarray:
    """(documents, count) hashes that each join ``rows`` minhashes."""
    out = np.empty((len(starts), count), np.uint64)
    for band in range(count):
        joined = np.full(len(starts), band, np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            joined = W.mix(joined + np.minimum.reduceat(flat * _MULTIPLIERS[k], starts))
        out[:, band] = joined
    return out


def signatures(docs: DataFrame, shingle_words: int, side: int, rows: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, bands) of (id, text) rows. set_a and set_b are a
    128-bit hash of the shingle set; bands holds both collections, and is empty for a
    document without words."""

    def sign(batches):
        for ids, sets in _shingled(batches, shingle_words):
            lengths = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(lengths)
            bands, set_a, set_b = np.zeros((0, 2 * side), np.uint64), *np.zeros((2, len(sets)), np.uint64)
            if len(some):
                flat = np.concatenate([sets[i] for i in some])
                starts = np.concatenate(([0], np.cumsum(lengths[some])[:-1]))
                bands = _bands(flat, starts, 2 * side, rows)
                set_a[some] = np.add.reduceat(W.mix(flat), starts)
                set_b[some] = np.add.reduceat(W.mix(~flat), starts)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(lengths), pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)),
                 _list_array(bands.ravel(), np.where(lengths > 0, 2 * side, 0))],
                ["id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(
        sign, "id long, n_shingles long, set_a long, set_b long, bands array<bigint>")


def shingle_table(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(id, shingles): the full shingle set of the (id, text) rows whose id is in ``wanted``.

    Texts are not shuffled to find them. A bitmap of hashed ids, always ``ID_BITS`` bits
    large, leaves out most others where they are read; an exact join on ids follows.
    """
    place = F.pmod(F.col("id"), F.lit(ID_BITS))
    words = (wanted.select(place.alias("at")).groupBy(F.expr("cast(at div 64 as int)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).toArrow())
    bitmap = np.zeros(ID_BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)

    def chosen(batches):
        for batch in batches:
            at = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False) % ID_BITS
            yield batch.filter(pa.array((sent.value[at // 64] >> (at % 64)) & 1 == 1))

    def shingle(batches):
        for ids, sets in _shingled(chosen(batches), shingle_words):
            yield pa.RecordBatch.from_arrays(
                [ids, _list_array(np.concatenate(sets), np.array([len(s) for s in sets]))],
                ["id", "shingles"])

    return docs.mapInArrow(shingle, "id long, shingles array<bigint>").join(wanted, "id", "left_semi")


def _similar(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return F.lit(100) * common >= F.lit(percent) * (size_a + size_b - common)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_similar(common, F.size("of_a"), F.size("of_b"), percent)).select("a", "b"))


def _block_links(percent: int):
    """A function of the classes of two blocks that returns (src, dst) links between their
    parts, as few as join all parts that belong together."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        parts = table["part"].to_numpy()
        shingles = table["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        distinct, flat = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        has, joined, links = np.zeros(len(distinct), np.int64), parts.copy(), []
        names, members = np.unique(parts, return_counts=True)
        # Of any two parts, at least one is not the largest.
        for row in np.flatnonzero(parts != names[members.argmax()]):
            own = flat[starts[row]:starts[row + 1]]
            has[own] = 1
            common = np.add.reduceat(has[flat], starts[:-1])
            has[own] = 0
            near = (100 * common >= percent * (sizes + sizes[row] - common)) & (joined != joined[row])
            _, first = np.unique(joined[near], return_index=True)
            links += [(parts[row], other) for other in parts[near][first]]
            joined[np.isin(joined, joined[near])] = joined[row]
        src, dst = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"src": pa.array(src), "dst": pa.array(dst)})

    return link


def _links_between_parts(loose: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst) links between parts, from (id, size, part, main, centre) rows: every two
    classes that have met one centre and are not in one part are compared. The largest part,
    ``main``, is compared with the others but not with itself."""
    loose = loose.withColumn("in_main", F.col("part") == F.col("main"))
    blocks = (loose.groupBy("centre", "in_main").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    sides = blocks.groupBy("centre").agg(F.collect_list(F.struct("in_main", "blocks")).alias("sides"))
    own = F.struct("in_main", F.pmod(F.xxhash64("id"), F.col("side.blocks")).cast("int").alias("block"))
    meets = F.expr("""flatten(transform(filter(sides, o -> not (o.in_main and in_main)),
        o -> transform(sequence(0, o.blocks - 1), n -> struct(o.in_main as in_main, n as block))))""")
    placed = (loose.join(sides, "centre")
              .withColumn("side", F.expr("filter(sides, o -> o.in_main = in_main)[0]"))
              .select("id", "part", "centre", own.alias("own"), F.explode(meets).alias("other"))
              .select("id", "part", "centre", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return (placed.join(sets, "id").groupBy("centre", "low", "high")
            .applyInArrow(_block_links(percent), "src long, dst long").distinct())


def _chain_ends(links: DataFrame) -> DataFrame:
    """(id, part): where the chain of (a, b) links that starts at each a ends. Each a has
    one link, to a more central class, so there are no circles."""
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("part"), F.lit(True).alias("moved"))
    while not ends.where("moved").isEmpty():
        beyond = ends.select(F.col("id").alias("part"), F.col("part").alias("next"))
        ends = (ends.join(beyond, "part", "left")
                .select("id", F.coalesce("next", "part").alias("part"), F.col("next").isNotNull().alias("moved"))
                .checkpoint())
    return ends.select("id", "part")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75, shingle_words: int = 5, side: int = 20,
                    rows: int = 3) -> DataFrame:
    """(id_col, n_shingles, component_id, kept) for every row of ``docs``.

    Words are runs of characters other than ASCII white space, A-Z count as a-z.
    component_id is the smallest id reachable over links, and the document with that
    id is kept. A text of fewer words than a shingle is one shingle; a null, empty or
    blank text has none and is linked with nothing. Rows that share an id are one
    document. A row with a null id takes the component of documents with an equal
    shingle set; without any it has none, and it is kept. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = signatures(texts, shingle_words, side, rows).checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = (signed.where("n_shingles > 0 and id is not null").groupBy(*same_set)
               .agg(F.min("id").alias("class")).checkpoint())

    # Bands that at least two classes have, and the table keys formed from them.
    bands = (signed.join(classes, same_set).where(F.col("id") == F.col("class"))
             .select("id", F.posexplode("bands").alias("place", "band")))
    shared = bands.groupBy("place", "band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    per_class = (bands.join(shared, ["place", "band"]).groupBy("id")
                 .agg(F.collect_list(F.when(F.col("place") < side, F.col("band"))).alias("left"),
                      F.collect_list(F.when(F.col("place") >= side, F.col("band"))).alias("right")).checkpoint())
    keys = (per_class.select("id", "right", F.explode("left").alias("l"))
            .select("id", "l", F.explode("right").alias("r"))
            .select("id", F.xxhash64("l", "r").alias("key")))
    crowded = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    keys = keys.join(crowded, "key").checkpoint()

    sets = shingle_table(texts, keys.select("id").distinct(), shingle_words).checkpoint()
    alone = (sets.select("id", F.explode("shingles").alias("s")).groupBy("s")
             .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).where("n = 1")
             .groupBy("id").agg(F.count(F.lit(1)).alias("alone")))
    facts = (sets.groupBy("id").agg(F.max(F.size("shingles")).cast("long").alias("size"))
             .join(alone, "id", "left")
             .select("id", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"))
             .where(F.lit(100) * F.col("shared") >= F.lit(percent) * F.col("size"))
             .checkpoint())
    placed = keys.join(facts, "id")

    def possible(a: str, b: str) -> Column:
        common = F.least(F.col(f"{a}.shared"), F.col(f"{b}.shared"))
        return _similar(common, F.col(f"{a}.size"), F.col(f"{b}.size"), percent)

    # Each class against the most central class it shares a table with.
    member = F.struct((F.col("shared") / F.col("size")).alias("part"), (-F.col("id")).alias("order"),
                      "size", "shared")
    centres = placed.groupBy("key").agg(F.max(member).alias("centre"))
    around = (placed.alias("m").join(centres, "key").where(F.col("id") != -F.col("centre.order"))
              .select("id", (-F.col("centre.order")).alias("centre"), F.col("centre.part").alias("part"),
                      possible("m", "centre").alias("possible")).distinct().checkpoint())
    nearest = around.where("possible").groupBy("id").agg(F.max_by("centre", F.struct("part", -F.col("centre"))).alias("centre"))
    links = _linked(nearest.select(F.col("id").alias("a"), F.col("centre").alias("b")), sets, percent).checkpoint()
    roots = _chain_ends(links)

    # The rest: two classes of one table that verified links do not connect, yet. Both
    # have met the centre of that table, so they are looked for among those it has met.
    parts = (facts.select("id", "size").join(roots, "id", "left")
             .withColumn("part", F.coalesce("part", "id")))
    met = (around.select("id", "centre")
           .unionByName(around.select(F.col("centre").alias("id"), "centre").distinct())
           .join(parts, "id").checkpoint())
    main = (met.groupBy("centre", "part").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("centre").agg(F.max(F.struct("n", "part")).getField("part").alias("main"),
                                   F.count(F.lit(1)).alias("parts"))
            .where("parts > 1").drop("parts"))
    more = _links_between_parts(met.join(main, "centre"), sets, percent)
    wholes = connected_components(more).select(F.col("node").alias("part"), F.col("component").alias("whole"))
    merged = (parts.join(wholes, "part", "left")
              .select(F.col("id").alias("class"), F.coalesce("whole", "part").alias("whole")))
    components = merged.join(merged.groupBy("whole").agg(F.min("class").alias("component")), "whole").drop("whole")

    component = F.coalesce("component", "class", "id")
    return (signed.select("id", *same_set).join(classes, same_set, "left").join(components, "class", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **settings) -> DataFrame:
    """The rows of ``docs`` whose document stays, with all their columns. Rows with a
    null id stay."""
    groups = near_duplicates(docs, id_col, text_col, **settings)
    dropped = groups.where(~F.col("kept") & F.col(id_col).isNotNull()).select(F.col(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
