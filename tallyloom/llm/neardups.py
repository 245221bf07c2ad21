"""Near-duplicate documents by BagMinHash signatures of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.textwords import FOLDED, Words, mixed, rolling, slices, split_words, windows
from tallyloom.operators.graph import component_roots
from tallyloom.session import stored
from tallyloom.sources.tables import read_table

U64 = np.uint64
SHINGLE_WORDS = 5
#: Texts of a similarity of 0.8 agree in all 5 components of at least one of
#: 25 bands with a chance of 1 - (1 - 0.8**5)**25 = 0.99995.
BANDS, BAND_SIZE = 25, 5
#: Components of the finer signatures, which tell similarities of 0.75 and 0.8 apart.
FINE_SIZE = 1024
#: Texts whose finer signatures are compared at a time.
BLOCK = 256


def shingle_bags(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and number of occurrences of every distinct shingle.

    Texts of fewer words than a shingle have one, of all their words.
    """
    counts = words.counts
    begin, found = windows(words.hashes, words.first, SHINGLE_WORDS)
    rows, hashes = [np.repeat(np.arange(len(counts)), np.maximum(counts - SHINGLE_WORDS + 1, 0))], [found]
    for n in range(SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        rows.append(short)
        hashes.append(rolling(words.hashes, n)[words.first[short]] if n and len(short) else np.full(len(short), n, U64))
    row, shingle = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])])[: len(row)])
    return row[new], shingle[new], np.diff(np.append(new, len(row)))


def bag_signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures: two bags agree in a component with the chance of their weighted Jaccard similarity.

    Every shingle has Poisson processes of points in time, one for each of the
    weight ranges 0-1, 1-2, 2-4, 4-8, ...  A point has a weight in its range
    and a component of the signature, and counts for bags that hold the
    shingle with a larger weight.  The earliest point that counts wins its
    component.  Points come in order of time, so each bag needs only those up
    to the time by which all of its components have one.
    """
    winners = np.zeros(n_rows * size, U64)
    total = np.bincount(row, weight, n_rows)
    until = (np.log(size) + 4) * size / np.maximum(total, 1)
    open_rows = np.ones(n_rows, bool)
    while open_rows.any():
        earliest = np.full(n_rows * size, np.inf)
        mine = open_rows[row]
        low, span, level = 0, 1, 0
        parts = []
        while (reaches := mine & (weight > low)).any():
            at = np.flatnonzero(reaches)
            parts.append((mixed(shingle[at] + U64(level * 0xD1342543DE82EF95 % 2**64)), row[at], weight[at] - low, np.full(len(at), span)))
            low, span, level = low + span, max(1, low + span), level + 1
        key, r, above, span_of = (np.concatenate(p) for p in zip(*parts))
        time, step = np.zeros(len(key)), 0
        while len(key):
            point = mixed(key + U64(step * 0x9E3779B97F4A7C15 % 2**64))
            time = time - np.log(((point >> U64(11)).astype(np.float64) + 0.5) * 2.0**-53) / span_of
            early = time <= until[r]
            key, r, above, span_of, time, point = (x[early] for x in (key, r, above, span_of, time, point))
            more = mixed(point)
            counts = ((more >> U64(32)) % span_of.astype(U64)).astype(np.int64) < above
            slot = (r * size + (more & U64(0xFFFFFFFF)).astype(np.int64) % size)[counts]
            np.minimum.at(earliest, slot, time[counts])
            won = time[counts] == earliest[slot]
            winners[slot[won]] = point[counts][won]
            step += 1
        open_rows &= np.isinf(earliest).reshape(n_rows, size).any(1)
        until[open_rows] *= 2
    return winners.reshape(n_rows, size)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches):
        words = split_words(piece.column("text"), FOLDED)
        signature = bag_signatures(*shingle_bags(words), piece.num_rows, BANDS * BAND_SIZE)
        bands = np.tile(np.arange(BANDS, dtype=U64), (piece.num_rows, 1))
        for part in signature.reshape(-1, BANDS, BAND_SIZE).transpose(2, 0, 1):
            bands = mixed(bands + part)
        buckets = pa.ListArray.from_arrays(np.arange(piece.num_rows + 1) * BANDS, pa.array(bands.ravel().view(np.int64)))
        sketch = pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary())
        columns = [piece.column("doc_id"), piece.column("text_key"), buckets, sketch]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "buckets", "sketch"])


def _sign_finely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches):
        for part in (piece.slice(low, BLOCK) for low in range(0, piece.num_rows, BLOCK)):
            signature = bag_signatures(*shingle_bags(split_words(part.column("text"), FOLDED)), part.num_rows, FINE_SIZE)
            fine = pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("node"), fine], ["node", "fine"])


def _margin(size: int, least: float) -> float:
    """Equal components that a pair of similarity ``least`` misses or exceeds its mean by once in thirty thousand times."""
    return 4 * np.sqrt(size * least * (1 - least))


def _promising(least: float):
    """``a, b`` of the pairs whose sketches (a byte of each signature component) leave ``least`` possible."""
    size = BANDS * BAND_SIZE
    enough = size * least - _margin(size, least)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, size) for c in ("sketch_a", "sketch_b"))
            near = pa.array((a == b).sum(1) >= enough)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(near) for c in ("a", "b")], ["a", "b"])

    return filtered


def _promising_in_blocks(least: float):
    """``a, b, equal`` of the pairs between two blocks of texts whose finer signatures leave ``least`` possible.

    ``a`` is a text outside the main component of the blocks' bucket, and
    ``equal`` the number of equal components.  Of the texts of one component
    that are beyond doubt similar to a text, the most similar one stands for
    all.  A pair that shares several buckets belongs to the first of them.
    """
    enough, sure = (FINE_SIZE * least + side * _margin(FINE_SIZE, least) for side in (-1, 1))

    def unpacked(block: pa.ListScalar) -> list[np.ndarray]:
        rows = block.values
        fine, places = (
            np.frombuffer(b"".join(rows.field(name).to_pylist()), kind).reshape(len(rows), -1)
            for name, kind in (("fine", "u1"), ("places", ">u4"))
        )
        return [rows.field("node").to_numpy(), rows.field("root").to_numpy(), fine, places]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            for bucket, main, outside, block in zip(*(batch.column(c) for c in ("bucket", "main", "outside", "block"))):
                nodes, roots, fine, places = unpacked(block)
                here, main = bucket.as_py() & 0xFFFFFFFF, main.as_py()
                for node, root, mine, my_places in zip(*unpacked(outside)):
                    equal = np.count_nonzero(fine == mine, axis=1)
                    # Two texts outside the main component meet twice.
                    near = np.flatnonzero((equal >= enough) & (roots != root) & ((roots == main) | (nodes > node)))
                    near = near[np.argsort(-equal[near], kind="stable")]
                    certain = near[equal[near] >= sure]
                    _, best = np.unique(roots[certain], return_index=True)
                    open_ones = near[len(certain) :]
                    kept = np.concatenate([certain[best], open_ones[~np.isin(roots[open_ones], roots[certain])]])
                    first_shared = my_places[(places[kept] == my_places).argmax(1)]
                    kept = kept[first_shared == here]
                    found.append((np.full(len(kept), node), nodes[kept], equal[kept]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(f)) for f in zip(*found)], ["a", "b", "equal"])

    return compared


def _similar(least: float):
    """``a, b`` of the pairs whose bags of shingles have a weighted Jaccard similarity of ``least`` or more."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text_a"):
            bags = [shingle_bags(split_words(piece.column(c), FOLDED)) for c in ("text_a", "text_b")]
            row, shingle, weight = (np.concatenate(x) for x in zip(*bags))
            order = np.lexsort((shingle, row))
            row, shingle, weight = row[order], shingle[order], weight[order]
            both = np.flatnonzero((row[1:] == row[:-1]) & (shingle[1:] == shingle[:-1]))
            common = np.bincount(row[both], np.minimum(weight[both], weight[both + 1]), piece.num_rows)
            alike = common >= least * (np.bincount(row, weight, piece.num_rows) - common) - 1e-9
            yield pa.RecordBatch.from_arrays([piece.column(c).filter(pa.array(alike)) for c in ("a", "b")], ["a", "b"])

    return verify


def _between_roots(links: DataFrame, roots: DataFrame) -> DataFrame:
    """``links`` with ``root_a, root_b``, the components of their ends; those within one component are left out."""
    for end in "ab":
        of_end = roots.select(F.col("node").alias(end), F.col("root").alias("_root"))
        links = links.join(of_end, end, "left").withColumn(f"root_{end}", F.coalesce("_root", end)).drop("_root")
    return links.where("root_a <> root_b")


def _joined_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``node, root`` once ``links`` join the components that ``roots`` names."""
    between = _between_roots(links, roots).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    higher = component_roots(between).select(F.col("node").alias("root"), F.col("root").alias("top"))
    moved = roots.join(higher, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    fresh = higher.join(roots, higher["root"] == roots["node"], "left_anti").select(F.col("root").alias("node"), F.col("top").alias("root"))
    return moved.unionByName(fresh).checkpoint()


def text_key(text: str = "text") -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, text_key, class_id, owner_key, class_size`` of every row of ``docs``.

    Rows are in one class when a chain of links joins them.  A link is a
    weighted Jaccard similarity of at least ``least`` between the bags of
    five-word shingles (A-Z as a-z, punctuation left out), checked on the
    whole texts.  ``class_id`` is the smallest ``doc_id`` of the class and
    ``owner_key`` the key of that row's text.

    Equal texts are one text from the start.  Texts that share a bucket, the
    hash of one band of their signatures, are candidates.  Each is compared
    with the leading text of its bucket first: the one that meets most others
    in all of its buckets, as the original of many edited copies does.  Texts
    that this leaves outside the main component of a bucket are then compared
    with all others of the bucket by finer signatures, in blocks of bounded
    size.  Pairs that may be similar are compared by their whole texts: the
    most promising one of each text first, then those that still lie between
    two classes.  So most texts of a large group are settled by a few
    comparisons, no link within a bucket is passed over, and no bucket has to
    fit in a task.

    Null and empty texts are alike; rows may repeat; a null id is never a
    class's smallest unless it is the only one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(rows.mapInArrow(_sign, "doc_id long, text_key binary, buckets array<long>, sketch binary"), "signatures")
    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("owner"), F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies"))
    texts = stored(texts.select(F.monotonically_increasing_id().alias("node"), "*"), "texts")

    placed = texts.select("node", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    met = F.sum("held").over(Window.partitionBy("node"))  # a text has one row for each band
    members = stored(placed.join(shared, "bucket").withColumn("met", met), "buckets")
    wanted = texts.join(members.select("node").distinct(), "node").select("node", "text_key", F.col("owner").alias("doc_id"))
    same_row = rows["text_key"].eqNullSafe(wanted["text_key"]) & rows["doc_id"].eqNullSafe(wanted["doc_id"])
    bodies = stored(rows.join(wanted, same_row).select("node", "text"), "candidates")

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        a, b = (table.select(F.col("node").alias(c), F.col(column).alias(f"{column}_{c}")) for c in "ab")
        return pairs.join(a, "a").join(b, "b").select("a", "b", f"{column}_a", f"{column}_b")

    def links_of(pairs: DataFrame) -> DataFrame:
        return with_both(pairs, bodies, "text").mapInArrow(_similar(least), "a long, b long").checkpoint()

    leaders = members.groupBy("bucket").agg(F.max_by("node", F.struct("met", F.xxhash64("node"))).alias("leader"))
    led = members.join(leaders, "bucket").where("node <> leader")
    led = led.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    roots = component_roots(links_of(with_both(led, texts, "sketch").mapInArrow(_promising(least), "a long, b long"))).checkpoint()

    rooted = members.join(roots, "node", "left").select("bucket", "node", "held", F.coalesce("root", "node").alias("root"))
    parts = rooted.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    apart = parts.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("parts"))
    unsettled = rooted.join(apart.where("parts > 1").drop("parts"), "bucket").checkpoint()
    fine = bodies.join(unsettled.select("node").distinct(), "node").mapInArrow(_sign_finely, "node long, fine binary")
    low_bits = F.expr("unhex(array_join(transform(buckets, b -> right(lpad(hex(b), 16, '0'), 8)), ''))")
    marked = stored(fine.join(texts.select("node", low_bits.alias("places")), "node"), "fine-signatures")

    def blocks(held: DataFrame, name: str) -> DataFrame:
        number = F.pmod(F.xxhash64("node"), F.ceil(F.col("held") / BLOCK))
        members = F.collect_list(F.struct("node", "root", "fine", "places")).alias(name)
        return held.join(marked, "node").groupBy("bucket", "main", number.alias("number")).agg(members).drop("number")

    facing = blocks(unsettled.where("root <> main"), "outside").join(blocks(unsettled, "block").drop("main"), "bucket")
    near = facing.select("bucket", "main", "outside", "block").mapInArrow(_promising_in_blocks(least), "a long, b long, equal long").checkpoint()
    first = near.groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("b"))
    roots = _joined_roots(roots, links_of(first))
    roots = _joined_roots(roots, links_of(_between_roots(near.select("a", "b"), roots).select("a", "b")))

    rooted = texts.join(roots, "node", "left").select("text_key", "owner", "copies", F.coalesce("root", "node").alias("root"))
    classes = rooted.groupBy("root").agg(
        F.min("owner").alias("class_id"),
        F.min_by("text_key", F.struct(F.col("owner").isNull(), "owner", "text_key")).alias("owner_key"),
        F.sum("copies").alias("class_size"),
    )
    keyed = rooted.join(classes, "root").select("text_key", "class_id", "owner_key", "class_size")
    return signed.select("doc_id", "text_key").join(keyed, "text_key").select("doc_id", "text_key", "class_id", "owner_key", "class_size")


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, that of the smallest ``doc_id``."""
    found = near_duplicates(docs, **options)
    owners = found.where(F.col("text_key") == F.col("owner_key")).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    owners = owners.select(_row_key("text_key").alias("_row")).distinct()
    kept = docs.select(_row_key(text_key()).alias("_row"), F.struct(*(f"`{c}`" for c in docs.columns)).alias("row")).join(owners, "_row")
    # Rows that repeat one id and text: any of them, whole.
    return kept.groupBy("_row").agg(F.first("row").alias("row")).select("row.*")


def _row_key(text: Column | str) -> Column:
    """One value, never null, for the id and the text of a row."""
    return F.concat(text, F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")).cast("binary"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one that stays."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("owner_key"))
    return found.select("doc_id", "class_id", "class_size", kept.alias("kept"))
