"""Exact similarity join of texts on their word shingles, by skipping over index lists.

Texts with equal sets form one class.  The sets' first shingles in hash order go
into an index of lists; two sets of high similarity always share one of them.
Large sets are indexed by runs of shingles that follow each other in hash order instead, a
fixed number for each set: a passage that many texts share seldom makes up a whole run.
Lists are ordered by set size, and a set looks only at the block of sizes that
can match it, at places in hash order that leave enough shingles to share, and
at sets whose parity sketch does not rule it out.  A set similar to one already
tied to a class takes over that class's answers: only pairs between different
classes are looked at again.  Near copies meet in many lists, but count only in
the first one that they share.  Candidates are then checked on their whole sets.

Shingles of many texts make long lists.  They are left out for texts that keep
enough other shingles in the index, which any similar text then shares; texts
made up mostly of such shingles are compared through the long lists as well.
Those are cut into blocks by set size, and every two blocks with similar sizes
are compared apart from the others, so that no task holds a whole list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components
from lakeloom.llm.shingles import mix, shingle_sets
from lakeloom.session import ensure_checkpoint_dir, work_dir

LONG_LIST = 50  # sets in a list from which on it is left out where possible
BLOCK = 65_536  # sets in a block of a list
LARGE = 512  # shingles of the larger set from which on two sets meet over runs
RUNS = 96  # runs of a set in the index; similar sets share none of them with a probability below 1e-20
BROADCAST_ROWS = 1_000_000  # keys of 8 bytes that are sent to every executor; beyond that they are shuffled
LEAST = ["least_0", "least_1", "least_2"]  # columns with a set's first lists
_SKETCH = 1024  # bits
_FINE_SKETCH = 16_384  # bits, for sets that fill the short sketch
_FINE_FROM = 1000  # shingles


def _sketch(values: np.ndarray, bits: int = _SKETCH) -> np.ndarray:
    """For each of a number of buckets, whether it gets an odd number of shingles, packed into 64-bit words.

    Sketches of two sets differ in no more bits than the sets do in shingles.
    """
    odd = np.bincount((mix(values) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _runs(values: np.ndarray, threshold: float) -> np.ndarray:
    """Hashes of the set's runs in the index: the least ones, so that similar sets choose the same.

    A run is as long as leaves half of them whole in a set that is just similar.
    """
    length = max(2, int(np.log(0.5) / np.log(threshold))) if threshold < 1 else 2
    hashes = np.zeros(max(0, len(values) - length + 1), dtype=np.uint64)
    for i in range(length):
        hashes = mix(hashes + values[i : i + len(hashes)])
    return np.sort(hashes)[:RUNS].view(np.int64)


def set_table(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """For rows (id, text, text_hash): size, key and sketch of the set, and its first shingles or runs for the index.

    Similar sets lack at most ``1 - threshold`` of each other's shingles; half as many more
    are indexed, so that long lists can be left out.
    """
    prefix_share = 1 - threshold
    spare_share = prefix_share / 2

    def first(s: np.ndarray) -> np.ndarray:
        return s[: int(prefix_share * len(s) + 1e-9) + 2 + int(spare_share * len(s)) if len(s) < LARGE else 0].view(np.int64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                sets = list(shingle_sets(part.column(1), width))
                runs = [_runs(s, threshold) if len(s) >= threshold * LARGE else None for s in sets]
                columns = [
                    part.column(0),
                    part.column(2),
                    pa.array([len(s) for s in sets], pa.int32()),
                    _signed(np.array([mix(s).sum() for s in sets], dtype=np.uint64)),
                    pa.array([first(s) for s in sets], pa.list_(pa.int64())),
                    pa.array(runs, pa.list_(pa.int64())),
                    pa.array([_sketch(s).tobytes() for s in sets], pa.binary()),
                    pa.array([_sketch(s, _FINE_SKETCH) if len(s) >= _FINE_FROM else None for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "text_hash", "n", "key", "first", "runs", "sketch", "fine"])

    kind = texts.schema["id"].dataType.simpleString()
    columns = "text_hash long, n int, key long, first array<long>, runs array<long>, sketch binary, fine array<long>"
    return texts.mapInArrow(describe, f"id {kind}, {columns}")


def _index_lists(sets: DataFrame, prefix_share: float, folder: str) -> DataFrame:
    """Rows (token, sets, key, n, place, sketch) of all lists that hold two sets or more, with the set's least tokens."""
    spark = sets.sparkSession
    entries = sets.select("key", F.posexplode("first").alias("place", "token"), F.lit(False).alias("run"))
    # A run has no place: 0 for all of them rules out no pair.
    runs = sets.select("key", F.lit(0).alias("place"), F.explode("runs").alias("token"), F.lit(True).alias("run"))
    entries = entries.unionByName(runs)
    counts = entries.groupBy("token").agg(F.count("*").alias("sets")).filter("sets > 1")
    entries.join(counts, "token").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    short = entries.filter((F.col("sets") <= LONG_LIST) | F.col("run"))
    long = entries.filter((F.col("sets") > LONG_LIST) & ~F.col("run"))
    # Similar sets share all but `prefix_share` of their first shingles.  Unless the long lists
    # take up what is spare in one of the two sets, they also meet in a short list.
    size = F.size("first") - F.floor(F.col("n") * prefix_share + 1e-9) - 1
    spare = sets.select("key", F.floor(size * (1 - prefix_share)).alias("spare"))
    crowded = long.groupBy("key").agg(F.count("*").alias("long")).join(spare, "key").filter("long >= spare").select("key")
    kept = short.unionByName(long.join(crowded, "key", "left_semi"))
    entries = kept.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("token", "sets", "place"))).alias("entries"))
    least = [F.coalesce(F.get("entries.token", F.lit(i)), F.get("entries.token", F.lit(0))).alias(name) for i, name in enumerate(LEAST)]
    entries = entries.join(sets.select("key", "n", "sketch"), "key").select("key", "n", "sketch", *least, F.explode("entries").alias("entry"))
    return entries.select("entry.token", "entry.sets", "key", "n", "entry.place", "sketch", *LEAST)


def _in_blocks(lists: DataFrame, threshold: float) -> DataFrame:
    """The rows of the lists with columns ``part`` and ``second``, repeated for each part they are compared in.

    A list of up to ``BLOCK`` sets is one part.  Longer ones are cut into blocks of about
    that many sets in order of size, where a hash deals out sets of equal size.  A part is
    one block, or two whose sizes can match; the sets of the larger one are then ``second``.
    """
    whole = lists.filter(F.col("sets") <= BLOCK).drop("sets")
    whole = whole.withColumn("part", F.lit(0).cast("long")).withColumn("second", F.lit(False))
    long = lists.filter(F.col("sets") > BLOCK).drop("sets")
    sizes = long.groupBy("token", "n").agg(F.count("*").alias("equal"))
    smaller = F.sum("equal").over(Window.partitionBy("token").orderBy("n")) - F.col("equal")
    rank = F.col("smaller") + F.pmod(F.xxhash64("key"), F.col("equal"))
    dealt = long.join(sizes.withColumn("smaller", smaller), ["token", "n"]).withColumn("block", F.floor(rank / BLOCK))
    blocks = dealt.groupBy("token", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    low = blocks.select("token", F.col("block").alias("low"), "most")
    high = blocks.select("token", F.col("block").alias("high"), "least")
    match = (F.col("low") <= F.col("high")) & (F.col("least") <= F.floor(F.col("most") / threshold + 1e-9))
    parts = low.join(high, "token").filter(match)
    parts = parts.select("token", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    part = F.shiftleft("low", 32) + F.col("high")
    parts = parts.select("token", "block", part.alias("part"), (F.col("block") > F.col("low")).alias("second"))
    return whole.unionByName(dealt.join(parts, ["token", "block"]).select(*whole.columns))


def _root(parent: dict[int, int], x: int) -> int:
    while (up := parent.get(x, x)) != x:
        parent[x] = parent.get(up, up)
        x = up
    return x


def _pairs_met(lists: DataFrame, threshold: float, tie: bool) -> DataFrame:
    """Pairs of keys that may be similar, from lists whose rows may carry a ``known`` class; some pairs come repeatedly.

    With ``tie``, a pair is left out if earlier pairs of the task tie its classes together already.
    Pairs that are similar by their sketches come first, so that few of those that tie others are refuted.
    """

    def pairs_of(rows: pa.Table, bounds: np.ndarray, parent: dict[int, int], seen: set[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        keys, known = rows["key"].to_numpy(), rows["known"].to_numpy()
        n, place = rows["n"].to_numpy().astype(np.int64), rows["place"].to_numpy().astype(np.int64)
        token, second = rows["token"].to_numpy(), rows["second"].to_numpy()
        least = np.stack([rows[name].to_numpy() for name in LEAST], axis=1)
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint64).reshape(-1, _SKETCH // 64)
        for low, high in bounds:
            if len({_root(parent, x) for x in known[low:high].tolist()}) == 1:
                continue
            unsure: dict[tuple[int, int], tuple[int, int]] = {}
            block = low + np.searchsorted(n[low:high], np.floor(n[low:high] / threshold + 1e-9), side="right")
            # Sets of two blocks are compared across only: each block is a part of its own as well.
            other_block = low + int(np.argmax(second[low:high])) if second[high - 1] else low
            for i in range(low, other_block if second[high - 1] else high - 1):
                begin, end = max(i + 1, other_block), int(block[i - low])
                if end <= begin:
                    continue
                j = np.arange(begin, end)
                shared = np.ceil((n[i] + n[j]) * (threshold / (1 + threshold)) - 1e-9)
                room = np.minimum(place[i], place[j]) + np.minimum(n[i] - place[i], n[j] - place[j])
                j = j[(room >= shared) & (known[j] != known[i])]
                for earlier in least[i][least[i] < token[i]]:  # two sets that share an earlier list meet there
                    j = j[(least[j] != earlier).all(axis=1)]
                apart = np.bitwise_count(sketches[j] ^ sketches[i]).sum(axis=1, dtype=np.int64)
                most = n[i] + n[j] - 2 * np.ceil((n[i] + n[j]) * (threshold / (1 + threshold)) - 1e-9)
                j, apart, most = (x[apart <= most] for x in (j, apart, most))
                # Shingles that fall into one bucket hide each other: about so many differ in truth.
                differing = -_SKETCH / 2 * np.log1p(-np.minimum(2 * apart / _SKETCH, 1 - 1e-9))
                mine, own = int(keys[i]), int(known[i])
                for other, its, sure in zip(keys[j].tolist(), known[j].tolist(), (differing <= most).tolist(), strict=True):
                    if not tie:
                        if (mine, other) not in seen:
                            seen.add((mine, other))
                            yield mine, other
                        continue
                    a, b = _root(parent, own), _root(parent, its)
                    if a != b and sure:
                        parent[max(a, b)] = min(a, b)
                        yield mine, other
                    elif a != b:
                        unsure.setdefault((min(a, b), max(a, b)), (mine, other))
            for (a, b), pair in unsure.items():
                a, b = _root(parent, a), _root(parent, b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    yield pair

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}
        seen: set[tuple[int, int]] = set()
        rest: pa.Table | None = None
        for batch in _with_end(batches):
            rows = rest if batch is None else pa.Table.from_batches([batch])
            if rows is None:
                continue
            if batch is not None and rest is not None:
                rows = pa.concat_tables([rest, rows])
            token, part = rows["token"].to_numpy(), rows["part"].to_numpy()
            cuts = np.flatnonzero((token[1:] != token[:-1]) | (part[1:] != part[:-1])) + 1
            cuts = np.concatenate(([0], cuts, [len(token)]))
            if batch is not None:  # the last list may go on in the next batch
                rest, cuts = rows.slice(int(cuts[-2])), cuts[:-1]
            bounds = np.stack((cuts[:-1], cuts[1:]), axis=1)
            bounds = bounds[bounds[:, 1] - bounds[:, 0] > 1]
            found = np.array(list(pairs_of(rows, bounds, parent, seen)), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    if "known" not in lists.columns:
        lists = lists.withColumn("known", F.col("key"))
    ordered = _in_blocks(lists, threshold).repartition("token", "part").sortWithinPartitions("token", "part", "second", "n", "key")
    return ordered.select("token", "part", "second", "key", "n", "place", "known", "sketch", *LEAST).mapInArrow(search, "a long, b long")


def _candidates(lists: DataFrame, threshold: float, tie: bool) -> DataFrame:
    """Every pair of ``_pairs_met`` once, the smaller key first."""
    found = _pairs_met(lists, threshold, tie)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _may_be_similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs with column ``possible``: false where the fine sketches differ in too many bits."""
    left, right = (sets.select(F.col("key").alias(c), F.col("n").alias(f"n_{c}"), F.col("fine").alias(f"fine_{c}")) for c in "ab")
    total = F.col("n_a") + F.col("n_b")
    differing = F.aggregate(
        F.zip_with("fine_a", "fine_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda seen, x: seen + x
    )
    possible = differing <= total - 2 * F.ceil(total * (threshold / (1 + threshold)) - 1e-9)
    return pairs.join(left, "a").join(right, "b").select("a", "b", F.coalesce(possible, F.lit(True)).alias("possible"))


def _checked(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs with column ``similar``, from the whole sets of their texts."""
    pairs = _may_be_similar(pairs, sets, threshold).checkpoint()
    open_pairs = pairs.filter("possible").select("a", "b")
    keys = open_pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = sets.select("key", "text_hash").join(keys, "key", "left_semi").select("text_hash").distinct().checkpoint()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted.hint("shuffle_hash")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found = list(shingle_sets(batch.column(0).slice(start, 500), width))
                key = _signed(np.array([mix(s).sum() for s in found], dtype=np.uint64))
                whole = pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([key, whole], names=["key", "whole"])

    whole = texts.join(wanted, "text_hash", "left_semi").select("text")
    whole = whole.mapInArrow(describe, "key long, whole array<long>").dropDuplicates(["key"])
    left, right = (whole.select(F.col("key").alias(c), F.col("whole").alias(f"set_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    total = (F.size("set_a") + F.size("set_b")).alias("total")
    both = open_pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("shared"), total)
    # Compared in whole numbers: a threshold of 0.9 means 1000 * shared >= 900 * union.
    similar = 1000 * F.col("shared") >= round(1000 * threshold) * (F.col("total") - F.col("shared"))
    refuted = pairs.filter("NOT possible").select("a", "b", F.lit(False).alias("similar"))
    return both.select("a", "b", similar.alias("similar")).unionAll(refuted)


def link_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents link if the Jaccard similarity of their sets of ``width``-word
    shingles reaches ``threshold`` (in thousandths).  The component is named by the
    smallest id reachable over links.  A text that is NULL or has no words has an
    empty set and links with nothing.  Rows without an id take part; their
    component has the smallest id in it, or NULL.  Equal rows share a component.
    Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "similar-texts")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    # A similar set lacks at most this share of a set's shingles.
    prefix_share = 1 - threshold
    set_table(texts, width, threshold).write.parquet(f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")
    # Smaller sets are similar to equal ones only.
    fewest = threshold / (1 - threshold) - 1e-6 if threshold < 1 else float("inf")
    sets = described.filter(F.col("n") >= fewest).dropDuplicates(["key"])
    _index_lists(sets, prefix_share, folder).write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    checked = _checked(_candidates(lists, threshold, tie=True).checkpoint(), sets, texts.select("text", "text_hash"), width, threshold)
    checked = checked.checkpoint()
    similar = checked.filter("similar")
    roots = connected_components(similar)
    if checked.filter("NOT similar").limit(1).count():
        # A refuted pair may have stood in for others: look at all pairs between the classes found so far.
        # Only sets that were in a pair themselves can have been left out of another one.
        classes = roots.select(F.col("node").alias("key"), "root")
        paired = checked.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        paired = paired.join(classes, "key", "left").select("key", F.coalesce("root", "key").alias("known"))
        open_lists = lists.join(paired, "key")
        pairs = _candidates(open_lists, threshold, tie=False).join(checked, ["a", "b"], "left_anti").checkpoint()
        more = _checked(pairs, sets, texts.select("text", "text_hash"), width, threshold).filter("similar")
        roots = connected_components(similar.select("a", "b").unionAll(more.select("a", "b")))
    classes = roots.select(F.col("node").alias("key"), "root")
    named = described.select("id", "n", "key").join(classes, "key", "left").withColumn("class", F.coalesce("root", "key"))
    names = named.filter("n > 0").groupBy("class").agg(F.min("id").alias("component"))
    result = named.join(names, "class", "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"))


def keep_one_of_each(docs: DataFrame, text_col: str = "text", width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of similar ones, columns unchanged.

    The row with the longest text stays; among equally long texts, a hash of the
    text decides.  Of rows with equal texts, any one stays.  Texts that are NULL or
    have no words are similar to nothing and stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rank = F.struct((-F.length(text)).alias("size"), F.xxhash64(text).alias("hash"))
    groups = link_similar(docs.select(rank.alias("id"), text.alias("text")), "id", "text", width, threshold)
    # Components are named by their least id, which is that of the longest text.
    extra = groups.filter("n_shingles > 0").groupBy("id", "component_id").agg(F.count("*").alias("copies"))
    extra = extra.filter("copies > 1 OR id <> component_id").select("id.hash", (F.col("id") == F.col("component_id")).alias("stays"))
    extra = extra.checkpoint()
    extra = F.broadcast(extra) if extra.count() <= BROADCAST_ROWS else extra.hint("shuffle_hash")
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("hash")).join(extra, "hash", "left")
    alone = packed.filter("stays IS NULL").select("row.*")
    copied = packed.filter("stays").dropDuplicates(["hash"]).select("row.*")
    return alone.unionAll(copied)
