"""Exact n-gram Jaccard self-join of documents with parity sketches.

A document is the set of its word n-grams.  Adding an element to a set flips
one bit of its parity sketch, so the Hamming distance of two sketches never
exceeds the number of elements in which the sets differ.  Two sets as similar
as asked for differ in few elements; if their sketches are cut into more
parts than that, at least one part is equal.

1. Per band of set sizes, every part of every sketch is a key, and equal keys
   bring candidates together.
2. In each bucket of a key, the sets are first compared with one hub only.  The
   same sets meet in many buckets and pick the same hub, so even thousands of
   near copies need few comparisons to become one component.
3. Where a bucket still holds several components, its sets are compared across
   components by whole sketches, block by block, and only pairs within the
   distance bound are verified.

Verified links are exact, and no link between components is missed.  Copies
with equal sets count as one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecell.llm import words
from widecell.llm.components import connected_components
from widecell.llm.spans import marked
from widecell.session import checkpoint_root

BLOCK = 2048
BLOCK_ELEMENTS = 4_000_000
_ELEMENT_BITS = 52
_STORED_BYTES = 6
# Of a part key, the receiving partition and this many bytes travel; keys that are equal by chance cost a comparison.
_KEY_BYTES = 5


class SizeBands:
    """Bands of set sizes such that similar sets lie in the same band or in neighbouring ones."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.lows = [1, 2]
        self._extend(1 << 20)

    def _extend(self, size: int) -> None:
        while self.lows[-1] <= size:
            last = self.lows[-1]
            self.lows.append(max(last + 1, (last - 1) * 100 // self.percent + 1))
        highs = np.array(self.lows[1:]) - 1
        # The most elements in which a set of this band and a similar one at least as large can differ.
        self.differ = (100 - self.percent) * highs // self.percent
        self.parts = self.differ + 1 + -(-highs // 50)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        if len(sizes) and sizes.max() >= self.lows[-2]:
            self._extend(int(sizes.max()))
        return np.searchsorted(self.lows, sizes, "right") - 1


class ShingleSets:
    """The distinct word n-grams of a batch of texts as sorted 52-bit elements, ``first[t]:first[t + 1]`` of text t.

    A text with fewer words than ``size`` has its whole word sequence as one element; one without words has none.
    """

    def __init__(self, column: pa.Array, size: int) -> None:
        data, bounds = words.buffer(column)
        found = words.split_words(words.LOWER[data], bounds)
        hashes, counts = found.hashes(), found.counts()
        at = np.flatnonzero(words.windows_inside(found, size))
        text, element = found.text_of()[at], words.window_hashes(hashes, size)[at]
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            text = np.concatenate([text, short])
            element = np.concatenate([element, words.sequence_hashes(hashes, found.first[short], found.first[short + 1])])
        low = np.uint64(_ELEMENT_BITS)
        tagged = np.unique(text.astype(np.uint64) << low | element >> np.uint64(64 - _ELEMENT_BITS))
        self.text = (tagged >> low).astype(np.int64)
        self.elements = tagged & np.uint64((1 << _ELEMENT_BITS) - 1)
        self.sizes = np.bincount(self.text, minlength=len(column))
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(self.elements))])
        total = sums[self.first[1:]] - sums[self.first[:-1]]
        self.names = words.mix(total ^ words.mix(self.sizes.astype(np.uint64))).view(np.int64)


def part_keys(sets: ShingleSets, chosen: np.ndarray, bands: SizeBands) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the sketch parts of the chosen texts, and the text of each key.

    A set gives the keys of its own band, where it meets larger sets, and of the band below, where it meets
    smaller ones.  A part without elements says little and is left out, unless so many parts of the set are empty
    that a similar set might share no other.
    """
    keys, owners = [], []
    own = bands.of(sets.sizes)
    member = np.repeat(chosen, sets.sizes)
    text, element = sets.text[member], sets.elements[member]
    mixed = words.mix(element)
    for band in (own, own - 1):
        inside = (band >= 0)[text]
        parts = np.where(band >= 0, bands.parts[band], 1)
        part = (mixed[inside] >> np.uint64(32)) * parts[text[inside]].astype(np.uint64) >> np.uint64(32)
        order = np.argsort(text[inside].astype(np.uint64) << np.uint64(32) | part)
        owner, part = text[inside][order], part[order]
        begin = np.ones(len(order), dtype=bool)
        begin[1:] = (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])
        first = np.flatnonzero(begin)
        if not len(first):
            continue
        # The parity bits of a part, one for every possible element, are kept as the XOR of its elements' hashes.
        bits = np.bitwise_xor.reduceat(words.mix(mixed[inside][order]), first)
        owner, part = owner[first], part[first]
        filled = np.bincount(owner, minlength=len(chosen))
        sparse = np.flatnonzero(chosen & (band >= 0) & (parts - filled >= parts - np.where(band >= 0, bands.differ[band], 0)))
        for text_index in sparse:
            empty = np.setdiff1d(np.arange(parts[text_index], dtype=np.uint64), part[owner == text_index])
            owner = np.append(owner, np.full(len(empty), text_index))
            part, bits = np.append(part, empty), np.append(bits, np.zeros(len(empty), np.uint64))
        place = band[owner].astype(np.uint64) << np.uint64(32) | part
        keys.append(words.mix(bits ^ words.mix(place + np.uint64(1))))
        owners.append(owner)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def parity_sketch(elements: np.ndarray) -> bytes:
    """One parity bit per element or more, a power of two of bits and 64 at least."""
    bits = max(64, 1 << len(elements).bit_length())
    flipped = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flipped.astype(np.uint8), bitorder="little").tobytes()


def fold(sketch: np.ndarray, length: int) -> np.ndarray:
    """Shorten a sketch by laying its halves on each other; it becomes the sketch that its set has at that length."""
    while len(sketch) > length:
        sketch = sketch[: len(sketch) // 2] ^ sketch[len(sketch) // 2 :]
    return sketch


def shortened(numbers: np.ndarray, size: int) -> np.ndarray:
    """The lowest ``size`` bytes of every number, one row each."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8)[:, :size])


def widened(raw: bytes, size: int) -> np.ndarray:
    """Numbers again from what :func:`shortened` left of them."""
    short = np.frombuffer(raw, np.uint8).reshape(-1, size)
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, :size] = short
    return wide.view(np.uint64).ravel()


def similar_documents(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents that are linked by an n-gram Jaccard similarity of ``percent`` or more, also through others.

    A-Z count as lower case.  Returns one row per input row: the id, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest id that links reach, its own included.  A document with fewer words than
    ``shingle`` has its whole text as one element; a null text, or one without words, has none and is linked with
    nothing.  Rows with equal sets are linked, repeated rows among them; a null id is never the smallest unless all
    are null.  An empty table gives no row, and other columns are ignored.

    Sets are told apart by 64-bit hashes of all their elements.
    """
    checkpoint_root(docs.sparkSession)
    rows = marked(docs, id_column, text_column).drop("row")
    kind = rows.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            sets = ShingleSets(batch.column("text"), shingle)
            yield words.batch(id=batch.column("id"), mark=batch.column("mark"), n_shingles=sets.sizes, name=sets.names)

    members = rows.mapInArrow(describe, f"id {kind}, mark long, n_shingles long, name long").checkpoint()
    hits = _bucket_hits(rows.select("text"), shingle, percent).checkpoint()
    sets = _sets_of(rows, members, hits, shingle).checkpoint()

    found = connected_components(_linked_to_hub(hits.where("name <> hub").select("hub", "name").distinct(), sets, percent))
    # The components found so far are stars already, so joining them takes few rounds.
    stars = found.withColumnsRenamed({"node": "a", "component": "b"})
    joined = stars.unionByName(_linked_across(hits, found, sets, percent))
    labels = connected_components(joined).withColumnRenamed("node", "name")
    told = members.join(labels, "name", "left").select(
        "id", "n_shingles", F.coalesce("component", "name").alias("component")
    )
    filled = told.where("n_shingles > 0")
    lowest = filled.groupBy("component").agg(F.min("id").alias("component_id"))
    grouped = filled.join(lowest, "component").select("id", "n_shingles", "component_id")
    alone = told.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).withColumnRenamed("id", id_column)


def _bucket_hits(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Sets that share a part key with another set: ``(key, name, hub)``.

    The hub is the set that most slices of texts hold, since near copies mostly stem from a much copied text; ties
    take the smallest name.

    Keys travel packed, one row per slice of texts and receiving partition.  A task gives the keys of equal sets
    once per slice.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = SizeBands(percent)
        for batch in words.slices(batches, "text"):
            sets = ShingleSets(batch.column("text"), shingle)
            chosen = np.zeros(batch.num_rows, dtype=bool)
            chosen[np.unique(sets.names, return_index=True)[1]] = True
            keys, owner = part_keys(sets, chosen & (sets.sizes > 0), bands)
            to = (keys >> np.uint64(40)) % np.uint64(partitions)
            order = np.argsort(to.astype(np.uint64) << np.uint64(32) | owner.astype(np.uint64))
            cuts = np.searchsorted(to[order], np.arange(partitions + 1))
            for partition in np.flatnonzero(np.diff(cuts)).tolist():
                part = order[cuts[partition] : cuts[partition + 1]]
                names, counts = np.unique(owner[part], return_counts=True)
                packed = (shortened(keys[part], _KEY_BYTES), sets.names[names], counts.astype(np.uint16 if counts.max() < 1 << 16 else np.int64))
                yield words.batch(
                    partition=pa.array([partition], pa.int32()),
                    **{c: pa.array([a.tobytes()], pa.binary()) for c, a in zip(("keys", "names", "counts"), packed)},
                )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, names = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for row in batch.to_pylist():
                name = np.frombuffer(row["names"], np.int64)
                counts = np.frombuffer(row["counts"], np.uint16 if len(row["counts"]) == 2 * len(name) else np.int64)
                keys.append(widened(row["keys"], _KEY_BYTES) | np.uint64(row["partition"] << 8 * _KEY_BYTES))
                names.append(np.repeat(name, counts))
        key, name = np.concatenate(keys), np.concatenate(names)
        del keys, names
        order = np.argsort(key)
        key = key[order]
        shared = np.zeros(len(key), dtype=bool)
        shared[1:] = key[1:] == key[:-1]
        shared[:-1] |= shared[1:]
        key, name = key[shared], name[order[shared]]
        order = np.lexsort((name, key))
        key, name = key[order], name[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (name[1:] != name[:-1])
        copies = np.diff(np.append(np.flatnonzero(new), len(key)))
        key, name = key[new], name[new]
        order = np.lexsort((name, -copies, key))
        key, name = key[order], name[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        size = np.diff(np.append(first, len(key)))
        hub, several = np.repeat(name[first], size), np.repeat(size > 1, size)
        key, name, hub = key[several].view(np.int64), name[several], hub[several]
        for at in range(0, len(key), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield words.batch(key=key[part], name=name[part], hub=hub[part])

    packed = texts.mapInArrow(pack, "partition int, keys binary, names binary, counts binary")
    return packed.repartitionById(partitions, "partition").mapInArrow(meet, "key long, name long, hub long")


def _sets_of(rows: DataFrame, members: DataFrame, hits: DataFrame, shingle: int) -> DataFrame:
    """The elements and the parity sketch of every set that met another: ``(name, n, elements, sketch)``."""
    met = members.join(hits.select("name").distinct(), "name", "left_semi")
    # One document speaks for all with the same set.
    chosen = met.groupBy("name").agg(F.min(F.struct("id", "mark")).alias("one")).select("one.id", "one.mark")
    same = rows["id"].eqNullSafe(chosen["id"]) & (rows["mark"] == chosen["mark"])
    texts = rows.join(chosen.hint("shuffle_hash"), same, "left_semi").select("text")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows that repeat an id and its text meet in one task, which gives their set once.
        told: set[int] = set()
        for batch in words.slices(batches, "text"):
            sets = ShingleSets(batch.column("text"), shingle)
            stored = sets.elements >> np.uint64(_ELEMENT_BITS - 8 * _STORED_BYTES)
            short, names = shortened(stored, _STORED_BYTES), sets.names.tolist()
            new = [t for t in {name: t for t, name in enumerate(names)}.values() if names[t] not in told]
            told.update(names)
            cuts = [(sets.first[t], sets.first[t + 1]) for t in new]
            yield words.batch(
                name=sets.names[new],
                n=sets.sizes[new],
                elements=pa.array([short[a:b].tobytes() for a, b in cuts], pa.binary()),
                sketch=pa.array([parity_sketch(stored[a:b]) for a, b in cuts], pa.binary()),
            )

    return texts.mapInArrow(spell, "name long, n long, elements binary, sketch binary")


def _linked_to_hub(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of a hub and another set that are similar enough.

    Sketches rule out most pairs.  What is left is compared hub by hub: a task holds the elements of one hub at a
    time, and a hub with many sets is dealt to several tasks.
    """
    sketches = sets.select("name", "n", "sketch")
    hubs = sketches.select(F.col("name").alias("hub"), F.col("n").alias("hub_n"), F.col("sketch").alias("hub_sketch"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, hub_n = (batch.column(c).to_numpy() for c in ("n", "hub_n"))
            both = zip(batch.column("sketch").to_pylist(), batch.column("hub_sketch").to_pylist())
            apart = np.fromiter((distance(*pair) for pair in both), np.int64, batch.num_rows)
            chosen = np.flatnonzero(apart <= most_apart(n, hub_n, percent))
            yield batch.select(["hub", "name"]).take(pa.array(chosen))

    kept = pairs.join(sketches, "name").join(hubs, "hub").mapInArrow(near, "hub long, name long").checkpoint()
    groups = kept.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    rows = kept.join(groups, "hub").select("hub", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int").alias("block"), "name")
    rows = rows.unionByName(groups.select("hub", every_block).withColumn("name", F.col("hub")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64)
        for batch in batches:
            linked = []
            for at, (hub, name) in enumerate(zip(batch.column("hub").to_pylist(), batch.column("name").to_pylist())):
                elements = widened(batch.column("elements")[at].as_py(), _STORED_BYTES)
                if name == hub:
                    held = elements
                elif similar(held, elements, percent):
                    linked.append(at)
            yield batch.select(["hub", "name"]).rename_columns(["a", "b"]).take(pa.array(linked, pa.int64()))

    spelled = rows.join(sets.select("name", "elements"), "name").select("hub", "block", "name", "elements")
    hub_first = ["hub", "block", F.col("name") != F.col("hub")]
    return spelled.repartition("hub", "block").sortWithinPartitions(*hub_first).mapInArrow(compare, "a long, b long")


def distance(one: bytes, other: bytes) -> int:
    """In how many bits two sketches differ, at the length of the shorter one."""
    length = min(len(one), len(other))
    a, b = (fold(np.frombuffer(s, np.uint8), length).view(np.uint64) for s in (one, other))
    return int(np.bitwise_count(a ^ b).sum())


def most_apart(n: np.ndarray, other: np.ndarray | int, percent: int) -> np.ndarray:
    """The most elements in which similar sets of these sizes can differ."""
    return (100 - percent) * np.minimum(n, other) // percent


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets of sorted elements are similar enough."""
    if len(one) > len(other):
        one, other = other, one
    at = np.searchsorted(other, one)
    at[at == len(other)] = 0
    common = int((other[at] == one).sum())
    return 100 * common >= percent * (len(one) + len(other) - common)


def _linked_across(hits: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join the components left by the hubs.

    Pairs with the hub are known already, so buckets of two sets are done, and so are those of one component.  In the
    others, sketches tell which sets have a near partner in another component, first in every bucket, then in the
    first bucket that the two share.  There, and only for these sets, the elements are sent and compared, and a link is
    given only where it joins two components of the bucket.  So no step gives more rows than the buckets have sets.

    Large buckets are cut into blocks, and every two blocks meet in one group, so a group holds about two at most.
    """
    labels = sets.select("name", "n").join(components.withColumnRenamed("node", "name"), "name", "left")
    labelled = hits.join(labels, "name").select("key", "name", "n", F.coalesce("component", "name").alias("component"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_ELEMENTS)).cast("int")
    mixed = (
        labelled.groupBy("key")
        .agg(F.count("*").alias("sets"), F.min("component").alias("low"), F.max("component").alias("high"), blocks.alias("blocks"))
        .where("sets > 2 AND low <> high")
        .select("key", "blocks")
    )
    block = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = (
        labelled.join(mixed, "key")
        .select("key", "name", "component", block.alias("block"), other.alias("other"))
        .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "name", "component")
    )
    group, told = ["key", "i", "j"], ["name", "component", "block"]
    kinds = "key long, i int, j int, name long, component long, block int"

    def open_sets(columns: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for which, rows in _groups(batches, group, [*told, *columns]):
            name, component, block, n, sketches, *rest = rows
            met = [set(b) for b in rest[0]] if rest else []
            has_partner = np.zeros(len(name), dtype=bool)
            for at, partners in _near_partners(component, block, which[1] != which[2], n, sketches, percent):
                if met:
                    partners = [p for p in partners.tolist() if min(met[at] & met[p]) == which[0]]
                if len(partners):
                    has_partner[at] = True
                    has_partner[partners] = True
            chosen = np.flatnonzero(has_partner)
            if len(chosen):
                key, i, j = (np.full(len(chosen), v, t) for v, t in zip(which, (np.int64, np.int32, np.int32)))
                yield words.batch(
                    key=key, i=i, j=j, name=name[chosen], component=component[chosen], block=block[chosen].astype(np.int32)
                )

    def joining_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for which, rows in _groups(batches, group, [*told, "n", "sketch", "elements"]):
            name, component, block, n, sketches, stored = rows
            elements = [widened(e, _STORED_BYTES) for e in stored]
            links = []
            for at, partners in _near_partners(component, block, which[1] != which[2], n, sketches, percent):
                for partner in partners.tolist():
                    if component[at] != component[partner] and similar(elements[at], elements[partner], percent):
                        links.append((name[at], name[partner]))
                        component[component == component[partner]] = component[at]
            if links:
                a, b = np.array(links).T
                yield words.batch(a=a, b=b)

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.repartition(*group).sortWithinPartitions(*group)

    sketches = sets.select("name", "n", "sketch")
    found = gathered(spread.join(sketches, "name")).mapInArrow(partial(open_sets, ["n", "sketch"]), kinds).checkpoint()
    # A set lies in as many buckets as its sketch has parts at most.
    buckets = found.groupBy("name").agg(F.collect_set("key").alias("buckets"))
    again = gathered(found.join(buckets, "name").join(sketches, "name"))
    first = again.mapInArrow(partial(open_sets, ["n", "sketch", "buckets"]), kinds)
    return gathered(first.join(sets, "name")).mapInArrow(joining_links, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str], columns: list[str]) -> Iterator[tuple[tuple, list]]:
    """The rows of each run of equal keys as one array or list per column; numbers become arrays."""
    current: tuple | None = None
    held: list[pa.RecordBatch] = []

    def told() -> tuple[tuple, list]:
        whole = pa.Table.from_batches(held)
        found = (whole.column(c) for c in columns)
        return current, [c.to_numpy().copy() if pa.types.is_integer(c.type) else c.to_pylist() for c in found]

    for batch in batches:
        if not batch.num_rows:
            continue
        places = [batch.column(k).to_numpy() for k in keys]
        new = np.flatnonzero(np.any([p[1:] != p[:-1] for p in places], axis=0)) + 1
        for begin, end in zip([0, *new.tolist()], [*new.tolist(), batch.num_rows]):
            one = tuple(int(p[begin]) for p in places)
            if held and one != current:
                yield told()
                held = []
            current = one
            held.append(batch.slice(begin, end - begin))
    if held:
        yield told()


def _near_partners(
    component: np.ndarray, block: np.ndarray, two_blocks: bool, n: np.ndarray, sketches: list[bytes], percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of a group, the later ones in other components, and in the other block if two meet, whose
    sketches are near enough.  Components may be joined in between."""
    length = min(map(len, sketches))
    sketch = np.stack([fold(np.frombuffer(s, np.uint8), length) for s in sketches]).view(np.uint64)
    apart = block if two_blocks else np.arange(len(n))
    for at in range(len(n) - 1):
        others = at + 1 + np.flatnonzero((component[at + 1 :] != component[at]) & (apart[at + 1 :] != apart[at]))
        if len(others):
            differ = np.bitwise_count(sketch[others] ^ sketch[at]).sum(axis=1, dtype=np.int64)
            near = others[differ <= most_apart(n[others], n[at], percent)]
            if len(near):
                yield at, near
