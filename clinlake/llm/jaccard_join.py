"""Documents joined by the Jaccard similarity of their word shingles, with runs of sorted hashes.

Two sets of similarity ``s`` or more differ in a bounded number of shingles.  Sort the hashes of
both: each shingle that only one set has breaks few runs of neighbours, so the sets still have a
run of three in common, and have one near the start.  Those first runs are a set's signatures.
Sets that share a signature are then compared exactly, so the result has every link and no other.

Most sets that meet are not similar.  A short profile of each set rules most of those pairs out,
so that only the texts of the others are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions import bitfilter
from clinlake.llm import graph
from clinlake.llm.tasks import map_arrow
from clinlake.llm.words import distinct_per_row, mix, shingle_hashes, text_slices, word_hashes
from clinlake.session import materialize

WORDS = 5
PERCENT = 80
_RUN = 3  # neighbouring hashes that make a signature
_BLOCK = 1000  # documents that are held together when looking for more links
_BLOCK_SHINGLES = 4_000_000  # and shingles
_SEEN = 1 << 18  # set keys that a task remembers, to emit the signatures of copies once


def set_keys(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Two 64-bit keys per row that are equal for equal sets."""
    keys = np.zeros((n_rows, 2), np.uint64)
    np.add.at(keys[:, 0], rows, mix(values + np.uint64(1)))
    np.add.at(keys[:, 1], rows, mix(values ^ np.uint64(0x5555555555555555)))
    return keys


def signatures(values: np.ndarray, rows: np.ndarray, n_rows: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each row's set of distinct shingle hashes, and the row of each signature.

    Let a set of n hashes have u that a similar one lacks, which has v others.  Each of the u + v
    breaks ``run - 1`` of the common runs at most, so one of the first (u + v) * (run - 1) + 1 is
    whole, and u hashes at most come before it besides common ones.  No similar set makes that
    more than run * n * (1 - s) + 1 runs.  The last hash is followed by the first.

    Sets so small that similar means equal get none: :func:`set_keys` joins them.
    """
    values, rows = distinct_per_row(values, rows)
    sizes = np.bincount(rows, minlength=n_rows)
    run = min(_RUN, 1 + (percent - 1) // max(1, 100 - percent))  # shorter where too few shingles are common
    counts = np.minimum(sizes, run * sizes * (100 - percent) // 100 + 1)
    counts[sizes * (100 - percent) < percent] = 0
    of_row = np.repeat(np.arange(n_rows), counts)
    start = np.arange(len(of_row)) - (np.cumsum(counts) - counts)[of_row]
    first, size = (np.cumsum(sizes) - sizes)[of_row], sizes[of_row]
    found = np.zeros(len(of_row), np.uint64)
    for k in range(run):
        found = mix(found + values[first + (start + k) % size])
    return found >> np.uint64(16), of_row  # 48 bits: shorter to shuffle, and equal by chance too seldom to matter


def _sets(part: pa.RecordBatch, words: int, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_row(*shingle_hashes(*word_hashes(part.column(column)), words))


def _key_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        values, rows = _sets(part, words)
        keys = set_keys(values, rows, part.num_rows).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(np.bincount(rows, minlength=part.num_rows)),
             pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy())], ["id", "n_shingles", "key1", "key2"])


def _signature_rows(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    seen: set[bytes] = set()
    for part in text_slices(batches, "text"):
        values, rows = _sets(part, words)
        keys = set_keys(values, rows, part.num_rows)
        new = np.zeros(part.num_rows, bool)
        for i, key in enumerate(map(bytes, keys)):
            if key not in seen:
                new[i] = True
                seen.add(key)
        if len(seen) > _SEEN:
            seen.clear()
        keep = new[rows]
        found, of_row = signatures(values[keep], rows[keep], part.num_rows, percent)
        ids = part.column("id").to_numpy(zero_copy_only=False)
        for k in range(0, len(found), 1 << 18):
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[k:k + (1 << 18)].view(np.int64)), pa.array(ids[of_row[k:k + (1 << 18)]])],
                ["signature", "id"])


def _similar_pairs(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for wide in text_slices(batches, "text_a"):
        for part in text_slices(iter([wide]), "text_b"):
            n = part.num_rows
            sets = [_sets(part, words, c) for c in ("text_a", "text_b")]
            sizes = sum(np.bincount(rows, minlength=n) for _, rows in sets)
            union = np.bincount(distinct_per_row(*(np.concatenate(x) for x in zip(*sets)))[1], minlength=n)
            similar = (100 * (sizes - union) >= percent * union) & (union > 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("a"), part.column("b"), pa.array(similar)], ["a", "b", "similar"])


def _profile(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """How many of each row's shingles fall in each of 256 parts of the domain, up to 255."""
    counts = np.zeros((n_rows, 256), np.int64)
    np.add.at(counts, (rows, (mix(values) >> np.uint64(56)).astype(np.int64)), 1)
    return np.minimum(counts, 255)


def _profile_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size and profile of each text's shingle set."""
    for part in text_slices(batches, "text"):
        values, rows = _sets(part, words)
        profiles = [x.tobytes() for x in _profile(values, rows, part.num_rows).astype(np.uint8)]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(np.bincount(rows, minlength=part.num_rows)), pa.array(profiles, pa.binary())],
            ["node", "size", "profile"])


def _profiles(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16)


def _possible_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs that may be similar: the profiles of two sets differ by no more than the sets do."""
    for part in batches:
        differ = np.abs(_profiles(part.column("profile_a")) - _profiles(part.column("profile_b"))).sum(1, dtype=np.int64)
        total = part.column("size_a").to_numpy() + part.column("size_b").to_numpy()
        yield part.select(["a", "b"]).filter(pa.array(differ * (100 + percent) <= total * (100 - percent)))


def _deal(members: DataFrame) -> DataFrame:
    """Deal the members of each group (a, node, component, size) to blocks in which all pairs meet.

    Only pairs from different components count.  So each pair has a side outside the group's main
    component: those members, often few, go to every block, the others to one.  A block is small
    in rows and in shingles, and groups with a single component are left out.
    """
    parts = members.groupBy("a", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    groups = parts.groupBy("a").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"),
                                    F.sum("n").alias("n"), F.sum("size").alias("size"), F.max("n").alias("most"),
                                    F.max_by("size", F.struct("n", "component")).alias("most_size")).filter("parts > 1")

    def blocks(n: str, size: str) -> Column:
        return F.ceil(F.greatest(F.expr(n) / _BLOCK, F.expr(size) / _BLOCK_SHINGLES, F.lit(1))).cast("int")

    groups = groups.select("a", "main", blocks("n", "size").alias("all"), blocks("n - most", "size - most_size").alias("few"))
    own, apart = F.xxhash64("node"), F.col("component") != F.col("main")
    left = F.transform(F.sequence(F.lit(0), F.col("few") - 1), lambda k: F.struct(
        F.lit(True).alias("left"), F.pmod(own, "all").cast("int").alias("lo"), k.alias("hi")))
    right = F.transform(F.sequence(F.lit(0), F.col("all") - 1), lambda k: F.struct(
        F.lit(False).alias("left"), k.alias("lo"), F.pmod(own, "few").cast("int").alias("hi")))
    return (members.drop("size").join(groups, "a").withColumn("apart", apart)
            .withColumn("to", F.explode(F.when(apart, F.concat(left, right)).otherwise(left)))
            .select("a", "to.lo", "to.hi", "to.left", "apart", "node", "component"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block in turn, from batches sorted by block."""
    waiting: list[pa.Table] = []
    for batch in batches:
        rows = pa.concat_tables([*waiting, pa.Table.from_batches([batch])])
        keys = np.stack([rows.column(c).to_numpy() for c in ("a", "lo", "hi")], 1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield rows.slice(start, end - start)
        waiting = [rows.slice(cuts[-1] if len(cuts) else 0)]
    yield from (rows for rows in waiting if rows.num_rows)


def _candidates(rows: pa.Table, size: np.ndarray, profiles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For rows of one side those of the other, in another component, that may be similar.

    The profiles of two sets differ by no more than the sets do, so no similar pair is left out.
    """
    left, apart, node, component = (
        rows.column(c).to_numpy(zero_copy_only=False) for c in ("left", "apart", "node", "component"))
    right = np.flatnonzero(~left)
    others, other_node, other_component, other_size = profiles[right], node[right], component[right], size[right]
    for i in np.flatnonzero(left):
        total = other_size + size[i]
        fits = (other_component != component[i]) & (np.abs(other_size - size[i]) * (100 + percent) <= total * (100 - percent))
        if apart[i]:
            fits &= other_node > node[i]  # two of the few meet twice
        at = np.flatnonzero(fits)
        differ = np.abs(others[at] - profiles[i]).sum(1, dtype=np.int64)
        at = at[differ * (100 + percent) <= total[at] * (100 - percent)]
        if len(at):
            yield int(i), right[at]


def _possible_members(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Members of a block that may be similar to one of another component."""
    for rows in _blocks(batches):
        found = np.zeros(rows.num_rows, bool)
        for i, others in _candidates(rows, rows.column("size").to_numpy(), _profiles(rows.column("profile")), percent):
            found[i] = found[others] = True
        kept = rows.select(["a", "node", "component", "size"]).filter(pa.array(found))
        yield from kept.combine_chunks().to_batches()


def _block_links(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links between components of a block: one fewer than components that they join, at most."""
    for rows in _blocks(batches):
        sets, profiles = [], []
        for part in text_slices(iter(rows.to_batches()), "text"):
            values, of_row = _sets(part, words)
            sets += np.split(values, np.cumsum(np.bincount(of_row, minlength=part.num_rows))[:-1])
            profiles.append(_profile(values, of_row, part.num_rows).astype(np.int16))
        sizes, profiles = np.array([len(x) for x in sets]), np.concatenate(profiles)
        node, component = rows.column("node").to_numpy(), rows.column("component").to_pylist()
        joined = {c: c for c in component}

        def root(c: int) -> int:
            while joined[c] != c:
                joined[c] = c = joined[joined[c]]
            return c

        links = []
        for i, others in _candidates(rows, sizes, profiles, percent):
            for j in others:
                x, y = root(component[i]), root(component[j])
                if x != y:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                        joined[x] = y
                        links.append((node[i], node[j]))
        if links:
            a, b = np.array(links, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a.copy()), pa.array(b.copy())], ["a", "b"])


def compare(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows (a, b, similar): the exact answer for each pair of ids."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return map_arrow(both, _similar_pairs, "a long, b long, similar boolean", words=words, percent=percent)


def set_profiles(texts: DataFrame, words: int) -> DataFrame:
    """Rows (node, size, profile) of the shingle sets of texts (id, text)."""
    return materialize(map_arrow(texts, _profile_rows, "node long, size long, profile binary", words=words), "profiles")


def possible_pairs(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs of ids (a, b) whose profiles don't rule the similarity out."""
    for side in "ab":
        pairs = pairs.join(profiles.toDF(side, f"size_{side}", f"profile_{side}"), side)
    return materialize(map_arrow(pairs, _possible_pairs, "a long, b long", percent=percent).distinct(), "possible-pairs")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by a similarity of at least ``percent`` hundredths.

    Returns (id, n_shingles, component_id), one row per row of ``docs`` that has an id:
    ``component_id`` is the smallest id that links reach.  Documents without words (null, empty
    or blank text) have no shingles and are linked with nothing.  Rows that repeat an id are
    linked with what any of them is similar to.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    keys = materialize(map_arrow(docs, _key_rows,
                                       "id long, n_shingles long, key1 long, key2 long", words=words), "shingle-sets")
    # Equal sets are one node from here on, so a group of copies costs what one document does.
    firsts = keys.filter("n_shingles > 0").groupBy("key1", "key2").agg(F.min("id").alias("node"), F.count("*").alias("n"))
    copies = materialize(keys.join(firsts.filter("n > 1"), ["key1", "key2"]).select("id", "node"), "copies")

    found = map_arrow(docs, _signature_rows, "signature long, id long",
                      words=words, percent=percent).filter("signature is not null").repartition("signature")
    # Signatures with equal members are one.  Sums of half hashes can't overflow, and unlike an
    # exclusive or they don't lose an id that is there twice.
    hashed = F.xxhash64("id")
    who = [F.sum(half).alias(f"who{k}") for k, half in enumerate((hashed.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(hashed, 32)))]
    shared = (found.groupBy("signature")
              .agg(F.min("id").alias("lo"), F.max("id").alias("hi"), *who)
              .filter("lo < hi").groupBy("lo", "hi", "who0", "who1").agg(F.min("signature").alias("signature")))
    members = materialize(  # an inner join, which reads the shuffled signatures again instead of making them anew
        found.join(shared.select("signature"), "signature").join(copies, "id", "left").select("signature", F.coalesce("node", "id").alias("node")).distinct(),
        "signature-members")

    # Most members are similar to their group's smallest node; compare with that one first.
    anchors = members.groupBy("signature").agg(F.min("node").alias("a"), F.count("*").alias("n")).filter("n > 1")
    first_pairs = materialize(members.withColumnRenamed("node", "b").join(anchors, "signature")
                              .filter("a < b").select("a", "b").distinct(), "pairs")
    wanted = bitfilter.key_filter(members.select("node"), "node")
    texts = materialize(bitfilter.with_possible(docs, F.xxhash64("id"), wanted, "_possible")
                        .filter("_possible").select("id", "text"), "texts")
    profiles = set_profiles(texts, words)
    first = materialize(compare(possible_pairs(first_pairs, profiles, percent), texts, words, percent), "compared")
    reached = graph.components(first.filter("similar"))

    # Two other members of a signature both met its smallest node: look for links among those.
    # Profiles of the sets tell who may have one; only their texts are then compared.
    met = first_pairs.union(first_pairs.select("a", "a").distinct()).toDF("a", "node")
    met = materialize(met.join(reached, "node", "left").select(
        "a", "node", F.coalesce("component", "node").alias("component"), F.lit(0).cast("long").alias("size")), "labelled")

    def in_blocks(members: DataFrame, content: DataFrame) -> DataFrame:
        return _deal(members).join(content, "node").repartition("a", "lo", "hi").sortWithinPartitions("a", "lo", "hi")

    possible = materialize(map_arrow(in_blocks(met, profiles), _possible_members, "a long, node long, component long, size long",
                                     percent=percent).distinct(), "possible")
    second = map_arrow(in_blocks(possible, texts.withColumnRenamed("id", "node")), _block_links, "a long, b long",
                       words=words, percent=percent)
    links = first.filter("similar").select("a", "b").union(second)
    reached = graph.components(links)

    nodes = keys.select("id", "n_shingles", "key1", "key2").join(firsts, ["key1", "key2"], "left")
    return (nodes.withColumn("node", F.coalesce("node", "id")).join(reached, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "node").alias("component_id")))


def without_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, without those linked to one of a smaller id.

    Only rows that may have to go are joined with the list of those that do.
    """
    groups = similar_groups(docs, words, percent, id_col, text_col)
    gone = materialize(groups.filter(F.col("component_id") != F.col(id_col)).select(id_col).distinct(), "similar")
    flagged = bitfilter.with_possible(docs, F.xxhash64(F.col(id_col).cast("long")), bitfilter.key_filter(gone, id_col), "_possible")
    stays = flagged.filter("_possible").join(gone, id_col, "left_anti")
    return flagged.filter("not _possible").unionByName(stays).select(*[f"`{c}`" for c in docs.columns])
