"""Similarity join of documents on their sets of word shingles, with a token-group matrix.

Two documents are linked when the Jaccard similarity of their sets reaches a threshold.
No link is lost, and no step lists all pairs of a group:

1. Each set's hashed shingles are dealt out by hash, packed in arrays. A shingle that only one
   document has cannot be part of an overlap, so only shared ones go back to their documents,
   rarest first. A document with too few shared shingles for the threshold has no links.
2. Equal sets are one class from here on. Similar classes mostly have the same smallest hash; each
   class is compared with a few leaders among those, and linked if similar. These links
   form groups of similar documents. What they miss is found next.
3. The token-group matrix says which group holds which shingle. A class asks for other groups
   only with its rarest shingles, since a link must show there. It is compared with one member of each
   group found, and groups joined by that are done. For each other group found, the overlap of
   the class with the union of the group's shingles bounds its similarity to every member; only
   groups above the bound are opened and compared member by member.

Odd input: null, empty and blank texts have an empty set and no links; a text of fewer
words than a shingle is one shingle; repeated rows and repeated or null ids are documents of
their own (a component of only null ids has the id null). An empty table gives an empty
result. Only the id and text columns are read, so other columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.word_arrays import inside, mix, run_hashes, slices, word_hashes
from quarry.session import cut_lineage, read_table

SHINGLE_WORDS = 5
PERCENT = 75
#: Text whose shingles are brought together in one task, on average.
BUCKET_BYTES = 24_000_000
#: Hash orders in which the smallest shingle is taken, and leaders for each smallest shingle.
ORDERS = 4
LEADERS = 4
_MASK = np.uint64((1 << 48) - 1)
_DEALT = "bucket int, first long, keys binary, docs binary, row long, id long, n int, digest binary"
_SHARED = "part int, rows binary, keys binary, counts binary, row long, id long, n int, digest binary"
_SETS = "row long, id long, n int, digest binary, others double, tokens array<long>"


def shingle_sets(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of each text in order, and the texts' boundaries among them."""
    hashes, bounds = word_hashes(data, ends, lower=True)
    size = np.diff(bounds)
    starts = inside(bounds, words)
    keys = [run_hashes(hashes, words)[starts] & _MASK] if len(starts) else []
    docs = [np.searchsorted(bounds, starts, "right") - 1]
    for short in range(1, words):
        own = np.flatnonzero(size == short)
        if len(own):
            keys.append(run_hashes(hashes, short)[bounds[own]] & _MASK)
            docs.append(own)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    keys, docs = np.concatenate(keys), np.concatenate(docs)
    order = np.argsort(keys, kind="stable")
    order = order[np.argsort(docs[order].astype(np.uint16 if len(ends) < 65_536 else np.int64), kind="stable")]
    keys, docs = keys[order], docs[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])]
    keys, docs = keys[new], docs[new]
    return keys, np.searchsorted(docs, np.arange(len(ends)))


def _pack(keys: np.ndarray) -> bytes:
    """48-bit numbers in six bytes each."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    six = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, 6)
    wide = np.zeros((len(six), 8), np.uint8)
    wide[:, :6] = six
    return wide.view("<u8").ravel()


def _deal(n_buckets: int, words: int):
    """Pack each slice's shingles by bucket; each document's own facts go along in buckets below 0."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _DEALT.split(", ")]
        for batch in batches:
            rows, ids, texts = batch.columns
            rows = rows.to_numpy()
            for first, data, ends in slices(texts):
                keys, bounds = shingle_sets(data, ends, words)
                n = len(ends) - 1
                digests = [
                    np.array([mix(part).sum(), mix(part ^ _MASK).sum()], np.uint64).tobytes()
                    for part in np.split(keys, bounds[1:-1])
                ]
                own = rows[first : first + n]
                none, blank = pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())
                yield pa.record_batch([
                    pa.array(-1 - own % n_buckets, pa.int32()), none, blank, blank, pa.array(own),
                    ids.slice(first, n), pa.array(np.diff(bounds), pa.int32()), pa.array(digests, pa.binary()),
                ], names=names)
                docs = np.repeat(np.arange(n, dtype=np.uint16), np.diff(bounds))
                bucket = (keys % np.uint64(n_buckets)).astype(np.int32)
                order = np.argsort(bucket.astype(np.uint16) if n_buckets < 65_536 else bucket, kind="stable")
                keys, docs, bucket = keys[order], docs[order], bucket[order]
                used, at = np.unique(bucket, return_index=True)
                cut = [*at.tolist(), len(keys)]
                if len(used):
                    none, blank = pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.binary())
                    yield pa.record_batch([
                        pa.array(used), pa.array(np.full(len(used), own[0])),
                        pa.array([_pack(keys[a:b]) for a, b in zip(cut, cut[1:], strict=False)], pa.binary()),
                        pa.array([docs[a:b].tobytes() for a, b in zip(cut, cut[1:], strict=False)], pa.binary()),
                        none, none, pa.nulls(len(used), pa.int32()), blank,
                    ], names=names)

    return deal


def _share(n_parts: int):
    """Of one bucket, the shingles that several documents have, with their number, by part."""

    def share(table: pa.Table) -> pa.Table:
        schema = pa.schema([
            ("part", pa.int32()), ("rows", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary()),
            ("row", pa.int64()), ("id", pa.int64()), ("n", pa.int32()), ("digest", pa.binary()),
        ])
        bucket = table["bucket"][0].as_py()
        if bucket < 0:
            n = len(table)
            blank = pa.nulls(n, pa.binary())
            facts = [table[c] for c in ("row", "id", "n", "digest")]
            return pa.table([pa.array(np.full(n, -1 - bucket, np.int32)), blank, blank, blank, *facts], schema=schema)
        packed = table["docs"].to_pylist()
        keys = _unpack(table["keys"])
        rows = np.frombuffer(b"".join(packed), np.uint16).astype(np.int64)
        rows += np.repeat(table["first"].to_numpy(), [len(p) // 2 for p in packed])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        count = np.repeat(np.diff(np.r_[start, len(keys)]), np.diff(np.r_[start, len(keys)]))
        shared = count > 1
        keys, rows, count = keys[shared], rows[order][shared], np.minimum(count[shared], 2**16 - 1).astype(np.uint16)
        part = rows % n_parts
        order = np.lexsort((rows, part))  # ascending rows take little room once compressed
        keys, rows, count, part = keys[order], rows[order], count[order], part[order]
        used, at = np.unique(part, return_index=True)
        cut = [*at.tolist(), len(keys)]
        packs = [
            [pack(x[a:b]) for a, b in zip(cut, cut[1:], strict=False)]
            for x, pack in ((rows, np.ndarray.tobytes), (keys, _pack), (count, np.ndarray.tobytes))
        ]
        none = [pa.nulls(len(used), f.type) for f in list(schema)[4:]]
        return pa.table([pa.array(used, pa.int32()), *(pa.array(p, pa.binary()) for p in packs), *none], schema=schema)

    return share


def _gather(percent: int):
    """One row for each document; ``tokens`` only if enough of its shingles are shared, rarest first."""

    def gather(table: pa.Table) -> pa.Table:
        facts = table.filter(pc.is_valid(table["row"]))
        packs = table.filter(pc.is_null(table["row"]))
        read = lambda name, kind: np.frombuffer(b"".join(packs[name].to_pylist()), kind)
        rows, keys, count = read("rows", np.int64), _unpack(packs["keys"]), read("counts", np.uint16)
        order = np.lexsort((keys, count, rows))
        rows, keys = rows[order], keys[order].astype(np.int64)
        total = np.r_[0, np.cumsum(count[order], dtype=np.int64)]
        own, n = facts["row"].to_numpy(), facts["n"].to_numpy()
        a, b = np.searchsorted(rows, own), np.searchsorted(rows, own, "right")
        enough = (100 * (b - a) >= percent * n) & (n > 0)
        tokens = [keys[x:y] if e else None for x, y, e in zip(a, b, enough, strict=True)]
        columns = [facts[c] for c in ("row", "id", "n", "digest")]
        columns += [pa.array((total[b] - total[a]) / np.maximum(n, 1)), pa.array(tokens, pa.list_(pa.int64()))]
        return pa.table(columns, names=["row", "id", "n", "digest", "others", "tokens"])

    return gather


def shared_sets(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """For every row of ``docs``: ``row``, ``id``, ``n`` (set size), ``digest``, and its shared ``tokens``.

    ``others`` is the mean number of documents that have the same shingle.
    """
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_buckets = 1 + n_bytes // BUCKET_BYTES
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col)
    )
    dealt = rows.mapInArrow(_deal(n_buckets, words), _DEALT)
    shared = dealt.groupBy("bucket").applyInArrow(_share(n_buckets), _SHARED)
    return cut_lineage(shared.groupBy("part").applyInArrow(_gather(percent), _SETS))


def _similar_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``row``, ``member``) that reach the similarity, as links ``a``, ``b``."""
    one = classes.select("row", "n", "tokens")
    two = classes.select(F.col("row").alias("member"), F.col("n").alias("m"), F.col("tokens").alias("others"))
    common = F.size(F.array_intersect("tokens", "others"))
    similar = 100 * common >= percent * (F.col("n") + F.col("m") - common)
    found = pairs.join(one, "row").join(two, "member").where(similar)
    return found.select(F.col("row").alias("a"), F.col("member").alias("b"))


def _neighbour_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links of each class to the leaders among those that have the same smallest hash.

    Leaders have the most common shingles, so they are nearest to the others.
    """
    low = lambda order: F.array_min(F.transform("tokens", lambda t: F.xxhash64(t, F.lit(order))))
    keyed = cut_lineage(classes.select("row", (-F.col("others")).alias("rank"), F.explode(F.array(*map(low, range(ORDERS)))).alias("low")))
    place = F.row_number().over(Window.partitionBy("low").orderBy("rank", "row"))
    leaders = keyed.withColumn("k", place).where(F.col("k") <= LEADERS).select("low", F.col("row").alias("leader"))
    pairs = keyed.join(cut_lineage(leaders), "low").where("row <> leader")
    pairs = pairs.select(F.greatest("row", "leader").alias("row"), F.least("row", "leader").alias("member")).distinct()
    return cut_lineage(_similar_pairs(pairs, classes, percent))


def _still_apart(found: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of ``found`` (``row``, ``other``) whose groups ``links`` do not join, directly or over further groups."""
    ends = (groups.select(F.col("row").alias(end), F.col("grp").alias(f"grp_{end}")) for end in ("a", "b"))
    joined = connected_components(links.join(next(ends), "a").join(next(ends), "b"), "grp_a", "grp_b")
    one = joined.select(F.col("vertex").alias("grp"), F.col("component").alias("whole"))
    two = joined.select(F.col("vertex").alias("other"), F.col("component").alias("others_whole"))
    placed = found.join(groups, "row").join(one, "grp", "left").join(two, "other", "left")
    return placed.where(F.coalesce("whole", "grp") != F.coalesce("others_whole", "other")).select("row", "other")


def _group_links(classes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between classes of different groups. ``groups`` has ``row`` and ``grp`` for every class."""
    n = F.col("n")
    unshared = n - F.size("tokens")
    # In any similar pair a token is common that is among so many rarest ones of the larger set,
    # and among the fewer ones that count for the smaller set. Unshared shingles take up places.
    asking = (n - F.ceil(n * percent / 100) + 1 - unshared).cast("int")
    answering = (n - F.ceil(2 * n * percent / (100 + percent)) + 1 - unshared).cast("int")
    rarest = classes.where(asking > 0).select(
        "row", "n", answering.alias("k"), F.size("tokens").alias("c"), F.slice("tokens", F.lit(1), asking).alias("rarest")
    )
    asked = (
        rarest.join(groups, "row").select("row", "grp", "n", "k", "c", F.posexplode("rarest").alias("at", "token"))
        .select("row", "grp", "n", "token", (F.col("c") - F.col("at")).alias("rest"), (F.col("at") < F.col("k")).alias("answers"))
    )
    several = asked.groupBy("token").agg(F.min("grp").alias("a"), F.max("grp").alias("b"), F.max("answers").alias("any"))
    asked = cut_lineage(asked.join(several.where("a < b AND any").select("token"), "token", "left_semi"))
    answers = asked.where("answers")
    matrix = answers.groupBy("token", F.col("grp").alias("other")).agg(
        F.min("n").alias("m"), F.max("n").alias("most"), F.max("rest").alias("others_rest"), F.min("row").alias("member")
    )
    # From the first common shingle on, both sets must have enough left for the overlap.
    fits = (n >= F.col("m")) & ((100 + percent) * F.least("rest", "others_rest") >= percent * (n + F.col("m")))
    other_group = (F.col("other") != F.col("grp")) & (100 * F.col("most") >= percent * n)
    found = cut_lineage(asked.join(matrix, "token").where(fits & other_group).groupBy("row", "other").agg(F.min("member").alias("member")))
    # Only the classes that ask and the groups they ask for are needed from here on.
    involved = found.select("row").unionByName(
        groups.join(found.select(F.col("other").alias("grp")).distinct(), "grp", "left_semi").select("row")
    ).distinct()
    active = cut_lineage(classes.join(involved.join(groups, "row"), "row"))
    # Most groups that are found belong together, and one member that has the token often shows it.
    tried = cut_lineage(_similar_pairs(found.select("row", "member"), active, percent))
    found = cut_lineage(_still_apart(found, tried, active.select("row", "grp")))
    sets = active.select("row", "grp", "n", F.explode("tokens").alias("token"))
    # The overlap with a group's union is at least that with any of its members.
    union = sets.select(F.col("grp").alias("other"), "token").distinct()
    bound = (
        found.join(sets.select("row", "n", "token"), "row").join(union, ["other", "token"])
        .groupBy("row", "other", "n").agg(F.count(F.lit(1)).alias("most"))
    )
    opened = cut_lineage(bound.where(100 * F.col("most") >= percent * F.col("n")).select("row", "other"))
    members = answers.select(
        "token", F.col("grp").alias("other"), F.col("row").alias("member"), F.col("n").alias("m"), F.col("rest").alias("others_rest")
    )
    pairs = asked.join(opened, "row").join(members, ["token", "other"]).where(fits).select("row", "member").distinct()
    return tried.unionByName(_similar_pairs(pairs, active, percent))


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of ``percent`` or
    more similarity, the row's own id included.
    """
    sets = shared_sets(docs, id_col, text_col, words, percent)
    candidates = sets.where(F.col("tokens").isNotNull())
    first = candidates.groupBy("digest", "n").agg(F.min("row").alias("row"))
    classes = cut_lineage(candidates.select("row", "n", "others", "tokens").join(first.select("row"), "row", "left_semi"))
    links = _neighbour_links(classes, percent)
    first = cut_lineage(first)

    def groups(links: DataFrame) -> DataFrame:
        found = connected_components(links, "a", "b").withColumnRenamed("vertex", "row")
        return first.join(found, "row", "left").withColumn("grp", F.coalesce("component", "row")).drop("component")

    links = links.unionByName(_group_links(classes, cut_lineage(groups(links).select("row", "grp")), percent))
    classed = groups(links).drop("row")
    # A document without shared shingles is a group of its own.
    placed = cut_lineage(
        sets.select("row", "id", "n", "digest").join(classed, ["digest", "n"], "left")
        .select("row", "id", "n", F.coalesce("grp", "row").alias("grp"))
    )
    lowest = placed.groupBy("grp").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("k")).where("k > 1")
    return placed.join(lowest, "grp", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of near duplicates that it belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
