"""Near-duplicate documents: MinHash bands propose, full shingle sets decide, components group.

1. Every text becomes a set of word shingles, many universal-hash minima of
   the set, and one number per band of minima.
2. Texts with equal sets form one class, whose smallest id stands for all.
3. In every band bucket each member is paired with the bucket's smallest id.
   Pairs whose minima agree often enough are confirmed on the full sets.
4. Buckets that still hold several components are searched whole: each member
   outside the bucket's main component is compared with all members of other
   components. Large buckets are cut into blocks, so no task holds a group.
5. Components come from alternating large-star and small-star passes.

Only links that join two components leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import in_small_batches
from tidemark.llm.components import connected_components
from tidemark.llm.shingles import mixed, shingle_set
from tidemark.session import cut_lineage

BANDS, ROWS = 24, 5        # misses a pair of similarity 0.8 once in 13,000
BLOCK = 1000               # documents of one bucket compared in one task
TASK_SHINGLES = 1_000_000  # shingles compared in one task, unless one group holds more
TASK_PLACES = 20_000       # sketches compared in one task, unless one group holds more
SENT_BYTES = 4_000_000     # shingle sets handed over at a time
SMALL_IDS = 1_000_000      # ids (8 bytes each) that may be broadcast to thin out the texts

_SKETCH = "doc_id long, n_shingles long, digest binary, minima binary, bands array<long>"
_PLACE = {"doc_id": "long", "digest": "binary", "n_shingles": "long", "pair_group": "long", "part": "long", "seeks": "boolean"}
_SET = "task long, pair_group long, part long, seeks boolean, shingles binary"


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20240).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint64).astype(np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def minima_of(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each universal hash function."""
    factor, shift = _multipliers()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factor), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        hashed = factor[:, None] * short[None, at : at + 4096] + shift[:, None]
        lowest = np.minimum(lowest, hashed.min(axis=1))
    return lowest


def _sketches(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch["text"]]
            minima = np.array([minima_of(s) for s in sets], np.uint32).reshape(len(sets), BANDS, ROWS)
            bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sets), 1))
            for row in range(ROWS):
                bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + minima[:, :, row])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "minima": [m.astype(np.uint8).tobytes() for m in minima],
                "bands": list(bands.view(np.int64)),
            })
    return run


def _least_agreement(percent: int) -> float:
    """Four standard deviations below the wanted similarity, so that chance drops no true pair."""
    return percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / (BANDS * ROWS)) ** 0.5


def _agreement():
    """The share of equal minima of two sketches, kept as one byte each."""
    @F.pandas_udf("double")
    def share(left: pd.Series, right: pd.Series) -> pd.Series:
        a = np.frombuffer(b"".join(left), np.uint8).reshape(len(left), -1)
        b = np.frombuffer(b"".join(right), np.uint8).reshape(len(right), -1)
        return pd.Series((a == b).mean(axis=1)) if len(left) else pd.Series([], dtype=float)
    return share


def _links_in(parts: np.ndarray, seeks: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links of the seeking rows to rows of other parts that join parts not yet joined here."""
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = codes.astype(np.int32)
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    root = {int(p): int(p) for p in parts}

    def find(p: int) -> int:
        while root[p] != p:
            root[p] = root[root[p]]
            p = root[p]
        return p

    marked, found = np.zeros(codes.max() + 1, bool), []
    for x in np.flatnonzero(seeks):
        own = codes[starts[x] : starts[x] + sizes[x]]
        marked[own] = True
        common = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = False
        for y in np.flatnonzero(100 * common >= percent * (sizes[x] + sizes - common)):
            a, b = find(int(parts[x])), find(int(parts[y]))
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((int(parts[x]), int(parts[y])))
    return found


def _confirmed(texts: DataFrame, places: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between parts, decided on full sets.

    ``places`` says for each document id in which groups it takes part:
    ``pair_group``, its ``part`` and whether it ``seeks`` partners there.
    """
    places = cut_lineage(places.groupBy("doc_id", "digest", "n_shingles").agg(
        F.collect_list(F.struct("pair_group", "part", "seeks")).alias("places")))
    ids, shingles = places.agg(F.count("*"), F.coalesce(F.sum(F.size("places") * F.col("n_shingles")), F.lit(0))).first()
    tasks = max(1, shingles // TASK_SHINGLES)
    if ids <= SMALL_IDS:
        texts = texts.join(F.broadcast(places.select("doc_id")), "doc_id", "left_semi")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, out, held = ["task", "pair_group", "part", "seeks", "shingles"], [], 0
        for batch in batches:
            for text, digest, own in zip(batch["text"], batch["digest"], batch["places"]):
                blob = shingle_set(text, size).tobytes()
                if xxhash.xxh3_128_digest(blob) != digest:  # an id may name several texts
                    continue
                for p in own:
                    task = int(mixed(np.array([p["pair_group"]], np.int64).view(np.uint64))[0] % np.uint64(tasks))
                    out.append((task, p["pair_group"], p["part"], p["seeks"], blob))
                    held += len(blob) + 50
                    if held > SENT_BYTES:
                        yield pd.DataFrame(out, columns=columns)
                        out, held = [], 0
        yield pd.DataFrame(out, columns=columns)

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["pair_group", "part", "seeks"], kind="stable")
        keys = group["pair_group"].to_numpy()
        cuts = np.flatnonzero(np.diff(keys)) + 1
        parts, seeks = group["part"].to_numpy(), group["seeks"].to_numpy(bool)
        found = []
        for low, high in zip([0, *cuts], [*cuts, len(keys)]):
            own = [np.frombuffer(s, np.uint64) for s in group["shingles"].iloc[low:high]]
            found += _links_in(parts[low:high], seeks[low:high], own, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (texts.join(places, "doc_id").select("text", "digest", "places").mapInPandas(sets, _SET)
            .groupBy("task").applyInPandas(links, "a long, b long"))


def _leader_places(reps: DataFrame, percent: int) -> DataFrame:
    """Each member of a band bucket beside the bucket's smallest id, where sizes and minima allow a link."""
    buckets = reps.select("doc_id", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    # The more members a leader's bucket has, the more groups they are spread over, so none grows with the data.
    pairs = (buckets.join(leaders, "band").filter("doc_id != leader").groupBy("doc_id", "leader")
             .agg(F.ceil(F.max("n") / BLOCK).alias("groups")))
    mine = reps.select("doc_id", "digest", "n_shingles", "minima")
    theirs = mine.toDF("leader", "leader_digest", "leader_shingles", "leader_minima")
    near = cut_lineage(
        pairs.join(mine, "doc_id").join(theirs, "leader")
        .filter(100 * F.least("n_shingles", "leader_shingles") >= percent * F.greatest("n_shingles", "leader_shingles"))
        .filter(_agreement()("minima", "leader_minima") >= _least_agreement(percent))
        .select("doc_id", "digest", "n_shingles", "leader", "leader_digest", "leader_shingles",
                F.xxhash64("leader", F.pmod(F.xxhash64("doc_id"), "groups")).alias("pair_group")))
    return near.select("doc_id", "digest", "n_shingles", "pair_group", F.col("doc_id").alias("part"), F.lit(False).alias("seeks")).union(
        near.select("leader", "leader_digest", "leader_shingles", "pair_group", "leader", F.lit(True)).distinct())


def _with_likely_partner(placed: DataFrame, tasks: int, percent: int) -> DataFrame:
    """Rows of each group that may link with a row of another part, as far as sizes and minima tell."""
    least = int(np.ceil(_least_agreement(percent) * BANDS * ROWS))

    def likely(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pair_group", kind="stable")
        minima = np.frombuffer(b"".join(rows["minima"]), np.uint8).reshape(len(rows), -1)
        sizes, parts = rows["n_shingles"].to_numpy(), rows["part"].to_numpy()
        ends = np.searchsorted(rows["pair_group"], rows["pair_group"], "right")
        starts = np.searchsorted(rows["pair_group"], rows["pair_group"], "left")
        kept = np.zeros(len(rows), bool)
        for x in np.flatnonzero(rows["seeks"].to_numpy(bool)):
            own = slice(starts[x], ends[x])
            near = (parts[own] != parts[x]) & (100 * np.minimum(sizes[own], sizes[x]) >= percent * np.maximum(sizes[own], sizes[x]))
            near = starts[x] + np.flatnonzero(near)
            near = near[(minima[near] == minima[x]).sum(axis=1) >= least]
            kept[near] = True
            kept[x] |= len(near) > 0
        return rows.loc[kept, [*_PLACE]]

    return (placed.groupBy(F.pmod(F.xxhash64("pair_group"), F.lit(tasks)))
            .applyInPandas(likely, ", ".join(f"{name} {kind}" for name, kind in _PLACE.items())))


def _open_places(reps: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """The members of band buckets that still hold several components, in blocks to compare."""
    members = (reps.select("doc_id", F.explode("bands").alias("band"))
               .join(labels.toDF("doc_id", "component"), "doc_id", "left")
               .withColumn("part", F.coalesce("component", "doc_id")))
    parts = members.groupBy("band", "part").agg(F.count("*").alias("n"))
    open_buckets = (parts.groupBy("band")
                    .agg(F.sum("n").alias("members"), F.count("*").alias("parts"),
                         F.max(F.col("n")).alias("most"))
                    .filter("members > 2 and parts > 1"))
    main = (parts.join(open_buckets, "band").filter("n = most")
            .groupBy("band", "members", "most").agg(F.min("part").alias("main"))
            .withColumn("blocks", F.ceil(F.col("members") / BLOCK))
            .withColumn("seeking_blocks", F.ceil((F.col("members") - F.col("most")) / BLOCK)))
    placed = members.join(main, "band").select(
        "doc_id", "part", "band", "main", "blocks", "seeking_blocks",
        F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"),
        F.pmod(F.xxhash64("doc_id"), "seeking_blocks").alias("seeking_block"))
    still = placed.select("doc_id", "part", "band", "block",
                          F.explode(F.sequence(F.lit(0), F.col("seeking_blocks") - 1)).alias("seeking_block"),
                          F.lit(False).alias("seeks"))
    seeking = placed.filter("part != main").select(
        "doc_id", "part", "band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        "seeking_block", F.lit(True).alias("seeks"))
    groups = still.union(seeking).select("doc_id", F.xxhash64("band", "block", "seeking_block").alias("pair_group"), "part", "seeks")
    return _with_likely_partner(groups.join(reps.drop("bands"), "doc_id"), max(1, reps.count() * BANDS // TASK_PLACES), percent)


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` per cent of their union.

    Reads ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, the own id included) and ``kept`` (true
    for the document that stands for its component).

    Null and empty texts have no shingles and link with nothing. Rows without
    an id link with nothing, have a null component and are kept. Rows that
    repeat an id share the fate of that id and text. An empty table gives an
    empty result.
    """
    documents = in_small_batches(documents.select(F.col("doc_id").cast("long"), "text"))
    sketches = cut_lineage(documents.mapInPandas(_sketches(size), _SKETCH))
    reps = cut_lineage(sketches.filter("n_shingles > 0 and doc_id is not null")
                       .groupBy("digest", "n_shingles", "minima", "bands").agg(F.min("doc_id").alias("doc_id")))
    first = connected_components(_confirmed(documents, _leader_places(reps, percent), size, percent))
    second = connected_components(_confirmed(documents, _open_places(reps, first, percent), size, percent))
    grouped = (reps.select("doc_id", "digest")
               .join(first.toDF("doc_id", "first"), "doc_id", "left")
               .withColumn("first", F.coalesce("first", "doc_id"))
               .join(second.toDF("first", "second"), "first", "left")
               .select("digest", F.coalesce("second", "first").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "digest").join(grouped, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
