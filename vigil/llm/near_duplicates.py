"""Near-duplicate groups of documents, found with SetSketch registers.

1. Each document becomes its set of hashed word shingles and a sketch: for each
   register the least of exponentially distributed hashes over the set, on a
   logarithmic scale and truncated to 16 bits.  The sketch of a union is the
   registers' maximum.
2. Documents with equal sets go on as one, their least id.
3. Bands of registers put similar documents into common buckets.  Documents
   connected by buckets form a family, and no link leaves a family.
4. Families are compared exactly.  Where two members are not connected yet, the
   likelihood of their registers estimates the similarity, and pairs that may
   reach the threshold are compared on their full sets.  A large family is cut
   into blocks, and each pair of blocks is a piece of work of bounded size that
   returns only links which connect something new.
5. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import connected_components, save
from vigil.llm.hashing import mix, prefix_hashes, substring_hashes
from vigil.session import new_run_dir

#: A pair at similarity 0.85 shares no band with probability (1 - 0.85**5)**28, under one in ten million.
BANDS, ROWS = 28, 5
REGISTERS = BANDS * ROWS
#: Base and rate of the register scale.
SCALE, RATE = 1.001, 20.0
#: Members of a family's block, and standard errors by which an estimate may miss the threshold.
BLOCK = 400
SLACK = 5.0


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Distinct hashes of ``width``-word shingles: words lie between ASCII white
    space and have A-Z in lower case.  Fewer words make one shingle, none an empty set."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edge):
        return np.zeros(0, dtype=np.uint64)
    words = substring_hashes(prefix_hashes(data), edge[::2], edge[1::2])
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(3) + words[i:len(words) - width + 1 + i])
    return np.unique(out)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set."""
    seeds = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 256):  # a matrix that fits the processor's cache
        hashes = (shingles[start:start + 256] ^ seeds[:, None]) * (seeds[:, None] | np.uint64(1))
        np.minimum(least, hashes.min(axis=1), out=least)
    uniform = (least.astype(np.float64) + 0.5) / 2.0**64
    exponential = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, 65535).astype(np.uint16)


def estimate(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of a set to each of others, from how many
    registers are greater, equal and less and from the sizes of the sets."""
    greater, less = (one > others).sum(axis=1)[:, None], (one < others).sum(axis=1)[:, None]
    u = (size / (size + sizes))[:, None]
    grid = np.linspace(0, 1, 41)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-9, 1)

    up, down = chance(u - (1 - u) * grid), chance((1 - u) - u * grid)
    equal = np.clip(1 - up - down, 1e-9, 1)
    likelihood = greater * np.log(up) + less * np.log(down) + (others.shape[1] - greater - less) * np.log(equal)
    return grid[np.arange(len(grid)), likelihood.argmax(axis=1)]


def links_of(nodes: list[int], sets: list[np.ndarray], registers: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the members of a family, or of two of its blocks.

    ``side`` tells the block; with two blocks only pairs across them count.
    Every pair that would connect something new is looked at."""
    root, links = np.arange(len(nodes)), []
    sizes = np.array([len(s) for s in sets])
    across = side.min() != side.max()
    least = percent / 100 - SLACK * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    for i in range(1, len(nodes)):
        other = np.flatnonzero(root[:i] != root[i])
        if across:
            other = other[side[other] != side[i]]
        other = other[(100 * np.minimum(sizes[other], sizes[i]) >= percent * np.maximum(sizes[other], sizes[i]))]
        if len(other):
            other = other[estimate(registers[i], registers[other], sizes[i], sizes[other]) >= least]
        if not len(other):
            continue
        values = np.concatenate([sets[j] for j in other])
        at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
        common = np.add.reduceat((sets[i][at] == values).astype(np.int64), np.concatenate(([0], np.cumsum(sizes[other])[:-1])))
        for j in other[100 * common >= percent * (sizes[i] + sizes[other] - common)]:
            if root[j] != root[i]:
                links.append((nodes[i], nodes[j]))
                root[root == root[j]] = root[i]
    return links


def group_near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` (the least id
    of its group) and ``kept`` (whether the document is that one).

    Documents are linked if ``100 * common >= percent * union`` holds for their
    shingle sets, and groups are what links connect.  A document without words
    or without an id stays alone.  Repeated rows keep their own result rows,
    and rows of one id count as one document.  Other columns are left out."""
    folder = new_run_dir(documents.sparkSession, "near_duplicates")
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, t in zip(batch["id"], batch["text"]):
                s = shingle_set(t if isinstance(t, str) else "", width)
                registers = sketch(s) if len(s) else np.zeros(0, dtype=np.uint16)
                bands = mix(np.frombuffer(registers.reshape(-1, ROWS).astype(np.uint64).cumsum(axis=1).tobytes(), np.uint64)
                            .reshape(-1, ROWS) * np.arange(1, ROWS + 1, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
                bands = mix(bands + np.arange(len(bands), dtype=np.uint64)).astype(np.int64)
                whole = (int(s.sum(dtype=np.uint64)), int(mix(s).sum(dtype=np.uint64))) if len(s) else None
                out.append((key, len(s), None if whole is None else f"{whole[0]:016x}{whole[1]:016x}", bands.tolist(), registers.tobytes()))
            yield pd.DataFrame(out, columns=["id", "n_shingles", "whole", "bands", "registers"]).astype({"id": batch["id"].dtype})

    kind = rows.schema["id"].dataType.simpleString()
    known = save(rows.mapInPandas(sketches, f"id {kind}, n_shingles long, whole string, bands array<long>, registers binary"), folder, "sketches")
    same = known.where("id is not null and whole is not null").groupBy("whole").agg(F.min("id").alias("node"))
    nodes = known.join(same, "whole").where("id = node")
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    meeting = buckets.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b != most").select("band", "b")
    families = connected_components(buckets.join(meeting, "band").select(F.col("node").alias("a"), "b"))
    blocks = families.join(families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "component")
    members = save(blocks.join(known.select(F.col("id").alias("node"), "registers"), "node"), folder, "members")

    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingle_set(t, width).tobytes() for t in batch], dtype=object)

    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    work = (rows.dropna().join(members, F.col("id") == F.col("node")).withColumn("shingles", F.pandas_udf(sets, "binary")("text"))
            .select("node", "component", "registers", "shingles", block.alias("block"),
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("node", "component", "registers", "shingles", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "node"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(group: list) -> pd.DataFrame:
            found = links_of([g[0] for g in group], [np.frombuffer(g[3], np.uint64) for g in group],
                             np.array([np.frombuffer(g[2], np.uint16) for g in group]), np.array([g[4] for g in group]), percent)
            return pd.DataFrame(found, columns=["a", "b"])

        group: list = []
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if group and (row[1], *row[5:]) != (group[0][1], *group[0][5:]):
                    yield links(group)
                    group = []
                group.append(row)
        if group:
            yield links(group)

    groups = connected_components(work.mapInPandas(compare, f"a {kind}, b {kind}"))
    named = same.join(groups, "node", "left").select("whole", F.coalesce("component", "node").alias("component"))
    return (known.join(named, "whole", "left")
            .select(F.col("id").alias(id), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(True))))
