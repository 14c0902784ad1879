"""Removal of byte strings that an earlier document already holds.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document
of smaller id.  All such strings are compared without shipping them one by one:

1. The least hashed gram within a string anchors it, so equal strings have
   equal anchors.  Neighbouring strings with one anchor travel as one entry:
   the anchor's hash and a hash of the stretch of text they cover.
2. Entries meet by anchor.  Where whole stretches are equal, every document but
   the first loses its stretch.  Most repeated text is settled here.
3. Where stretches around one anchor differ, their texts are fetched and their
   suffixes sorted by merging.  Two suffixes are compared by searching for
   their common length with prefix hashes, and neighbours that seem to share
   ``LENGTH`` bytes are verified byte by byte.

An anchor that very many documents share is not gathered in one place.  Its
entries meet by stretch, and of the strings in them each task settles its own
and sends the least document's on, to meet by the string itself.  These travel
packed, many in a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import save
from vigil.llm.hashing import mix, powers, prefix_hashes, substring_hashes, BASE
from vigil.session import new_run_dir

LENGTH = 50
GRAM = 20
#: Bytes of text whose anchors one task gathers.
BUCKET_BYTES = 6 << 20
#: Entries of one anchor in a slice of text, and of all slices in a bucket, above which the anchor is common.
CROWD, COMMON = 100, 5000
#: Stretches around common anchors that are taken apart at once.
PIECE = 8000
PLACE = np.uint64((1 << 30) - 1)

ENTRY = np.dtype([("doc", "<i8"), ("anchor", "<u8"), ("stretch", "<u8"), ("start", "<i4"), ("count", "u1"), ("offset", "u1"), ("common", "u1")])
SPAN = np.dtype([("start", "<i4"), ("count", "u1")])
#: A string by itself, as whole 64-bit words that end in zeros.
WORDS = -(-LENGTH // 8)
STRING = np.dtype([("doc", "<i8"), ("start", "<i4"), ("text", "<u8", WORDS)])
OPEN = np.dtype([("start", "<i4"), ("count", "u1"), ("offset", "u1"), ("common", "u1"), ("anchor", "<u8")])


def entries_of(doc: int, data: np.ndarray) -> np.ndarray:
    """The anchored stretches of a text: ``count`` strings from ``start`` on, the anchor ``offset`` bytes behind it."""
    if len(data) < LENGTH:
        return np.zeros(0, ENTRY)
    prefix, window = prefix_hashes(data), LENGTH - GRAM + 1
    at = np.arange(len(data) - GRAM + 1)
    grams = substring_hashes(prefix, at, at + GRAM)
    least, size = (grams & ~PLACE) | (at.astype(np.uint64) & PLACE), 1
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:len(least) - (window - size)], least[window - size:])
    anchor = (least & PLACE).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1))
    last = np.concatenate((first[1:], [len(anchor)])) - 1
    out = np.zeros(len(first), ENTRY)
    out["doc"], out["start"], out["count"] = doc, first, last - first + 1
    out["anchor"], out["offset"] = grams[anchor[first]], anchor[first] - first
    out["stretch"] = mix(substring_hashes(prefix, first, last + LENGTH) + (anchor[first] - first).astype(np.uint64))
    return out


def first_documents(entries: np.ndarray, key: str) -> np.ndarray:
    """For each entry the least document among those of equal ``key``."""
    if not len(entries):
        return np.zeros(0, np.int64)
    order = np.lexsort((entries["doc"], entries[key]))
    keys = entries[key][order]
    begins = np.concatenate(([True], keys[1:] != keys[:-1]))
    out = np.empty(len(entries), np.int64)
    out[order] = entries["doc"][order][np.flatnonzero(begins)[np.cumsum(begins) - 1]]
    return out


def deal(entries: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries of a slice and the bucket of each, by anchor.

    Of a common anchor they go by stretch instead, and one of them goes to the
    anchor's bucket too, so that the entries of other slices there are known to be of a common anchor."""
    _, first, at, n = np.unique(entries["anchor"], return_index=True, return_inverse=True, return_counts=True)
    entries = entries.copy()
    entries["common"] = n[at] > CROWD
    told = entries[first[n > CROWD]]
    keys = np.concatenate((np.where(entries["common"] > 0, entries["stretch"], entries["anchor"]), told["anchor"]))
    return np.concatenate((entries, told)), (keys % np.uint64(buckets)).astype(np.int64)


def sort_suffixes(sizes: np.ndarray, compare: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Merge sort within consecutive groups of the given sizes; all merges of a level run together.

    ``compare`` gives the sign of one element's order against another's."""
    size, first = np.repeat(sizes, sizes), np.repeat(np.cumsum(sizes) - sizes, sizes)
    order, run = np.arange(len(size)), 1
    while run < size.max(initial=0):
        slots = np.flatnonzero(size > run)
        base, end, me = first[slots], first[slots] + size[slots], order[slots]
        mine = (slots - base) // run
        begin = np.minimum(base + (mine ^ 1) * run, end)
        low, high = begin.copy(), np.minimum(begin + run, end)
        while len(busy := np.flatnonzero(low < high)):
            middle = (low[busy] + high[busy]) // 2
            sign = compare(order[middle], me[busy])
            before = (sign < 0) | ((sign == 0) & (mine[busy] % 2 == 1))
            low[busy], high[busy] = np.where(before, middle + 1, low[busy]), np.where(before, high[busy], middle)
        merged = order.copy()
        merged[base + (mine & ~1) * run + (slots - base - mine * run) + (low - begin)] = me
        order, run = merged, 2 * run
    return order


def settle(docs: np.ndarray, anchors: np.ndarray, offsets: np.ndarray, texts: list[bytes]) -> list[np.ndarray]:
    """For stretches of text in order of their anchors: which of each one's
    strings also stand in a stretch of the same anchor and a smaller document.

    Equal strings have their anchor at the same distance, so only strings of
    one anchor and distance are sorted together."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    prefix, power = prefix_hashes(data), powers(BASE, len(data) + 1)
    lengths = np.array([len(t) for t in texts])
    counts, begins = lengths - LENGTH + 1, np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = begins[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    hits = np.zeros(len(owner), bool)
    distance = offsets[owner] - (starts - begins[owner])
    group = np.cumsum(np.concatenate(([0], anchors[1:] != anchors[:-1])))[owner] * LENGTH + distance
    # only strings whose hash comes twice can have a partner, and only they are sorted
    hashes = substring_hashes(prefix, starts, starts + LENGTH)
    by_hash, twice = np.argsort(hashes), np.zeros(len(hashes), bool)
    same = hashes[by_hash[1:]] == hashes[by_hash[:-1]]
    twice[by_hash[1:][same]] = twice[by_hash[:-1][same]] = True
    live = np.flatnonzero(twice)
    live = live[np.argsort(group[live], kind="stable")]
    if not len(live):
        return np.split(hits, np.cumsum(counts)[:-1])
    owner, starts, group = owner[live], starts[live], group[live]

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of two suffixes, up to LENGTH."""
        def same(a: np.ndarray, b: np.ndarray, n: np.ndarray | int) -> np.ndarray:
            return (prefix[a + n] - prefix[a]) * power[b] == (prefix[b + n] - prefix[b]) * power[a]

        length = np.where(same(a, b, LENGTH), LENGTH, 0)
        part = np.flatnonzero(length == 0)
        a, b, found = a[part], b[part], length[part]
        for step in (32, 16, 8, 4, 2, 1):
            longer = np.minimum(found + step, LENGTH)
            found = np.where(same(a, b, longer), longer, found)
        length[part] = found
        return length

    def compare(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        a, b = starts[x], starts[y]
        length = common(a, b)
        inside = np.minimum(length, LENGTH - 1)
        return np.where(length == LENGTH, 0, np.sign(data[a + inside].astype(np.int64) - data[b + inside]))

    order = sort_suffixes(np.diff(np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))), compare)
    a, b = order[:-1], order[1:]
    equal = group[a] == group[b]
    equal[equal] = common(starts[a[equal]], starts[b[equal]]) == LENGTH
    for i in range(LENGTH):
        equal[equal] = data[starts[a[equal]] + i] == data[starts[b[equal]] + i]
    alike = np.zeros(len(order), np.int64)
    alike[order] = np.cumsum(np.concatenate(([0], ~equal)))
    least = np.full(int(alike.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, alike, docs[owner])
    hits[live] = least[alike] < docs[owner]
    return np.split(hits, np.cumsum(counts)[:-1])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edge[::2], edge[1::2]


def spans(start: int, hit: np.ndarray) -> bytes:
    """The marked strings of a stretch that begins at ``start``, as packed spans."""
    return np.array([(start + a, e - a) for a, e in zip(*map(np.ndarray.tolist, runs(hit)))], SPAN).tobytes()


def strings_of(docs: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Every string of some stretches of text, in order."""
    lengths = np.array([len(t) for t in texts])
    counts, begins = lengths - LENGTH + 1, np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    text = np.zeros((len(owner), 8 * WORDS), np.uint8)
    text[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(texts), np.uint8), LENGTH)[begins[owner] + within]
    out = np.empty(len(owner), STRING)
    out["doc"], out["start"], out["text"] = docs[owner], starts[owner] + within, text.view("<u8")
    return out


def string_hashes(strings: np.ndarray) -> np.ndarray:
    return mix((strings["text"] * powers(BASE, WORDS + 1)[1:]).sum(axis=1, dtype=np.uint64))


def held_earlier(strings: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which strings also stand in a smaller document among these; they are compared in full."""
    def sort(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = strings["text"][order]
        return order, (text[1:] != text[:-1]).any(axis=1)

    out = np.zeros(len(strings), bool)
    if len(strings):
        order, new = sort(np.argsort(hashes))
        if (new & (hashes[order[1:]] == hashes[order[:-1]])).any():  # different strings share a hash
            order, new = sort(np.lexsort(strings["text"].T))
        begins, docs = np.flatnonzero(np.concatenate(([True], new))), strings["doc"][order]
        out[order] = np.repeat(np.minimum.reduceat(docs, begins), np.diff(np.append(begins, len(docs)))) < docs
    return out


def spans_by_document(strings: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Packed spans of the strings of each document."""
    found = np.ones(len(strings), SPAN)
    found["start"] = strings["start"]
    return ((doc, part.tobytes()) for doc, part in _split(strings["doc"], found))


def _split(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The values of each distinct key."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            yield int(keys[a]), values[a:b]


def remove_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``kept`` (the remaining bytes),
    and ``starts`` and ``ends`` of the removed runs, in bytes of the input.

    Strings are judged on the input, and overlaps count.  A null text is empty.
    A document without an id keeps its text.  Rows that share an id count as one
    document and lose what any of them would lose at the same place; ids are
    whole numbers.  Other columns are left out."""
    folder = new_run_dir(documents.sparkSession, "repeats")
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))

    def anchor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            found = [entries_of(int(i), np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8))
                     for i, t in zip(batch["id"], batch["text"])]
            entries = np.concatenate([np.zeros(0, ENTRY), *found])
            later = entries["doc"] > first_documents(entries, "stretch")
            sent, settled = entries[~later], entries[later]
            sent, at = deal(sent, buckets)
            out = [(b, part.tobytes(), b"") for b, part in _split(at, sent)]
            out += [(b, b"", part.tobytes()) for b, part in _split(settled["doc"] % buckets, settled)]
            yield pd.DataFrame(out, columns=["bucket", "sent", "settled"])

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in _groups(batches, "bucket"):
            sent = np.frombuffer(b"".join(b["sent"]), ENTRY).copy()
            _, at, n = np.unique(sent["anchor"], return_inverse=True, return_counts=True)
            sent["common"] = ((np.bincount(at, sent["common"]) > 0) | (n > COMMON))[at] if len(sent) else 0
            first = first_documents(sent, "stretch")
            later = sent["doc"] > first
            rest = sent[~later]
            order = np.lexsort((rest["stretch"], rest["anchor"]))
            anchors, stretches = rest["anchor"][order], rest["stretch"][order]
            new = np.concatenate(([True], anchors[1:] != anchors[:-1])) if len(rest) else np.zeros(0, bool)
            group = np.cumsum(new) - 1
            kinds = np.bincount(group, np.concatenate(([True], stretches[1:] != stretches[:-1])) | new) if len(rest) else np.zeros(0)
            unsure = rest[order][(kinds[group] > 1) | (rest["common"][order] > 0)]
            gone = np.concatenate((sent[later], np.frombuffer(b"".join(b["settled"]), ENTRY)))
            out = [(d, e[["start", "count"]].astype(SPAN).tobytes(), b"") for d, e in _split(gone["doc"], gone)]
            out += [(d, b"", e[["start", "count", "offset", "common", "anchor"]].astype(OPEN).tobytes()) for d, e in _split(unsure["doc"], unsure)]
            yield pd.DataFrame(out, columns=["id", "gone", "open"])

    met = (rows.dropna().where(F.octet_length("text") >= LENGTH).mapInPandas(anchor, "bucket int, sent binary, settled binary")
           .repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInPandas(meet, "id long, gone binary, open binary"))
    found = save(met.groupBy("id").agg(F.collect_list("gone").alias("gone"), F.collect_list("open").alias("open")), folder, "found")
    joined = rows.join(found, "id", "left")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["anchor", "id", "start", "offset", "stretch", "more", "strings"]
        for batch in _slices(batches):
            out, common = [], []
            for i, t, parts in zip(batch["id"], batch["text"], batch["open"]):
                if t is None:
                    continue
                raw = t.encode("utf-8", "surrogatepass")
                for start, count, offset, shared, key in np.frombuffer(b"".join(parts), OPEN).tolist():
                    stretch = raw[start:start + count + LENGTH - 1]
                    if len(stretch) >= LENGTH:
                        (common if shared else out).append((key - (1 << 63), int(i), start, offset, stretch, None, None))
            yield pd.DataFrame(out, columns=columns)
            common.sort(key=lambda row: row[0])
            for at in range(0, len(common), PIECE):
                _, docs, starts, _, texts, _, _ = zip(*common[at:at + PIECE])
                strings = strings_of(np.array(docs), np.array(starts), list(texts))
                hashes = string_hashes(strings)
                hit = held_earlier(strings, hashes)
                out = [(doc, doc, 0, 0, b"", more, None) for doc, more in spans_by_document(strings[hit])]
                out += [(b, 0, 0, 0, b"", None, part.tobytes())
                        for b, part in _split((hashes[~hit] % np.uint64(buckets)).astype(np.int64), strings[~hit])]
                yield pd.DataFrame(out, columns=columns)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in _groups(batches, "anchor", 50_000):
            known, packed = g["more"].notna(), g["strings"].notna()
            out = list(zip(g["id"][known], g["more"][known]))
            strings = np.frombuffer(b"".join(g["strings"][packed]), STRING)
            out += spans_by_document(strings[held_earlier(strings, string_hashes(strings))])
            g = g[~known & ~packed]
            if len(g):
                hits = settle(g["id"].to_numpy(), g["anchor"].to_numpy(), g["offset"].to_numpy(), list(g["stretch"]))
                out += [(i, spans(s, hit)) for i, s, hit in zip(g["id"], g["start"], hits) if hit.any()]
            yield pd.DataFrame(out, columns=["id", "more"])

    # other texts are blanked, not filtered out, so that both joins read one shuffle of the documents
    settled = (joined.select("id", F.when(F.size("open") > 0, F.col("text")).alias("text"), "open")
               .mapInPandas(fetch, "anchor long, id long, start int, offset int, stretch binary, more binary, strings binary")
               .repartition(buckets, "anchor").sortWithinPartitions("anchor", "id", "start")
               .mapInPandas(compare, "id long, more binary").groupBy("id").agg(F.collect_list("more").alias("more")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            out = []
            for i, t, gone, more in zip(batch["id"], batch["text"], batch["gone"], batch["more"]):
                data = np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8)
                spans = np.frombuffer(b"".join([*(gone if gone is not None else []), *(more if more is not None else [])]), SPAN)
                start = spans["start"].astype(np.int64)
                end = start + spans["count"] + LENGTH - 1
                fits = end <= len(data)
                depth = np.bincount(start[fits], minlength=len(data) + 1) - np.bincount(end[fits], minlength=len(data) + 1)
                removed = np.cumsum(depth)[:len(data)] > 0
                out.append((i, len(data), data[~removed].tobytes(), *runs(removed)))
            yield pd.DataFrame(out, columns=["id", "n_bytes", "kept", "starts", "ends"]).astype({"id": "Int64"})

    return (joined.select("id", "text", "gone").join(settled, "id", "left")
            .mapInPandas(cut, "id long, n_bytes long, kept binary, starts array<long>, ends array<long>").withColumnRenamed("id", id))


def _slices(batches: Iterator[pd.DataFrame], characters: int = 4 << 20) -> Iterator[pd.DataFrame]:
    """Batches cut into pieces of about so much text, or of one longer text."""
    for batch in batches:
        piece = batch["text"].str.len().fillna(0).to_numpy().astype(np.int64).cumsum() // characters
        yield from (part for _, part in batch.groupby(piece, sort=False))


def _groups(batches: Iterator[pd.DataFrame], key: str, least: int = 0) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key`` in pieces that hold whole groups and end with the first one to complete ``least`` rows."""
    held: list[pd.DataFrame] = []
    count, last = 0, None
    for batch in batches:
        if not len(batch):
            continue
        values, at = batch[key].to_numpy(), 0
        begins = np.flatnonzero(np.concatenate(([values[0] != last], values[1:] != values[:-1])))
        while (i := np.searchsorted(begins, at + max(least, 1) - count)) < len(begins):
            yield pd.concat([*held, batch.iloc[at:begins[i]]])
            held, count, at = [], 0, int(begins[i])
        held.append(batch.iloc[at:])
        count, last = count + len(batch) - at, values[-1]
    if held:
        yield pd.concat(held)
