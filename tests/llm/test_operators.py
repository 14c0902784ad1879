"""Operators for training text against brute force, round trips and held-out rows.

All texts, addresses and numbers here are made up for the tests."""

import base64
import gzip
import hashlib
import re

import numpy as np
import pandas as pd
import pytest
import tiktoken

from pyspark.sql import functions as F

import corpus_pipeline
from vigil.llm import (bpe, components, decontaminate, language_id, near_duplicates, queries, repeats, samples, surrogates, top_k, toxicity,
                       url_filter, warc)
from vigil.session import new_run_dir

WORDS = "the quick brown fox jumps over a lazy dog while seven green birds sing old songs near the quiet river at dawn".split()


def sentence(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{rng.integers(50)}" for i in rng.integers(len(WORDS), size=n))


@pytest.fixture(scope="module")
def odd_texts(spark):
    base, other = sentence(1, 120), sentence(2, 90)
    texts = [base, base, base.replace("the", "this", 1), None, "", "   ", "Fox", other + " " + base[:400], "É日本 " * 40, "a" * 3000,
             other, other[:-1] + "x", base.upper(), "\t\n", sentence(3, 3000)]
    # an extra column whose name clashes with results
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def words3(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}


def test_url_rules(spark):
    rules = [url_filter.host_rule("org/", "allow"), url_filter.host_rule("example.org/en/1", "block"), url_filter.pattern_rule("||ads."),
             url_filter.pattern_rule("@@/ads/about^"), url_filter.pattern_rule("/banner*img")]
    cases = {"http://a.Example.org/en/15?x": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
             "http://example.org": (None, "allow"), "http://badexample.org/en/1": ("org/", "allow"), "https://ads.x.net/a": (None, "block"),
             "https://ads.x.net/ads/about": (None, "allow"), "http://x.net/BANNER/7/img": (None, "block"), None: (None, "allow"), "x": (None, "allow"),
             "http://EXAMPLE.ORG/EN/1": ("org/", "allow")}
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.filter_urls(df, rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.filter_urls(df, []).where("verdict = 'allow'").count() == len(cases)
    assert url_filter.filter_urls(df.limit(0), rules).count() == 0


def test_toxicity_catches_disguised_words(spark):
    rows = [(i, sentence(i, 40) + (" you idiot" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(df, df)
    cases = spark.createDataFrame([(1, "such an 1d10t here"), (2, "what a calm day"), (3, None), (4, ""), (5, "idіot talk")], "doc_id long, text string")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_texts(cases, lexicon).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1}
    spared = toxicity.score_texts(cases, lexicon.with_exceptions(["idiot here"])).where("doc_id = 1").first()
    assert spared["predicted"] == 0
    assert toxicity.score_texts(cases, toxicity.learn_lexicon(df.limit(0), df.limit(0))).where("predicted = 1").count() == 0


def test_warc_round_trip_and_salvage(spark):
    page = "<p>" + sentence(4, 40) + "</p>"
    rows = [(3, "http://a/\nb", page), (1, None, page), (2, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "v", "x\r\n\r\nWARC/1.1\r\n" + page)]
    folder = new_run_dir(spark, "test") + "/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    got = {r["record_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == 6 and got["<urn:page:3>"]["refers_to"] == "<urn:page:1>" and got["<urn:page:3>"]["payload_bytes"] == len(page)
    assert bytes(got["<urn:page:6>"]["payload"]).decode() == rows[5][2] and got["<urn:page:5>"]["record_type"] == "response"


def record(text):
    digest = hashlib.sha256(text).hexdigest().encode()
    return (b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: sha256:" + digest
            + b"\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(text), text))


def test_salvage_skips_damage():
    good, cut, changed = record(b"one"), record(b"two two")[:-9], record(b"three").replace(b"three", b"thr3e")
    member, broken = gzip.compress(record(b"four")), gzip.compress(record(b"five"))[:-6]  # deliberately corrupted archives
    data = b"junk" + good + cut + good + changed + member + broken + good
    found = list(warc.salvage(data))
    assert [f and f["payload"] for _, _, f in found] == [None, b"one", None, b"one", None, b"four", b"five", b"one"]
    assert sum(length for _, length, _ in found) == len(data)
    assert list(warc.salvage(b"")) == []


def test_salvage_within_gzip_members():
    """The archives are deliberately corrupted."""
    rng = np.random.default_rng(1)
    texts = [rng.bytes(3000).hex().encode() for _ in range(60)]
    records = [record(t) for t in texts]

    def found(data):
        return [f and f["payload"] for *_, f in warc.salvage(data)]
    one_bad = gzip.compress(b"".join([*records[:3], records[3].replace(b"Length", b"Lenght"), *records[4:]]))
    assert found(one_bad) == [*texts[:3], None, *texts[4:]]
    whole = gzip.compress(b"".join(records))
    cut = found(whole[:len(whole) // 2])
    assert len(cut) in (30, 31) and cut[:29] == texts[:29] and cut[-1] is None
    damaged = bytearray(whole)
    damaged[len(whole) // 2:len(whole) // 2 + 40] = b"\xff" * 40
    got = found(bytes(damaged) + gzip.compress(records[0]))
    assert got[:29] == texts[:29] and None in got and got[-1] == texts[0]


def test_digests_of_other_archives():
    def response(digest, body=b"<p>page</p>", head=b""):
        http = b"HTTP/1.1 200 OK\r\n" + head + b"\r\n" + body
        return (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: " + digest + b"\r\nContent-Type: application/http; msgtype=response"
                + b"\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(http), http))
    sha1 = hashlib.sha1(b"<p>page</p>")
    base32, chunked = b"sha1:" + base64.b32encode(sha1.digest()), b"4\r\n<p>p\r\n7\r\nage</p>\r\n0\r\n\r\n"
    good = [response(base32), response(b"SHA-1:" + sha1.hexdigest().encode()), response(b"md5:" + hashlib.md5(b"<p>page</p>").hexdigest().encode()),
            response(b"tiger:ABC"), response(base32, chunked, b"Transfer-Encoding: chunked\r\n")]
    assert [bool(f) for *_, f in warc.salvage(b"".join(good))] == [True] * 5
    assert [f for *_, f in warc.salvage(response(base32, b"<p>pagE</p>"))] == [None]  # deliberately corrupted


def test_bpe_equals_tiktoken(spark, odd_texts):
    ranks = queries.vocabulary(spark)
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.decode_ids(bpe.encode_texts(odd_texts, ranks), ranks).collect():
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == library.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "") and r["n_tokens"] * 4 == len(r["token_ids"])
    pairs = bpe.PairRanks.of(ranks)
    for piece in ("a" * 700, "abcé" * 90, " " * 300, "՘b"):
        assert np.frombuffer(bpe.encode_pieces([piece], ranks, pairs)[piece], "<u4").tolist() == library._encode_single_piece(piece)


def test_near_duplicates_equal_brute_force(odd_texts):
    got = {r["doc_id"]: r for r in near_duplicates.group_near_duplicates(odd_texts, width=3, percent=85).collect()}
    sets = {r["doc_id"]: words3(r["text"]) for r in odd_texts.collect()}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_a_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    base = sentence(5, 200).split()
    rows = [(i, " ".join(w if j != 3 + 7 * i % 190 else f"new{i}" for j, w in enumerate(base))) for i in range(40)]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 40)], "a long, b long")
    got = dict(components.connected_components(edges).collect())
    assert got == {i: 0 for i in range(31)} | {40: 40, 50: 40}


def test_surrogates_keep_shape_and_identity(spark):
    text = 'Mail anna.b@shop.example or ANNA.B@shop.example, card 4539 1488 0343 6467, host 10.20.30.40, Mrs Anna Smith, token = "ab12cd34ef56"'
    df = spark.createDataFrame([(1, text), (2, "see anna.b@shop.example"), (3, None), (4, ""), (5, "plain: 12 birds")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in surrogates.replace_personal_data(df, "key").collect()}
    new = rows[1]["text"]
    parts = {e["kind"]: new[e["start"]:e["end"]] for e in rows[1]["entities"]}
    assert set(parts) == {"email", "card", "ip", "name", "secret"} and len(new) - len(text) == len(parts["name"]) - len("Anna Smith")
    assert not any(secret in new for secret in ("anna.b", "4539 1488 0343 6467", "10.20.30.40", "Smith", "ab12cd34ef56"))
    assert surrogates.valid_card(parts["card"]) and surrogates.valid_ip(parts["ip"])
    assert parts["name"].split()[0].lower() in surrogates.GIVEN_NAMES["female latin"]
    assert rows[2]["text"].split()[1] == parts["email"].lower() and [rows[i]["text"] for i in (3, 4, 5)] == [None, "", "plain: 12 birds"]
    assert sorted(surrogates.permute(i, 97, b"k") for i in range(97)) == list(range(97))


def test_names_keep_identity_and_gender():
    """The people are made up."""
    text = "Smith & Co: Dr Anna Smith met Dr Smith. Smith said ANNA left; Smithson and smith stay. Mr Martin Li, a.Smith@x.example"
    new, found = surrogates.replace_entities(text, b"key")
    names = [new[a:b] for kind, a, b in found if kind == "name"]
    given, family = names[1].split()
    assert [names[0], *names[2:5]] == [family, family, family, given.upper()] and family != "Smith" and len(names) == 6
    assert "; Smithson and smith stay." in new
    for key in (b"a", b"b", b"c"):
        for names in surrogates.GIVEN_NAMES.values():
            got = [surrogates.surrogate("name", n.title(), key).lower() for n in names]
            assert sorted(got) == sorted(names) and not any(a == b for a, b in zip(got, names))
    assert len(surrogates.LISTED) == sum(map(len, surrogates.GIVEN_NAMES.values()))


@pytest.mark.parametrize("text", [
    "4539148803436467 12/27", "4539148803436467 123", "12 4539148803436467", "1234-4539148803436467", "77 4539 1488 0343 6467 123 9",
    "4539148803436467 10.20.30.40", "4539148803436467 4539148803436467"])
def test_cards_beside_other_numbers(text):
    """The card number is made up and only has a right check digit."""
    new, found = surrogates.replace_entities(text, b"key")
    cards = [new[a:b] for kind, a, b in found if kind == "card"]
    assert len(cards) == len(re.findall("4539", text)) and all(map(surrogates.valid_card, cards))
    assert "4539148803436467" not in new.replace(" ", "") and "10.20.30.40" not in new
    rest = re.sub("4539 ?1488 ?0343 ?6467", "", text).replace("10.20.30.40", "")
    for kind, a, b in reversed(found):
        new = new[:a] + new[b:]
    assert new == rest


def test_numbers_that_are_no_cards():
    for text in (" ".join(map(str, range(10, 99))), " ".join(map(str, range(1900, 2000))), "1" * 5000, "1-" * 5000):
        assert surrogates.replace_entities(text, b"key") == (text, [])


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 60)
    monkeypatch.setattr(top_k, "LEAF_ROWS", 8)
    x = np.random.default_rng(1).integers(-5, 6, size=(300, 6))
    rows = [(i, v.astype(float).tolist()) for i, v in enumerate(x)] + [(900, None), (950, [None] * 6), (1000, [float("nan")] * 6)]
    got = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5).collect()
    want = {(q, n + 1, i, -s) for q in range(0, 300, 50)
            for n, (s, i) in enumerate(sorted((-int(x[q] @ x[i]), i) for i in range(300) if i != q)[:5])}
    assert {tuple(r) for r in got} == want


def test_top_k_never_broadcasts_vectors(spark, monkeypatch):
    """Query blocks times shards grow with the square of the input, too much for one process to hold."""
    monkeypatch.setattr(top_k, "SHARD_ROWS", 20)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 3)
    rows = [(i, [float(i % 7), float(i % 11 - 5)]) for i in range(200)]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=2)
    assert found.count() == 40
    broadcast = re.findall(r"BroadcastHashJoin \[(\w+)#", found._jdf.queryExecution().executedPlan().toString())
    assert "shard" not in broadcast


def test_repeats_equal_brute_force(odd_texts):
    seen = {}
    for r in sorted(odd_texts.collect()):
        data, gone = (r["text"] or "").encode(), set()
        for s in range(len(data) - 49):
            if seen.setdefault(data[s:s + 50], r["doc_id"]) < r["doc_id"]:
                gone.update(range(s, s + 50))
        seen[r["doc_id"]] = (len(data), bytes(b for i, b in enumerate(data) if i not in gone))
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in repeats.remove_repeats(odd_texts).collect()}
    assert got == {i: v for i, v in seen.items() if isinstance(i, int)}


def test_repeats_around_a_common_passage(spark):
    passage, rows = sentence(6, 12), []
    for i in range(3000):
        rows.append((i, f"{sentence(i % 2900 + 10, 6)} {passage} {sentence(i % 50, 3)}"))
    seen, want = {}, {}
    for i, text in rows:
        gone = set()
        for s in range(len(text) - 49):
            if seen.setdefault(text[s:s + 50], i) < i:
                gone.update(range(s, s + 50))
        want[i] = "".join(c for j, c in enumerate(text) if j not in gone)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in repeats.remove_repeats(df).collect()} == want


def test_strings_are_compared_in_full_where_hashes_are_equal():
    texts = [f"{sentence(i % 3, 9)}"[:60 + i].encode() for i in range(9)]
    docs = np.arange(9)[::-1].copy()
    strings = repeats.strings_of(docs, np.full(9, 5), texts)
    flat = [(int(d), 5 + s, t[s:s + 50]) for d, t in zip(docs, texts) for s in range(len(t) - 49)]
    assert [(d, s, w.tobytes()[:50]) for d, s, w in zip(strings["doc"].tolist(), strings["start"].tolist(), strings["text"])] == flat
    want = [any(t == other and e < d for e, _, other in flat) for d, _, t in flat]
    assert any(want) and not all(want)
    for hashes in (repeats.string_hashes(strings), np.zeros(len(strings), np.uint64)):
        assert repeats.held_earlier(strings, hashes).tolist() == want


def test_entries_of_a_common_anchor_are_spread():
    entries = np.concatenate([repeats.entries_of(i, np.frombuffer(f"{sentence(i, 6)} {sentence(6, 12)}".encode(), np.uint8)) for i in range(100, 700)])
    _, first = np.unique(entries["stretch"], return_index=True)
    dealt, buckets = repeats.deal(entries[first], 50)
    assert np.bincount(buckets).max() < 0.05 * len(dealt) + repeats.CROWD
    anchors, n = np.unique(entries["anchor"][first], return_counts=True)
    assert n.max() > 300 and all(dealt["common"][dealt["anchor"] == anchors[n.argmax()]])


def test_pieces_end_at_the_first_whole_group():
    keys = np.repeat(np.arange(400), 7)
    batches = [pd.DataFrame({"key": keys[i:i + 100]}) for i in range(0, len(keys), 100)]
    pieces = [p["key"].to_numpy() for p in repeats._groups(iter(batches), "key", 50)]
    assert np.concatenate(pieces).tolist() == keys.tolist() and {len(p) for p in pieces[:-1]} == {56}
    assert [len(p) for p in repeats._groups(iter(batches), "key")] == [7] * 400


def test_contamination_equals_brute_force(spark, odd_texts):
    base = next(r["text"] for r in odd_texts.collect() if r["doc_id"] == 0).split()
    items = [(1, " ".join(base[20:50])), (2, "fox"), (3, None), (4, ""), (None, " ".join(base[3:9])), (1, "never there at all")]
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.find_contamination(
        odd_texts, spark.createDataFrame(items, "item_id long, text string")).collect()}

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in odd_texts.collect():
        doc, hit, ids = words(r["text"]), set(), set()
        for item, text in items:
            w = words(text)
            n = min(13, len(w))
            for s in range(len(w) - n + 1) if w else ():
                for i in range(len(doc) - n + 1):
                    if doc[i:i + n] == w[s:s + n]:
                        hit.update(range(i, i + n))
                        ids |= {str(item)} - {"None"}
        assert got[r["doc_id"]] == (len(doc), len(hit), sorted(ids))


def test_language_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = queries.document_languages(spark, f"{data_dir}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    profiles = language_id.learn_profiles(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !"), (4, "é")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language_id.identify_language(odd, profiles).orderBy("doc_id").collect()] == [True, True, True, False]


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "a clean text", None), (2, None, None), (3, "12 !", None), (4, "日本", None), (5, "", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]


def test_samples_are_bounded_and_whole_for_rare_labels(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id < 30, 'rare', 'common') AS label")
    rows = rows.unionByName(rows.where("id = 100").crossJoin(spark.range(9000).select()))  # one id holds a third of the rows
    got = samples.sample_per_label(rows.unionByName(spark.sql("SELECT NULL AS id, 'common' AS label")), 200)
    assert {r["label"]: (r["n"], r["d"]) for r in got.groupBy("label").agg(
        F.count("*").alias("n"), F.count_distinct("id").alias("d")).collect()} == {"rare": (30, 30), "common": (200, 200)}
