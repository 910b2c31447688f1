"""Corpus operators against plain restatements, on small rows with odd ones among them.

All texts, credentials and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from sendreach.llm import credentials, exact_dedup, language, line_rules, link_graph, mixing, near_dups, packing, passages, shards, tokens
from sendreach.llm.text import HASHED_BYTES, word_hashes
from sendreach.llm.tokens import word_tokens
from sendreach.sources.storage import fresh_folder

SCHEMA = "doc_id long, text string, lang string, source string, digest string, row long"
WORDS = ["sun", "moon", "tide", "Été", "ölig", "stone,", "river.", "a", "wind", "leaf", "hill", "snow", "rain", "dusk", "path"]


def words_of(text):
    return (text or "").encode().split()


def odd_rows():
    """Copies, near copies and shared passages, with null, blank, short and very long texts."""
    rnd = random.Random(5)
    make = lambda n: " ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(n))
    base, shared = make(120), make(30)
    texts = [None, "", " \t\n", "one", "one two", "one two", base, base.replace(" ", "  \n"), make(9000)]
    for i in range(14):
        words = base.split()
        words[(i * 37) % 120] = f"new{i % 5}"
        texts.append(" ".join(words))
    texts += [f"{make(20)} {shared} {make(15)}" for _ in range(6)] + [make(60) for _ in range(8)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "x", 1) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return odd_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        w = [x.lower() for x in words_of(text)]
        sets[doc_id] = set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dups.near_duplicates(docs, chunk_bytes=20_000).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in sets}


def test_passages_equal_all_windows(docs, rows):
    owner, size = {}, 13
    for doc_id, text, *_ in rows:
        w = words_of(text)
        for i in range(len(w) - size + 1):
            owner.setdefault(tuple(w[i : i + size]), doc_id)
    want = {}
    for doc_id, text, *_ in rows:
        w = words_of(text)
        gone = {i + k for i in range(len(w) - size + 1) if owner[tuple(w[i : i + size])] < doc_id for k in range(size)}
        want[doc_id] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    got = passages.remove_repeated_passages(docs, chunk_bytes=20_000).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want


def test_a_chunk_sends_each_window_once_and_evenly():
    """A run of words that is in every window must not lead all of them to one bucket."""
    rnd = random.Random(7)
    text = " ".join(f"of the same {rnd.randrange(10**9)}" for _ in range(4000))
    table = pa.table({"chunk": pa.array([3, 3, 3], pa.int32()), "text": [text, None, text]})
    sent = passages._send(13, 8)(table)
    counts = [len(passages._unpacked(x)) for x in sent["names"].to_pylist()]
    assert sent["bucket"].to_pylist() == list(range(8)) and set(sent["chunk"].to_pylist()) == {3}
    assert sum(counts) == len(text.split()) - 12 and max(counts) < 1.2 * min(counts)


def test_documents_find_their_range_of_ids(spark):
    edges = [-4, 3, 3, 7, 12]
    got = spark.range(-6, 15).select("id", passages._place(F.col("id"), edges).alias("place")).collect()
    assert all(r["place"] == sum(edge < r["id"] for edge in edges) for r in got)


def test_words_hash_alike_wherever_they_stand():
    long_word = b"ab" * HASHED_BYTES
    words = [b"sun", b"nus", "Été".encode(), b"s", long_word, b"sun", long_word + b"c", b"moon"] * 3
    spaced = b" \n" + b"\t ".join(words)
    starts, hashes = word_hashes(spaced)
    assert [spaced[a : a + len(w)] for a, w in zip(starts, words, strict=True)] == words
    assert len(set(hashes.tolist())) == len(set(words)) == len(set(zip(words, hashes.tolist(), strict=True)))
    assert word_hashes(b"")[1].size == word_hashes(b" \n")[1].size == 0


def test_exact_copies_within_and_between_deliveries(spark, docs, rows):
    index = exact_dedup.open_index(spark, fresh_folder(spark, "index"), buckets=4)
    got = exact_dedup.deduplicate(docs.union(docs.where("doc_id = 3")), index).collect()
    plain = {i: re.sub("[ \t-\r]+", " ", t or "") for i, t, *_ in rows}
    first = {}
    for i, t in plain.items():
        first.setdefault(t, i)
    assert all(r["keep_id"] == first[plain[r["doc_id"]]] for r in got)
    assert all(r["text_sha256"] == hashlib.sha256(plain[r["doc_id"]].encode()).hexdigest() for r in got)
    assert sorted(r["doc_id"] for r in got if r["kept"]) == sorted(first.values())
    later = spark.createDataFrame([(900, "one"), (901, "never seen")], "doc_id long, text string")
    assert {r["doc_id"]: (r["kept"], r["keep_id"]) for r in exact_dedup.deduplicate(later, index).collect()} == {900: (False, 3), 901: (True, 901)}


def test_a_delivery_may_be_judged_again(spark, docs):
    """The result was lost after the index had taken the texts in."""
    index = exact_dedup.open_index(spark, fresh_folder(spark, "index"), buckets=4)
    judge = lambda name: sorted(map(tuple, exact_dedup.deduplicate(docs, index, name).collect()))
    first = judge("monday")
    assert judge("monday") == first and any(r[3] for r in first)
    assert not any(r[3] for r in judge("tuesday"))


def test_passages_of_documents_without_id(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    rows = [(4, passage + " end"), (None, "one " + passage), (None, "two " + passage), (None, None)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == [("4", rows[0][1]), ("None", ""), ("None", "one"), ("None", "two")]


def test_documents_without_id_are_kept(spark):
    rnd = random.Random(3)
    a, b, c, d = (" ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(60)) for _ in range(4))
    make = lambda rows: spark.createDataFrame([(*x, "s") for x in rows], "doc_id long, text string, source string")
    texts = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)
    index = exact_dedup.open_index(spark, fresh_folder(spark, "index"), buckets=4)
    want = sorted([(1, a), (None, b), (None, c), (2, d)], key=str)
    assert texts(exact_dedup.drop_copies(make([(None, a), (1, a), (None, b), (None, b), (None, c), (2, d)]), index)) == want
    assert texts(near_dups.drop_near_duplicates(make([*want, (None, a + " end"), (None, "end")]))) == sorted([*want, (None, "end")], key=str)
    assert texts(mixing.take_copies(make(want))) == want


def test_weak_credentials_need_a_complement(spark):
    key = "Zx9" + "aB3" * 11
    texts = [
        "password = hunter22 and AKIA" + "Q7" * 9 + " " + "0af3" * 7,
        f"mail ann@mail.example then {key}",
        f"mail ann@mail.example {'word ' * 90} {key}",
        "only ann@mail.example here, TOKEN: short",
        None,
    ]
    found = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: r for r in credentials.credential_digest(found).collect()}
    assert got[0]["spans"] == "assign:0:19,access:24:46,hex:47:75"
    assert got[0]["base_sha256"] == hashlib.sha256(got[0]["spans"].encode()).hexdigest()
    assert got[1]["spans"] == "account:5:21,key:27:63"
    assert [got[i]["spans"] for i in (2, 3, 4)] == ["", "", ""]


def test_long_weak_parts_meet_their_complements(spark):
    """Made-up keys and addresses: a complement after a long part, and one far inside it."""
    key = "Zx9" + "aB3" * 11
    long_key = "Zx9b" * 400
    address = f"https://files.example/{'a-' * 300}?{key}&{'b-' * 300}"
    texts = [f"{long_key} then ann@mail.example", f"{address} then", f"https://files.example/{'a-' * 300} {key}"]
    found = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: r["spans"] for r in credentials.credential_digest(found).collect()}
    assert got[0] == "key:0:1600,account:1606:1622"
    assert got[1] == f"endpoint:0:{len(address)},key:{address.index(key)}:{address.index(key) + len(key)}"
    assert got[2] == f"endpoint:0:622,key:623:{623 + len(key)}"


def test_addresses_with_secrets_complete_bare_keys(spark):
    """Made-up keys and addresses: a digest or a token in the address, and a digest without one."""
    key, digest = "Zx9" + "aB3" * 11, "0af3" * 10
    texts = [f"https://git.example/tree/{digest} {key}", f"{key} https://api.example/v1?token=abc12345", f"{digest} {key}"]
    found = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: r["spans"] for r in credentials.credential_digest(found).collect()}
    assert got == {0: "hex:25:65,key:66:102", 1: "key:0:36,assign:60:74", 2: "hex:0:40"}


def test_overlaps_equal_all_pairs():
    rnd = random.Random(8)
    for _ in range(300):
        make = lambda: sorted(("x", a, a + rnd.randrange(1, 12)) for a in rnd.choices(range(60), k=rnd.randrange(6)))
        spans, others = make(), make()
        want = [any(a < d and c < b for _, c, d in others) for _, a, b in spans]
        assert credentials.overlapped(spans, others) == want


def test_many_credentials_in_one_text(spark):
    """Made-up tokens and addresses, 20,000 of each in one text."""
    text = " ".join(f"token={i:08d} ann{i}@mail.example" for i in range(20_000))
    found = credentials.find_credentials(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (len(found["strong"]), len(found["linked"])) == (20_000, 20_000)


def test_line_rules_measure_and_clean(spark, docs, rows):
    prose = (
        "The sun was calm on the first day, and all went home by the old road.\n"
        "Nobody saw the moon that night: clouds had come in from the west.\n"
        "By morning the tide had turned again, so the boats left early."
    )
    menu = "Home | News | Sport | Weather | Video"
    extra = [(100, prose + "\n" + menu), (101, "\n".join([menu] * 9)), (102, "x y z " * 40)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    got = {r["doc_id"]: r for r in line_rules.judge_documents(table).collect()}
    assert (got[100]["kept"], got[100]["cleaned"]) == (True, prose)
    assert not got[101]["kept"] and not got[102]["kept"] and not got[0]["kept"]
    for i, text in [(i, t) for i, t, *_ in rows] + extra:
        w = words_of(text)
        held = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if held[tuple(w[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(w), len(covered)), i
        assert (got[i]["word_chars"], got[i]["n_dup_lines"]) == (sum(len(x.decode()) for x in w), len(lines) - len(set(lines)))


def test_line_rules_keep_other_scripts_and_markdown(spark):
    """Made-up lines of over 30 words in Hindi, Urdu and Thai, and headings and bold lines among prose."""
    long = lambda words, mark: " ".join(f"{w}{v}" for w in words.split() for v in words.split()) + mark
    kept = [
        long("सूरज नदी पहाड़ हवा बादल रास्ता", "।"),
        long("سورج دریا پہاڑ ہوا بادل راستہ", "۔"),
        long("ดวงจันทร์ แม่น้ำ ภูเขา ลม เมฆ ถนน", ""),
        "## Getting started",
        "### **Getting started**",
        "**Note**",
        "Really??",
    ]
    lost = ["==========", "$$$ WIN NOW!!!", long("sun river hill wind cloud road", "")]
    lines = spark.createDataFrame([(x,) for x in kept + lost], "line string")
    got = {r["line"]: r["fails"] for r in lines.select("line", line_rules.line_fails(F.col("line")).alias("fails")).collect()}
    assert [got[x] for x in kept] == [False] * len(kept)
    assert [got[x] for x in lost] == [True] * len(lost)


def test_longest_rule_wins_and_distrust_spreads(spark):
    link = '<a href="https://{}/x">'
    pages = [
        (0, "https://www.bad.test/de/1", None),
        (1, "https://fan.test/en/1", link.format("www.bad.test")),
        (2, "http://Good.TEST/ok?q=1", link.format("friend.test")),
        (3, "http://friend.test/#a", ""),
        (4, None, None),
        (5, "no address", None),
        (6, "http://good.test/ok/no", None),
    ]
    rules = [("block", "bad.test/"), ("allow", "good.test/ok"), ("block", "good.test/ok/no")]
    got = {r["page_id"]: r for r in link_graph.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert [got[i]["verdict"] for i in range(7)] == ["block", "block", "allow", "allow", "allow", "allow", "block"]
    assert (got[2]["host"], got[2]["path"], got[2]["rule"]) == ("good.test", "/ok", "good.test/ok")
    assert (got[5]["host"], got[5]["path"], got[5]["rule"]) == ("", "", None)


def test_verdicts_do_not_depend_on_unlinked_hosts(spark):
    """Two blocked and three allowed pages stand behind one host, two of each behind another."""
    link = '<a href="https://{}/x">'
    addresses = [("mixed.test/de/", 2, ""), ("mixed.test/ok/", 3, ""), ("even.test/de/", 2, ""), ("even.test/ok/", 2, "")]
    addresses += [("mixed.test/", 1, ""), ("even.test/", 1, ""), ("fan.test/", 1, link.format("bad.test")), ("bad.test/de/", 1, "")]
    rules = [("block", "test/de/"), ("allow", "test/ok/")]

    def verdicts(more):
        pages = [(f"http://{a}{i}", html) for a, n, html in addresses + more for i in range(n)]
        got = link_graph.judge_pages(spark.createDataFrame([(i, *x) for i, x in enumerate(pages)], "page_id long, url string, html string"), rules)
        return {r["host"]: r["verdict"] for r in got.where("rule is null").collect()}

    want = {"mixed.test": "allow", "even.test": "allow", "fan.test": "block"}
    assert verdicts([]) == want
    assert verdicts([("alone.test/ok/", 500, "")]) == want


def test_mix_meets_quotas_and_routes_overlaps():
    quota = mixing.quotas({"a": 100, "b": 100, None: 1000}, (5.0, 2.0, 1.0), 3)
    assert quota["a"] == 300 and quota["b"] == 300 and quota[None] == 600
    taken = mixing.route({("a",): 10, ("a", "b"): 50, ("b",): 50}, {"a": 40, "b": 60}, 3)
    assert taken == {("a",): 10, ("a", "b"): 50, ("b",): 40} or sum(taken.values()) == 100 and taken[("a",)] == 10


def test_mix_takes_near_its_targets(docs):
    rows = mixing.mix(docs.withColumn("sources", F.array("source"))).collect()
    assert all(0 <= r["copies"] <= 3 for r in rows) and len(rows) == docs.count()
    largest = max(r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r["sources"][0]] += r["copies"] * r["size"]
        target[r["sources"][0]] = r["plan"][0]["target"]
    assert all(abs(taken[s] - target[s]) <= largest / 2 + 1 for s in target)


def test_packing_loses_no_token(docs, rows, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    pieces = packing.pack_documents(docs, tokenizer, capacity=256).collect()
    for doc_id, text, *_ in rows:
        own = sorted((r["start"], bytes(r["ids"])) for r in pieces if r["doc_id"] == doc_id)
        ids = np.frombuffer(b"".join(x for _, x in own), np.uint32).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
    places = Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == places[r["sequence_id"]]
        places[r["sequence_id"]] += len(r["ids"]) // 4
    assert max(places.values()) <= 256


def test_word_tokens_equal_whole_texts(tokenizer):
    """Made-up words of letters, marks, accents, other scripts and loose combining marks."""
    rnd, plain, tokens = random.Random(4), Tokenizer.from_file(tokenizer), word_tokens(tokenizer)
    signs = "abcdeéèçäößàÅÉİıſŉǆªº·ñøœ北京あкдשกิ\u0301\u0308ー0१9.,;:!?|)('…«»-'s't’_\x00\xad\xa0\u2028"
    for _ in range(6000):
        text = " ".join("".join(rnd.choices(signs, k=rnd.randrange(1, 6))) for _ in range(3))
        got = np.frombuffer(tokens.of(text.encode()), np.uint32).tolist()
        assert got == plain.encode(text, add_special_tokens=False).ids, text


def test_new_words_cost_only_new_parts(tokenizer, monkeypatch):
    plain, words = Tokenizer.from_file(tokenizer), tokens.WordTokens(tokenizer)
    asked, part = [], words._part
    monkeypatch.setattr(words, "_part", lambda text: asked.append(text) or part(text))
    monkeypatch.setattr(tokens, "CACHED_WORDS", 8)

    def new_parts(text):
        asked.clear()
        assert np.frombuffer(words.of(text.encode()), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids
        return len(asked)

    assert new_parts("stone ölig ### 5 -") == 5
    assert new_parts("stone### ÖLIG### ölig### 55-5 stone-ölig") == 4  # one for the word in capitals, three for the last one
    # The memory is full now, yet words that keep coming stay.
    assert new_parts("stone ölig") == 0
    assert new_parts("leaf hill snow rain dusk path wind sun") == 8
    assert new_parts("stone ölig") == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_word_tokens_of_odd_characters(tokenizer, seed):
    """Made-up words of marks, contractions, digits, accents, other scripts and control characters."""
    rnd, plain, words = random.Random(seed), Tokenizer.from_file(tokenizer), tokens.WordTokens(tokenizer)
    signs = [*"abzAZ09''.,#$-_<>|&~`", "'s", "'LL", *"éÉßİΣςσ²½Ⅷ中。—ªⓐǅ٣한가🙂", "\u0958", "\u0301", "\0", "\x7f", "\x1c", "\xad", "\u200d"]
    for _ in range(3000):
        text = "".join(rnd.choices(signs, k=rnd.randrange(1, 7)))
        assert np.frombuffer(words.of(text.encode()), np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids, ascii(text)


def test_packing_spreads_documents_without_id(spark, tokenizer):
    texts = [f"{WORDS[i % 9]} {i} " * 40 for i in range(60)]
    table = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    pieces = packing.pack_documents(table, tokenizer, capacity=64, group_bytes=4000).collect()
    assert len({r["sequence_id"] >> 32 for r in pieces}) > 3
    plain = Tokenizer.from_file(tokenizer)
    want = Counter(x for t in texts for x in plain.encode(t, add_special_tokens=False).ids + [1])
    assert Counter(np.frombuffer(b"".join(r["ids"] for r in pieces), np.uint32).tolist()) == want


def test_training_order_is_a_permutation_of_whole_records(spark, docs, rows, tokenizer):
    for count in (1, 2, 3, 100, 1025):
        assert sorted(shards.permuted(np.arange(count), count, 9).tolist()) == list(range(count))
    plain = Tokenizer.from_file(tokenizer)
    coded = {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in rows}

    def written(table):
        folder = "file://" + fresh_folder(spark, "shards").removeprefix("file:")
        got = shards.write_training_order(table, tokenizer, folder, length=64, shard_records=50).orderBy("slot").collect()
        read = lambda start: [x.tolist() for x in shards.read_training_order(folder, tokenizer, start, length=64, shard_records=50)]
        return got, read

    got, read = written(docs)
    records = read(0)
    assert [r["slot"] for r in got] == list(range(len(records))) and len(records) > 100
    assert read(77) == records[77:] and read(100) == records[100:] and read(len(records)) == []
    for r, record in zip(got, records, strict=True):
        assert (r["shard"], r["byte_offset"]) == (r["slot"] // 50, r["slot"] % 50 * 128)
        assert record[r["size"] :] == [0] * (64 - r["size"])
        # A record is a run of the ids of its documents, from the first one to the last.
        joined = [x for i in r["doc_ids"] for x in coded[i]]
        places = range(len(coded[r["doc_ids"][0]]))
        ends = len(joined) - len(coded[r["doc_ids"][-1]])
        assert any(joined[at : at + r["size"]] == record[: r["size"]] and at + r["size"] > ends for at in places)
    used = Counter(x for r, record in zip(got, records, strict=True) for x in record[: r["size"]])
    assert used == Counter(x for ids in coded.values() for x in ids)
    # Another layout of the input, as on another cluster, changes nothing.
    again, read = written(docs.repartition(7, "text"))
    assert again == got and read(0) == records


def test_training_order_without_ids_and_with_large_vocabularies(spark, tokenizer, tmp_path):
    """A vocabulary made up for the test, with ids above 16 bits."""
    assert shards.id_type(tokenizer).itemsize == 2
    large = Tokenizer(WordLevel({"[UNK]": 0, "sun": 70_000, "moon": 5}, unk_token="[UNK]"))
    large.save(str(tmp_path / "large.json"))
    assert shards.id_type(str(tmp_path / "large.json")).itemsize == 4
    table = spark.createDataFrame([(None, "sun"), (None, "sun"), (None, None), (3, "sun")], "doc_id long, text string")
    folder = "file://" + fresh_folder(spark, "shards").removeprefix("file:")
    got = shards.write_training_order(table, tokenizer, folder).collect()
    assert sorted(str(i) for r in got for i in r["doc_ids"]) == ["3", "None", "None", "None"]


def test_language_by_text_and_by_host(spark, smallest):
    docs = spark.read.parquet(f"{smallest}/documents.parquet").where("length(text) > 200")
    model = language.train(docs.where("doc_id % 2 = 0"))
    held_out = language.score_texts(docs.where("doc_id % 2 = 1").select("lang", "text"), model).collect()
    right = sum(model.languages[int(np.argmax(r["likely"]))] == r["lang"] for r in held_out)
    assert right >= 0.95 * len(held_out)
    assert model.languages[0] != "fr"
    text = docs.where("lang = 'fr'").first()["text"]
    # Many blank pages beside one French one: they must not vote.
    pages = [(0, "http://journal.test/0", f"<html><p>{text}")] + [(i, f"http://journal.test/{i}", [None, "", "<html></html>"][i % 3]) for i in range(1, 13)]
    pages.append((13, None, None))
    got = {r["page_id"]: r for r in language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert len(got) == 14 and {got[i]["language"] for i in range(13)} == {"fr"}
    assert got[0]["text_language"] == "fr" and got[1]["text_language"] is None and got[13]["language"] in model.languages


def test_empty_tables_give_empty_results(spark, docs, tokenizer):
    none = docs.limit(0)
    assert near_dups.near_duplicates(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert packing.pack_documents(none, tokenizer).count() == 0
    assert mixing.take_copies(none).columns == none.columns
    assert credentials.find_credentials(none).count() == 0
    assert line_rules.clean_documents(none).columns == none.columns
    assert exact_dedup.drop_copies(none, exact_dedup.open_index(spark, fresh_folder(spark, "index"))).columns == none.columns
    assert shards.write_training_order(none, tokenizer, fresh_folder(spark, "none")).count() == 0
