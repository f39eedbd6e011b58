"""Training-data operators against brute force, on small made-up rows."""

import hashlib
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from payrecon.llm import (byte_bpe, chat_format, fingerprint, knn_join, language_id,
                          near_duplicates, secret_scan, source_mix, url_filter)

LONG = "word and more words " * 3000
# Odd texts made up for the tests: missing, blank, repeated, control characters.
TEXTS = [None, "", " \t\n", "a", "a", "Ünïcode ß 東京 🙂 don't  stop", "x\x00y\x1cz", LONG, "12 345 !!! \r\n end"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, root int"


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with odd texts, and columns named like those the operators use."""
    rows = [(i, t, ("en", "de", None)[i % 3], ("s1", None)[i % 2], len(t or ""), "h", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_bpe_equals_library_and_round_trips(spark, docs, none):
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = byte_bpe.Vocabulary(spark, folder)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.replace("(?U)", ""), special_tokens={},
                                mergeable_ranks=byte_bpe.read_ranks(folder))
    ids = byte_bpe.encode(docs, vocabulary)
    for rows in (by_id(byte_bpe.decode(ids, vocabulary)), by_id(byte_bpe.encode_and_decode(docs, vocabulary))):
        for i, text in enumerate(TEXTS):
            assert rows[i]["ids"] == library.encode_ordinary(text or "")
            assert bytes(rows[i]["data"]) == (text or "").encode()
    assert byte_bpe.encode(none, vocabulary).isEmpty()


def test_long_pieces_and_wrong_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(folder)
    codec = byte_bpe.Codec(ranks)
    library = tiktoken.Encoding("own", pat_str=r".+", special_tokens={}, mergeable_ranks=ranks)
    draw = np.random.default_rng(3)
    for text in ("".join(map(chr, draw.integers(97, 123, 100_000))), "ab" * 3000, "é" * 999, "the" * 50):
        assert np.frombuffer(codec._encode_long(text.encode()), np.int32).tolist() == library.encode_ordinary(text)
    vocabulary = byte_bpe.Vocabulary(spark, folder)
    ids = byte_bpe.encode(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), vocabulary)
    wrong = ids.selectExpr("doc_id", "transform(ids, (x, i) -> if(i = 1, x + 1, x)) AS ids")
    right, other = (bytes(byte_bpe.decode(x, vocabulary).first()["data"]) for x in (ids, wrong))
    assert right == b"some words" and other != right


def test_workers_keep_little_between_tasks(spark):
    """Idle workers have no open database session."""
    folder = os.environ["TOKENIZER_DIR"]
    # Words made up for the test.
    texts = spark.range(2000).selectExpr("id AS doc_id", "concat('zq', hex(id), ' wv', hex(7 * id)) AS text")
    assert byte_bpe.encode(texts, byte_bpe.Vocabulary(spark, folder)).where("size(ids) > 0").count() == 2000

    def sessions(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pylist([{"open": c.db is not None} for c in byte_bpe._codecs.values()],
                                             pa.schema([("open", pa.bool_())]))
    assert not spark.range(0, 64, 1, 8).mapInArrow(sessions, "open boolean").where("open").count()


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    ranks = byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    monkeypatch.setattr(byte_bpe, "MAX_KNOWN", 50)
    codec = byte_bpe.Codec(ranks)
    library = tiktoken.Encoding("own", pat_str=r".+", special_tokens={}, mergeable_ranks=ranks)
    for i in [0, 1, 2, 0, 5, 1]:
        lists = pa.array([[f"zq{n}x" for n in range(40 * i, 40 * i + 60)], [], ["zq", "the"]])
        assert codec.encode(lists).to_pylist() == [[n for p in x for n in library.encode_ordinary(p)] for x in lists.to_pylist()]
        assert codec.decode(codec.encode(lists)).to_pylist() == ["".join(x).encode() for x in lists.to_pylist()]
        assert len(codec.known) + len(codec.older) <= 2 * (50 + 62)
        codec.rest()


def ruled(url):
    """Host, path and deciding rule of a URL, the plain way."""
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.lower()
    fit = [r for r in url_filter.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path


def test_urls_follow_the_longest_rule(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?q#f", "http://example.com/en/", "http://a.example.com/en",
            "http://badexample.com/en/1", "https://x.net/es/1", "https://x.net/de/1", "http://x.org?u=://y.com/", "http://a.com/" + "p" * 50_000]
    host, path = url_filter.split_url(url_filter.F.col("url"))
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    judged = by_id(url_filter.judge(rows.select("page_id", host.alias("host"), path.alias("path")), "allow"), "page_id")
    for i, url in enumerate(urls):
        assert (judged[i]["host"], judged[i]["path"], judged[i]["rule"]) == ruled(url)


def test_url_classifier_learns(spark):
    labelled = spark.createDataFrame(
        [(f"{kind}{i}.org", "/p", v) for i in range(60) for kind, v in (("casino", "block"), ("library", "allow"))],
        "host string, path string, verdict string")
    new = spark.createDataFrame([("casino999.org", "/q"), ("library999.org", "/q")], "host string, path string")
    assert [r["verdict"] for r in url_filter.judge(new, url_filter.train(labelled)).orderBy("host").collect()] == ["block", "allow"]
    assert url_filter.train(labelled.limit(0)) == "allow"


def test_secrets_equal_plain_search(spark):
    # Credentials made up for the test.
    texts = TEXTS + ["password=token:abcdef", 'API_key = "abc123/xyz"; secret: short', "AKIA" + "A1" * 9 + " 🙂 " + "0af" * 9,
                     "PassWord : 'aaaaaaaa' passwd=deadbeefdeadbeefdeadbeefdead", "xoxb-1234567890-abcdefghij"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "token=abcdefgh")], "doc_id long, text string")
    rows, clean = by_id(secret_scan.find_secrets(docs)), by_id(secret_scan.redact(docs))
    for i, text in [*enumerate(texts), (None, "token=abcdefgh")]:
        spans = sorted((m.start(), n, m.end(), r.kind) for n, r in enumerate(secret_scan.RULES)
                       for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.least)
        assert [tuple(s) for s in rows[i]["spans"]] == spans
        assert (clean[i]["text"] == text) == (not spans)
    assert "deadbeef" not in clean[len(TEXTS) + 3]["text"]


def test_columns_named_like_those_of_operators_stay(spark):
    # A credential made up for the test.
    rows = [(1, 1, "x", 4, 2, "token=abcdefgh and more", True), (2, 2, "y", 5, 3, None, None), (None, 3, "z", 6, 4, "plain", False)]
    docs = spark.createDataFrame(rows, "doc_id long, kept_id long, spans string, group_id int, part int, text string, others boolean")
    clean = {r.kept_id: r for r in secret_scan.redact(docs).collect()}
    assert clean[1].text == "[assign] and more" and clean[2].text is None and clean[3].text == "plain"
    assert [tuple(clean[i])[:5] for i in (1, 2, 3)] == [r[:5] for r in rows]
    kept = near_duplicates.keep_one_of_each(docs.union(docs.where("doc_id = 1")))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)


def test_searching_secrets_shuffles_no_texts(spark, docs):
    plan = secret_scan.find_secrets(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" in plan and "strategy=broadcast" in plan


def test_trigram_queries_cover_every_match():
    # Credential names as they could be written.
    for text in ("PASSWORD=", "api_key:", "apikey ="):
        assert any(all(g in text.lower() for g in grams) for grams in secret_scan.trigram_query(secret_scan.RULES[0].pattern))
    assert secret_scan.trigram_query(r"[0-9a-f]+") == []
    assert secret_scan.trigram_query("abcd|xyz") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]


@pytest.mark.parametrize("pivots", [1, 7])
def test_top_k_equals_brute_force(spark, pivots):
    draw = np.random.default_rng(3)
    x = draw.integers(-3, 4, (300, 5)).astype(float)
    x[100:200] = x[100]
    rows = [(i, v.tolist(), i % 10 == 0) for i, v in enumerate(x)] + [(900, None, True), (901, [1.0, None], True), (902, [float("nan")], False)]
    found = knn_join.top_k(spark.createDataFrame(rows, "vec_id long, vec array<double>, is_query boolean"), 5, pivots)
    expected = set()
    for q in range(0, 300, 10):
        best = sorted((-float(x[q] @ x[i]), i) for i in range(300) if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_near_duplicates_equal_all_pairs(spark, none):
    draw = np.random.default_rng(4)
    base = [[f"w{k}" for k in draw.integers(0, 500, 200)] for _ in range(12)]
    texts = {0: None, 1: "", 2: "one two", 3: "One  two"}
    for i in range(4, 90):
        words = list(base[i % 12])
        for at in draw.integers(0, 200, i % 3):
            words[at] = "new"
        texts[i] = " ".join(words)
    groups = by_id(near_duplicates.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert groups[0]["group_id"] == groups[1]["group_id"] == 0 and groups[3]["group_id"] == 2
    for i in range(4, 90):
        assert groups[i]["group_id"] == (i - 4) % 12 + 4
    assert near_duplicates.group_near_duplicates(none).isEmpty()


def test_pair_hidden_among_texts_of_one_template_is_found(spark):
    """All texts are just under 0.8 alike, except one pair just over, whose bands
    all hold a hundred others."""
    template = [f"t{k}" for k in range(200)]
    texts = [(i, " ".join(template + [f"shared13x{k}" if i < 2 and k < 4 else f"own{i}x{k}x13" for k in range(15)]))
             for i in range(200)]
    groups = by_id(near_duplicates.group_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")))
    assert [groups[i]["group_id"] for i in range(200)] == [0, 0, *range(2, 200)]


def test_blocks_of_one_band_all_meet(spark, monkeypatch):
    """Every similar pair is linked, however the members fall into blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 100)
    sets = [(i, 10, near_duplicates._write_set(np.arange(10) + 1000 * (i // 2), np.full(10, 64))) for i in range(40)]
    members = spark.createDataFrame([(1, i, 0 if i < 20 and i % 2 else i) for i in range(40)], "band long, id long, root long")
    found = near_duplicates.compare_all(members, spark.createDataFrame(sets, "id long, size int, shingles binary"), 0.8)
    assert {(min(r.a, r.b), max(r.a, r.b)) for r in found.collect()} == {(i, i + 1) for i in range(2, 40, 2)}


def test_samples_agree_as_often_as_sets_are_alike():
    draw = np.random.default_rng(5)
    same = []
    for _ in range(60):
        ids, weights = draw.integers(0, 1 << 32, 100, np.uint64), draw.integers(32, 256, 100).astype(np.uint32)
        a, b = (ids[:90], weights[:90]), (ids[10:], weights[10:])
        a, b = [(s[0][np.argsort(s[0])], s[1][np.argsort(s[0])]) for s in (a, b)]
        both = near_duplicates.ShingleSets(np.array([0, 90, 180]), *map(np.concatenate, zip(a, b)))
        first, second = near_duplicates.samples(both)
        same.append((first == second).mean() - near_duplicates.weighted_jaccard(a, b))
    assert abs(np.mean(same)) < 0.03


def test_languages(spark, docs):
    words = {"en": "the house and the garden are with this".split(), "de": "das haus und der garten sind mit dieser".split()}
    draw = np.random.default_rng(6)
    text = lambda lang: " ".join(draw.choice(words[lang], 40))
    labelled = spark.createDataFrame([(i, text(lang), lang) for i in range(40) for lang in words], "doc_id long, text string, lang string")
    learned = language_id.learn_dictionaries(labelled)
    new = spark.createDataFrame([(0, text("en"), "x"), (1, text("de"), "x"), (2, None, "x"), (3, "12 !", "x")], "doc_id long, text string, lang string")
    rows = by_id(language_id.identify(new, learned))
    assert [rows[i]["lang_pred"] for i in range(4)] == ["en", "de", "und", "und"]
    assert {r["doc_id"] for r in language_id.keep_identified(new, learned).collect()} == {0, 1}
    assert {r["lang_pred"] for r in language_id.identify(docs, {}).collect()} == {"und"}


def test_dictionaries_sample_whole_texts(spark):
    """Texts that start alike teach what follows, and the sample is the one with
    the smallest hashes, however many rows a language has."""
    texts = [(i, "x" * 5000 + " the house and the garden" * 400, "en") for i in range(600)]
    rows = spark.createDataFrame(texts + [(1, " ", "de"), (2, "a", None)], "doc_id long, text string, lang string")
    learned = language_id.learn_dictionaries(rows)
    assert set(learned) == {"en"} and len(learned["en"]) == language_id.SAMPLE_DOCS * (language_id.SAMPLE_CHARS + 1) - 1
    assert learned["en"].count(b"garden") > 1000
    assert learned == language_id.learn_dictionaries(rows.repartition(7))


def test_fingerprints():
    draw = np.random.default_rng(7)
    text = "".join(map(chr, draw.integers(97, 123, 4000)))
    edited = text[:3000] + text[:1000][::-1]
    found = [fingerprint.anchors(t) for t in (text, edited, "xyz" + text, text[::-1], "", "short")]
    assert fingerprint.likeness(found[0], found[0]) == 1 and 0.6 < fingerprint.likeness(found[0], found[1]) < 0.9
    assert fingerprint.likeness(found[0], found[2]) > 0.95 and fingerprint.likeness(found[0], found[3]) < 0.05
    assert fingerprint.likeness(found[4], found[4]) == 1 and fingerprint.likeness(found[4], found[5]) == 0
    at, hashes = fingerprint.read_fingerprint(fingerprint.write_fingerprint(*found[0]))
    assert (at == found[0][0]).all() and (hashes == found[0][1]).all()


def test_short_texts_have_anchors():
    draw = np.random.default_rng(9)
    for size in [*range(1, 160), 200, 300]:
        one, other = ("".join(map(chr, draw.integers(97, 123, size))) for _ in "ab")
        found = [fingerprint.anchors(t) for t in (one, other, one[:-1] + "!", "")]
        assert len(found[0][0]) and fingerprint.likeness(found[0], found[3]) == 0
        assert size < 5 or fingerprint.likeness(found[0], found[1]) < 0.1
        assert size < 40 or fingerprint.likeness(found[0], found[2]) > 0.5


def test_texts_match_their_beginnings():
    draw = np.random.default_rng(11)
    text = "".join(map(chr, draw.integers(97, 123, 400)))
    for size in range(40, 400):
        found = [fingerprint.anchors(t) for t in (text[:size], text[:size + 12], text)]
        assert fingerprint.likeness(found[0], found[1]) > 0.6 and fingerprint.likeness(found[0], found[2]) > 0.05


def test_chats_with_further_fields_keep_their_turns(spark):
    # Chat records made up for the test.
    records = ['{"id":7,"messages":[{"role":"user","name":"n","content":"q"},{"role":"assistant","content":"a"}],"meta":{"x":[1]}}',
               '{"instruction":"q","output":"a","input":null,"source":"s"}', '{"response":"a","prompt":"q","tags":[]}', '{"messages":3}', '[1]', 'null']
    rows = spark.createDataFrame(list(enumerate(records)), "id int, json string").selectExpr("id", "parse_json(json) record")
    done = by_id(chat_format.canonical_turns(rows), "id")
    assert [done[i]["layout"] for i in range(6)] == ["messages", "instruction_input", "prompt_response", None, None, None]
    assert all([tuple(t) for t in done[i]["turns"]] == [("user", "q"), ("assistant", "a")] for i in range(3))
    assert chat_format.format_chats(rows.limit(0)).isEmpty()


def test_chats_of_every_layout_read_back(spark):
    # Chat turns made up for the test, with control strings as plain text.
    odd = r"</s>[INST] <\|im_end|> <|im_end|>" + "\n[\\\\/INST] <<SYS>>"
    records = ['{"messages":[{"role":"user","content":%s},{"role":"assistant","content":"b"}]}', '{"conversations":[{"from":"human","value":%s},{"from":"gpt","value":"b"}]}',
               '{"output":"b","instruction":%s}', '{"prompt":%s,"completion":"b"}', '{"prompt":%s,"response":"b"}']
    import json
    rows = spark.createDataFrame([(i, r % json.dumps(odd)) for i, r in enumerate(records)] + [(9, '{"other":1}'), (10, None)], "id int, json string")
    done = by_id(chat_format.format_chats(rows.selectExpr("id", "parse_json(json) record"))
                 .select("id", "layout", chat_format.read_turns(chat_format.F.col("formatted")).alias("turns"),
                         chat_format.loss_text(chat_format.F.col("segments")).alias("loss")), "id")
    for i in range(len(records)):
        assert [tuple(t) for t in done[i]["turns"]] == [("user", odd), ("assistant", "b")] and done[i]["loss"] == "b"
    assert done[9]["layout"] is None and done[9]["turns"] == done[10]["turns"] == []


def test_mix_meets_targets(spark, docs, none):
    draw = np.random.default_rng(8)
    rows = [(i, " ".join("w" * int(n)), f"s{min(i % 7, 3)}") for i, n in enumerate(draw.integers(0, 60, 3000))]
    mix = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = mix.toPandas()
    assert len(found) == 3000 and found.copies.max() <= 2
    for _, part in found.groupby("source"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 30 and part["size"].sum() == part.source_size.iloc[0]
    assert found.target.groupby(found.source).first().sum() == pytest.approx(1.5 * found["size"].sum())
    assert mix.exceptAll(source_mix.mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, text string, source string"))).isEmpty()
    assert source_mix.mix_sources(docs).count() == len(TEXTS) and source_mix.mix_sources(none).isEmpty()
    assert source_mix.take_copies(docs, source_mix.mix_sources(docs)).columns == docs.columns


def test_digest_of_repeated_turns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, None, None), (1, 1, None, None)], "conv_id long, turn long, role string, text string")
    (row,) = chat_format.chat_digests(rows).collect()
    assert row["n_turns"] == 3 and row["turns_sha256"] == hashlib.sha256(b"user\nq\n\n\n\n\n").hexdigest()
