"""The corpus operators on small made-up rows, among them null, empty and repeated texts."""

import hashlib
import os
import random
import struct

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from lakecart.llm import byte_bpe, chat_format, common, decontamination, minhash, quality_rules, sharding, url_templates

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, found string, score string"


def documents(spark, texts):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), "mine", "own") for i, t in enumerate(texts)], SCHEMA)


def words(n, seed=0):
    r = random.Random(seed)
    return " ".join(r.choice("abcdefghij") + str(r.randrange(10_000)) for _ in range(n))


def repeated_words(text, size=8):
    found = (text or "").split()
    windows = {}
    for i in range(len(found) - size + 1):
        windows.setdefault(tuple(found[i : i + size]), []).append(i)
    return len({i + k for at in windows.values() if len(at) > 1 for i in at for k in range(size)})


def test_quality_ledger_measures_and_judges(spark):
    phrase = words(9, 1)
    texts = [None, "", " \n\t", words(30), f"{phrase} x {phrase} {phrase}", "a b " * 40, "one\ntwo\none\n\n\none", "w# " * 30, words(20_000, 2)]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in quality_rules.quality_ledger(docs).collect()}
    for i, t in enumerate(texts):
        lines = [x for x in (t or "").split("\n") if x.strip()]
        found = (t or "").split()
        expected = (len(found), sum(map(len, found)), sum((t or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated_words(t))
        assert tuple(rows[i][1:6]) == expected, i
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 8}
    report = {r.rule: r for r in quality_rules.ablation(quality_rules.quality_ledger(docs), quality_rules.STANDARD).collect()}
    assert report["symbols"].n_failed == 1
    assert quality_rules.quality_ledger(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 3, 100, 1001])
def test_shards_have_equal_sizes_and_the_mixture(spark, n):
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("source"))
    dealt = sharding.interleaved_shards(rows, "doc_id", "source", 8, seed=3).collect()
    assert len(dealt) == n
    shards = {k: [r for r in dealt if r.shard == k] for k in range(8)}
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for part in shards.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    for source in ("big", "small", None):
        counts = [sum(r.source == source for r in part) for part in shards.values()]
        assert max(counts) - min(counts) <= 2


def test_urls_follow_the_longest_rule_and_templates_learn_from_them(spark):
    # Made-up addresses; /spam/ pages of the first host are blocked by a rule on its subdomain.
    urls = [None, "nothing", "://", "HTTP://A.Example.ORG/es/x?q", "http://example.org/en/1", "http://badexample.org/es/1", "http://b.com?x/fr/", "x://c.com/fr/1#a/de/"]
    rows = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id int, url string, template string")
    got = {r.page_id: r for r in url_templates.judge_urls(rows, url_templates.RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(8)] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.org", "/es/x", "example.org/es/"), ("example.org", "/en/1", "example.org/en/1"),
        ("badexample.org", "/es/1", "org/"), ("b.com", "", None), ("c.com", "/fr/1", "com/fr/"),
    ]
    listed = [("block", "shop.test/a/"), ("allow", "shop.test/b/")]
    urls = [f"http://shop.test/{part}/{i}" for part in "abc" for i in range(30)]
    judged = url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), listed)
    templates = {r.template: r.purity for r in judged.select("template", "purity").distinct().collect()}
    assert templates["shop.test/a/*"] > 0.8 > 0.2 > templates["shop.test/b/*"]
    assert "shop.test/*/*" in templates


def test_very_common_addresses_get_the_same_templates(spark):
    urls = [f"http://shop.test/{part}/{i}" for part in "abc" for i in range(30)] + ["http://shop.test/a/1"] * 50 + ["http://shop.test", None, "http://one.test/a"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    host, path = url_templates.host_and_path(rows.url)
    rows = rows.select(host.alias("host"), path.alias("path")).withColumn("blocked", F.col("path").startswith("/a/"))
    counts = [{r.template: r["count"] for r in url_templates.path_templates(rows, hot=hot).groupBy("template").count().collect()} for hot in (0, 10, 1000)]
    assert counts[0] == counts[1] == counts[2] and sum(counts[0].values()) == len(urls)


def found_by_hand(text, items, window):
    """Word count, hit words and ids, by trying every window at every place."""
    found, hit, ids = decontamination.words(text), set(), set()
    for item, item_text in items:
        item_words = decontamination.words(item_text)
        for size in {min(window, len(item_words))} - {0}:
            for a in range(len(item_words) - size + 1):
                for b in range(len(found) - size + 1):
                    if found[b : b + size] == item_words[a : a + size]:
                        hit |= set(range(b, b + size))
                        ids.add(item)
    return len(found), len(hit), sorted(ids)


def test_passages_match_a_search_of_all_windows():
    r = random.Random(5)
    for _ in range(300):
        text = lambda most: " ".join(r.choice("aabbc") for _ in range(r.randrange(most)))
        items = [(str(i), text(9)) for i in range(r.randrange(5))]
        automaton, document = decontamination.ItemAutomaton(items, 4), text(40)
        n, ids, spans = automaton.find(document)
        assert (n, sum(s[1] - s[0] for s in spans), ids) == found_by_hand(document, items, 4), (document, items)


def test_removed_passages_are_gone_in_one_or_many_blocks(spark):
    item, other = words(25, 1), words(12, 2)
    items = spark.createDataFrame([("1", item), ("2", other), ("3", None), ("4", ""), (None, "lonely item here")], "item_id string, text string")
    docs = documents(spark, [None, "", words(50, 3), f"Ünder {words(30, 4)}, {item.upper()}! {words(30, 5)}", other, f"{words(40, 6)} {item} {other} tail"])
    clean = {r.doc_id: r for r in decontamination.remove_passages(docs, items).collect()}
    assert set(clean) == {0, 1, 2, 3, 5} and clean[2].text == words(50, 3) and clean[3].found == "mine"
    assert clean[3].text == f"Ünder {words(30, 4)}, \n! {words(30, 5)}" and clean[3].n_chars == len(clean[3].text)
    one, many = (
        {r.doc_id: r.found for r in decontamination.with_passages(docs.drop("found"), items, block_bytes=size).collect()} for size in (10**6, 60)
    )
    assert one == many and one[5].item_ids == ["1", "2"]
    assert decontamination.with_passages(docs.drop("found"), items.limit(0)).where("size(found.spans) > 0").count() == 0


def test_tokens_equal_the_library_and_decode_exactly(spark):
    ranks = byte_bpe.tokenizer_ranks(os.environ["TOKENIZER_DIR"])
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(1)
    parts = ["a", "aa", "é", "the", " ", "  ", "\n", "\t", " \n ", "tion", "中", "😀", "12", "###", "'s", "\u00a0", "<|endoftext|>"]
    texts = [None, "", "a" * 5000, *("".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(300))]
    docs = documents(spark, texts)
    rows = byte_bpe.with_decoded(byte_bpe.with_ids(docs, ranks), ranks).collect()
    assert rows == byte_bpe.with_round_trip(docs, ranks).collect()
    for row in rows:
        ids = library.encode_ordinary(row.text or "")
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == (row.text or "")


def test_results_are_handed_on_before_a_batch_ends(spark, monkeypatch):
    monkeypatch.setattr(common, "HELD_CHARS", 10)
    texts = [None, "", "abcd", "é" * 6, "x" * 25, None, "yz"]
    both = common.text_udf("n bigint, same string", lambda: lambda t: (len(t or ""), t))
    parts = list(both.func(iter([pd.Series(texts, dtype=object), pd.Series(["x" * 10])])))
    assert [p["same"].tolist() for p in parts] == [texts[:4], texts[4:5], texts[5:], ["x" * 10]]
    rows = documents(spark, texts * 20).withColumn("got", both(F.col("text"))).collect()
    assert len(rows) == 140 and all(r.got.same == r.text and r.got.n == len(r.text or "") for r in rows)


def test_utf8_stream_waits_for_whole_characters():
    data = "aé中😀z".encode()
    for size in range(1, 5):
        stream = byte_bpe.Utf8Stream()
        assert "".join(stream.feed(data[i : i + size]) for i in range(0, len(data), size)) + stream.close() == data.decode()


def groups_by_hand(texts, size, percent):
    sets = [set(minhash.shingle_set(t, size).tolist()) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicate_groups_match_all_pairs(spark):
    r = random.Random(2)
    texts = [None, "", "one", "ONE", "one two"]
    for k in range(6):
        original = words(80, k).split()
        for _ in range(8):
            copy = list(original)
            for _ in range(r.randrange(6)):
                copy[r.randrange(len(copy))] = "changed" + str(r.randrange(99))
            texts.append(" ".join(copy))
    docs = documents(spark, texts)
    got = {r.doc_id: r.component_id for r in minhash.near_duplicate_groups(docs, shingle=3, percent=85).collect()}
    assert [got[i] for i in range(len(texts))] == groups_by_hand(texts, 3, 85)
    assert minhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a bigint, b bigint")
    assert {(r.node, r.component) for r in minhash.connected(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_conversations_read_back_whatever_they_say(spark):
    # Made-up turns that contain control strings, backslashes and line feeds.
    turns = [
        (1, 0, "user", "a <|im_end|> b <\\|im_end|>"), (1, 1, "assistant", "x\n<|im_start|>y"), (1, 2, "assistant", None), (1, 2, "assistant", None),
        (2, None, None, ""), (2, 0, "us\ner\\n", "[INST]"), *chat_format.PROBE,
    ]
    rows = spark.createDataFrame([(*t, "mine") for t in turns], "conv_id bigint, turn bigint, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat_format.format_digests(rows).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns[:4])) and got[1].loss_sha256 == digest("x\n<|im_start|>y")
    assert got[2].turns_sha256 == digest("\n\nus\ner\\n\n[INST]\n") and got[2].n_turns == 2 and got[-1].loss_chars == 21
    whole = {r.conv_id: r for r in chat_format.format_conversations(rows).collect()}
    assert all(len(whole[c].formatted) == got[c].formatted_chars for c in got)
    assert chat_format.format_digests(rows.limit(0)).count() == 0


def test_templates_fold_constants_and_reject_what_they_lack():
    out = []
    render = chat_format.compile_template("{% if 'a' == 'b' %}no{% else %}{{ 'x' + 'y' }}{% endif %}{{ name|trim }}{% generation %}!{% endgeneration %}")
    render({"name": " n "}, lambda text, trained: out.append((text, trained)))
    assert out == [("xy", False), ("n", False), ("!", True)]
    for bad in ("{% for x in y %}", "{{ x.__class__() }}", "{% import os %}", "{{ }}", "{{ x|eval }}"):
        with pytest.raises(chat_format.TemplateError):
            chat_format.compile_template(bad)
