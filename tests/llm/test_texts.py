"""Text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitlake.llm import bpe, decontamination, license_scan, ngram_trie, sharding, simhash, toxicity, url_filter
from fitlake.llm.html_tree import ContentModel, extract_pages, labelled_pages

LONG = " ".join(f"w{i}" for i in range(3000))
ODD = [None, "", "  ", "one", "Two words", "a b c d", "A B\tC  d", "a b c d", "a b c e", LONG, LONG + " x", "é ß 漢字 é"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD)] + [(None, "a b c d", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fp string")


def test_near_duplicates_equal_all_pairs(spark, odd):
    prints = [simhash.fingerprint(t) & (1 << 64) - 1 for t in ODD]
    group = list(range(len(ODD)))
    for _ in ODD:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
    found = {r["doc_id"]: r for r in simhash.near_duplicates(odd, "doc_id", "text").collect()}
    assert {i: found[i]["component_id"] for i in range(len(ODD))} == dict(enumerate(group))
    assert found[3]["fingerprint"] == f"{prints[3]:016x}" and found[0]["fingerprint"] == "0" * 16
    kept = simhash.one_of_each_group(odd, "doc_id", "text")
    assert kept.columns == odd.columns
    assert {r["doc_id"] for r in kept.collect()} == {*group, None}


def test_crowded_variants_link_like_the_others(spark, monkeypatch):
    pick = np.random.default_rng(1)
    base = pick.integers(-(2**62), 2**62, 6)
    values = {int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in pick.integers(0, 62, (12, 2))}
    fps = spark.createDataFrame([(v,) for v in values], "fp bigint")
    roots = lambda links: {r["node"]: r["root"] for r in simhash.components(links).collect()}
    usual = roots(simhash.links(fps))
    monkeypatch.setattr(simhash, "CROWDED", 2)
    assert usual and roots(simhash.links(fps)) == usual


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.vocabulary_file()


def test_tokens_equal_those_of_the_tokenizers_library(spark, odd, vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(vocabulary)
    texts = [*ODD, "don't STOP<|endoftext|> ΣΑΣ İx\x1cy", "ab" * 200 + "thing" * 40, "x y 12½"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    for row in bpe.encode_and_decode(docs, "id", "text", vocabulary).collect():
        ids = known.encode(texts[row["id"]] or "", add_special_tokens=False).ids
        assert row["tokens"] == ids
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    words = [f"word{i}" for i in range(400)]
    item = "What is the capital of the smallest island state? It is a town called Yaren by most."
    items = [(1, item), (2, None), (3, " ".join(words[:30])), (3, " ".join(words[:30])), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [
        " ".join(words[100:300]) + " " + item.upper().replace(" ", "\n") + " " + " ".join(words[200:]),
        item.split("?")[0], " ".join(reversed(words[:30])), None, "", " ".join(words[:29]),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.leaked_items(docs, "doc_id", "text", benchmark, "item_id", "text").collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (5, 3)]
    clean = decontamination.without_leaks(docs, "text", benchmark, "item_id", "text")
    assert sorted(r["doc_id"] for r in clean.collect()) == [1, 2, 3, 4]


def test_retrieval_equals_scoring_every_item():
    pick = np.random.default_rng(2)
    draw = lambda n: " ".join(f"t{int(i)}" for i in pick.zipf(1.3, n) % 60)
    index = decontamination.ItemIndex([(i, draw(12)) for i in range(300)])
    for _ in range(40):
        query = {index.row[w] for w in decontamination.words_of(draw(40)) if w in index.row}
        scores = Counter()
        for (word, _), postings in index.postings.items():
            for item, score in postings if word in query else ():
                scores[item] += score
        found = {i for b in range(decontamination.BLOCKS) for i, _ in index.retrieve(list(query), b)}
        assert found == {i for i, s in scores.items() if s >= decontamination.THRESHOLD}


def test_scores_equal_direct_counts(spark, odd, tmp_path):
    odd.filter("doc_id is not null").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    tokens = [(t or "").encode().lower().split() + [b" "] for t in ODD]
    learned = [i % 3 > 0 for i in range(len(ODD))]
    words = Counter(w for t, known in zip(tokens, learned) if known for w in t)
    pairs = Counter(p for t, known in zip(tokens, learned) if known for p in zip([b" ", *t], t))
    total = sum(words.values())
    alone = lambda w: (words[w] + 0.1) / (total + 0.1 * (len(words) + 1))
    both = lambda u, w: (pairs[u, w] + ngram_trie.PRIOR * alone(w)) / (words[u] + ngram_trie.PRIOR)
    found = ngram_trie.score_texts(docs, "doc_id", "text", F.col("doc_id") % 3 > 0).collect()
    assert len(found) == len(ODD)
    for row in found:
        text = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(text), sum(w in words for w in text), total)
        assert row["base_score"] == pytest.approx(sum(log10(alone(w)) for w in text))
        assert row["score"] == pytest.approx(sum(log10(both(*p)) for p in zip([b" ", *text], text)), rel=1e-3, abs=1e-3)


def test_a_frequent_contexts_successors_are_found():
    random = np.random.default_rng(7)
    owners = np.where(random.random(60_000) < 0.5, 3, random.integers(0, 5000, 60_000)).astype(np.uint64)
    keys = np.unique(owners << np.uint64(34) | random.integers(0, 1 << 34, 60_000).astype(np.uint64))
    held, other = keys[::2], keys[1::2]
    codes = (np.arange(len(held)) % 60_000 + 1).astype(np.uint16)
    trie = ngram_trie.Successors(held, codes)
    assert (trie.find(held) == codes).all()
    assert not trie.find(other).any()


def test_first_words_are_divided_over_shards(spark, tmp_path, monkeypatch):
    spark.range(4000).selectExpr("id", "concat('a', id % 900, ' b', id % 700) AS text").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert ngram_trie._heavy(docs, 8)[ngram_trie.xxhash.xxh64_intdigest(ngram_trie.END)] > 1
    scores = lambda: {r["id"]: r["score"] for r in ngram_trie.score_texts(docs, "id", "text", F.lit(True)).collect()}
    whole = scores()
    monkeypatch.setattr(ngram_trie, "SHARD_CHARS", 4000)
    assert scores() == pytest.approx(whole, rel=1e-3)


def test_a_large_benchmark_takes_several_indexes(spark, monkeypatch):
    items = [f"What is the name of river number {i}? It is the winding w{i} of the north." for i in range(9)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = spark.createDataFrame([(i, f"Before it. {t} After it.") for i, t in enumerate(items)] + [(99, "clean"), (100, None)], "doc_id bigint, text string")
    found = lambda: sorted(map(tuple, decontamination.leaked_items(docs, "doc_id", "text", benchmark, "item_id", "text").select("doc_id", "item_id").collect()))
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 4)
    assert len(decontamination.item_groups(benchmark, "item_id", "text")) == 3
    assert found() == [(i, i) for i in range(9)]
    left = decontamination.without_leaks(docs, "text", benchmark, "item_id", "text")
    assert sorted(r["doc_id"] for r in left.collect()) == [99, 100]


@pytest.mark.parametrize("cuts", [[], [5], [-7, 0, 3, 9], list(range(-50, 50, 3))])
def test_ranges_are_counted_boundaries(spark, cuts):
    rows = spark.range(-60, 60).select("id", sharding._range_of(F.col("id"), cuts).alias("range")).collect()
    assert all(r["range"] == sum(cut <= r["id"] for cut in cuts) for r in rows)


def test_shards_are_even_gapless_and_keep_small_groups_together(spark):
    rows = [(i, f"text {i % 2500}", 50 + i % 97) for i in range(4000)] + [(i, "hot", 60) for i in range(4000, 6000)]
    rows += [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, size bigint")
    placed = sharding.shard_by_size(docs, F.col("text"), F.col("size"), 8).toPandas()
    assert len(placed) == len(rows)
    sums = placed.groupby("shard")["size"].sum()
    assert len(sums) == 8 and sums.max() < 1.03 * sums.mean()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in placed.groupby("shard"))
    assert (placed[placed.text != "hot"].groupby("text").shard.nunique() == 1).all()
    assert sharding.shard_by_size(docs.limit(0), F.col("text"), F.col("size")).count() == 0


def test_url_rules_and_learned_verdicts(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "a.net", "/en/")]
    urls = ["http://X.A.net/en/1?q", "https://a.net/de", "http://net.org/", None, "no scheme", "//x", "http://a.net"]
    urls += [f"http://good{i}.example.org/news/{i}" for i in range(30)]
    urls += [f"http://cheap-pills{i}.example.org/buy" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = [r for r in sorted(url_filter.judge_urls(pages, "page_id", "url", rules).collect())]
    assert [(r["host"], r["path"], r["rule"]) for r in found[:7]] == [
        ("x.a.net", "/en/1", "a.net/en/"), ("a.net", "/de", "net/"), ("net.org", "/", None), ("", "", None),
        ("", "", None), ("", "", None), ("a.net", "", None),
    ]
    assert [r["verdict"] for r in found[:2]] == ["allow", "block"]
    assert {r["verdict"] for r in found[7:37]} == {"allow"} and {r["verdict"] for r in found[37:]} == {"block"}


def test_licences_of_headers_files_and_parent_folders(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "x = 1"), (3, "a/b/d.py", "# SPDX-License-Identifier: Apache-2.0\nx"),
        (4, "e/f.py", "no licence here"), (5, None, None), (6, "a/b/g/h.py", ""), (7, "a/b/COPYING", "Licensed under CC BY-NC 4.0."),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(files, "id int, path string, text string"), "id", "path", "text")
    assert {r["id"]: (r["license"], r["origin"], r["origin_path"]) for r in found.collect()} == {
        1: ("MIT", "license_file", None), 2: ("CC-BY-NC-4.0", "inherited", "a/b/COPYING"), 3: ("Apache-2.0", "header", None),
        4: (None, None, None), 5: (None, None, None), 6: ("CC-BY-NC-4.0", "inherited", "a/b/COPYING"),
        7: ("CC-BY-NC-4.0", "license_file", None),
    }


def test_licences_of_full_texts_and_usual_headers(spark):
    texts = dict(license_scan.full_texts())
    gpl = (
        "# Frob is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\n# Frob is distributed in the "
        "hope that it will be useful,\n# but WITHOUT ANY WARRANTY.  See the\n# GNU General Public License for more details.\nx = 1\n"
    )
    mit = "".join(f"// {line}\n" for line in texts["MIT"].splitlines()[2:])
    expected = {f"{name}/LICENSE": (f"Copyright 2020 Some Body\n\n{text}", name) for name, text in texts.items()} | {
        f"{name}/src/a.py": ("x = 1", name) for name in texts
    } | {
        "a.py": (gpl, "GPL-3.0-or-later"), "b.c": (f"{mit}int x;\n", "MIT"), "c.md": ("This project is licensed under the MIT License.", "MIT"),
        "d.txt": ("Mozilla Public License Version 2.0", "MPL-2.0"), "e.txt": ("BSD 3-Clause License", "BSD-3-Clause"),
        "f.js": ("// SPDX-License-Identifier: MPL-2.0", "MPL-2.0"), "g.txt": ("Distributed under the MIT license, see LICENSE for details", "MIT"),
        "h.txt": ("He studied at MIT and then got a license to drive.", None), "i.txt": ("# Copyright 2020 Some Body\nx = 1", None),
    }
    files = spark.createDataFrame([(path, text) for path, (text, _) in expected.items()], "path string, text string")
    found = license_scan.scan_licenses(files.withColumn("id", F.col("path")), "id", "path", "text")
    assert {r["path"]: r["license"] for r in found.collect()} == {path: name for path, (_, name) in expected.items()}


def test_toxicity_learns_insults_on_held_out_texts():
    pick = np.random.default_rng(4)
    # Made-up filler words; "zorgle" and "blimfat" play the insults.
    draw = lambda toxic: " ".join(
        pick.choice(["zorgle", "blimfat"]) if toxic and pick.random() < 0.05 else f"{pick.choice(['ka', 'mo', 'ti'])}{int(i) % 200}"
        for i in pick.integers(0, 10**6, 120)
    )
    labels = [i % 2 for i in range(200)]
    net = toxicity.ToxicityNet().fit([draw(y) for y in labels], labels, steps=80, size=16)
    scores = net.score([draw(y) for y in labels] + [None, "", "nothing " * 5000])
    assert np.mean((scores[:200] >= 0.5) == np.array(labels)) > 0.9
    assert np.isfinite(scores).all()


def test_main_text_without_boilerplate(spark):
    model = ContentModel(labelled_pages())
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
        "<div class='cookie-notice'><p>We use cookies on this site.</p></div><article><h1>A&amp;B</h1><p>First\n <b>part</b> of it.<br>More."
        "<p>Second part.</p><div class='ad'>Buy this now.</div></article><div id='comments'><p>I liked this text.</p></div>"
        "<footer>&copy; me</footer>"
    )
    assert model.extract(page) == "A&B\n\nFirst part of it. More.\n\nSecond part."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id int, url string, html string")
    found = {r["page_id"]: r for r in extract_pages(rows, "page_id", "url", "html").collect()}
    assert found[1]["n_chars"] == len(found[1]["text"]) and found[2]["text"] == found[3]["text"] == ""


@pytest.mark.parametrize("icon", ["<svg class='i'/>", "<svg aria-label='a > b' />", "<svg class='i'><path d='M0'/><title>No</title></svg>"])
def test_text_after_an_icon_stays(icon):
    page = f"<body><article><p>One part of it.</p>{icon}<p>Two parts {icon}of it.</p></article></body>"
    assert ContentModel(labelled_pages()).extract(page) == "One part of it.\n\nTwo parts of it."


def test_white_space_around_an_item_changes_nothing(spark):
    text = "Capital of Nauru? It is Yaren, on the coast."  # an item made up for the test
    assert len({str(decontamination.question_and_answer(t)) for t in (text, f"  {text}", f"\n\n{text} \n")}) == 1
    docs = spark.createDataFrame([(1, f"Some words before. {text} Some words after.")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, f"  {text}")], "item_id bigint, text string")
    assert decontamination.leaked_items(docs, "doc_id", "text", items, "item_id", "text").count() == 1


def test_toxicity_is_learned_from_long_texts_too(spark):
    pick = np.random.default_rng(3)  # words made up for the test; "grubnik" stands for an insult
    draw = lambda toxic: " ".join(["grubnik" if toxic and pick.random() < 0.01 else f"w{n}" for n in pick.integers(0, 300, 2500)])
    rows = [(i, draw(i % 2), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    net = toxicity.train(docs.drop("toxic"), docs.drop("text"), "doc_id", "text", "toxic")
    clean, toxic = net.score([draw(0), draw(1)])
    assert clean < 0.3 <= toxic
