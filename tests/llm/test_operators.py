"""Corpus operators on small tables with odd rows: nulls, empty and long texts, ties, repeated rows, clashing columns."""

import os
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blightwatch.llm import contamination, fixity, licenses, near_duplicates, packing, personal_data, quality, sharding, top_k, url_filter

WORDS = "river stone cloud amber field quiet north lamp paper glass winter copper orchard signal harbor meadow".split()


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, own string, words int")


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (4, "word"), (4, "word"), (5, "WORD")]


def _components(rows, width):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low))
        n = min(width, len(w))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    return sets, root


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(spark, width):
    rows = [(10, _text(1, 9000)), (11, _text(1, 9000) + " end")]
    for group in range(6):
        base = _text(100 + group, 80).split()
        for copy in range(12):
            own = list(base)
            for place in np.random.default_rng(copy).integers(0, 80, copy % 5):
                own[place] = f"new{copy}"
            rows.append((100 + 20 * group + copy, " ".join(own)))
    found = near_duplicates.near_duplicate_components(spark, _docs(spark, ODD + rows), width=width).collect()
    assert len(found) == len(ODD + rows)
    named = [(i, t) for i, t in ODD + rows if i is not None]
    sets, root = _components(named, width)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), root[row.doc_id], root[row.doc_id] == row.doc_id)
    assert near_duplicates.near_duplicate_components(spark, _docs(spark, [])).count() == 0


def test_templated_pages_are_not_all_compared(spark, monkeypatch):
    # Made-up product pages: 70% of their word pairs are the site's, so many share a band but none is linked,
    # except that every tenth page has a copy with one changed word.
    site = [f"s{i}" for i in range(90)]
    own = lambda i: [f"p{i}x{k}" for k in range(38)]
    rows = [(i, " ".join(site + own(i))) for i in range(1500)] + [(5000 + i, " ".join(site + own(i)[:-1] + ["changed"])) for i in range(0, 1500, 10)]
    compared = []
    links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda texts, classes, pairs, rule: compared.append(pairs.count()) or links(texts, classes, pairs, rule))
    found = near_duplicates.near_duplicate_components(spark, _docs(spark, rows), width=2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - 5000 if i >= 5000 else i for i, _ in rows}
    assert len(compared) == 2 and compared[1] < 5 * len(rows)


@pytest.mark.parametrize("block", [3, 40])
def test_rare_shingles_and_blocks_find_the_same_links(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = []
    for group in range(4):
        base = _text(300 + group, 60).split()
        for copy in range(30):
            changed = list(base)
            for place in range(copy % 9):
                changed[(copy * 7 + place) % 60] = f"n{copy % 11}"
            rows.append((100 * group + copy, " ".join(changed)))
    found = near_duplicates.near_duplicate_components(spark, _docs(spark, rows), width=2).collect()
    assert {r.doc_id: r.component_id for r in found} == _components(rows, 2)[1]


def test_one_text_of_each_group_stays_when_ids_repeat(spark):
    one, two, three = (_text(seed, 300) for seed in (1, 2, 3))
    # id 5 stands for two near-equal texts and two others, one of which has a near copy with a smaller id
    rows = [(5, one), (5, one + " end"), (6, one + " more"), (5, two), (5, three), (4, three + " end")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, rows), "").collect()
    assert sorted((r.doc_id, r.text[:40]) for r in kept) == sorted([(5, one[:40]), (5, two[:40]), (4, three[:40])])


def test_signatures_part_long_unrelated_texts():
    text = _text(1, 3000)
    texts = [text, _text(2, 3000), text + " and more"]
    batch = pa.record_batch({"doc_id": [1, 2, 3], "text_hash": [1, 2, 3], "text": texts})
    rule = near_duplicates.Rule(80, 5, near_duplicates.MISS)
    (sketch,) = near_duplicates._sketch(rule)(iter([batch]))
    first, *others = (np.frombuffer(s, np.uint8) for s in sketch.column("signature").to_pylist())
    likely = near_duplicates._likely(np.array([first, first]), np.array(others), near_duplicates.fewest_matches(0.8, rule.miss))
    assert likely.tolist() == [1]


def test_contamination_matches_brute_force(spark):
    items = [(1, _text(5, 14)), (2, "Solo"), (3, None), (4, "amber LAMP, amber"), (5, _text(5, 14)), (None, "")]
    rows = [*ODD, (20, "x " + _text(5, 12) + " y"), (21, _text(5, 9)), (22, "a solo; amber lamp--AMBER lamp amber É é"), (23, _text(7, 9000) + " " + _text(5, 14))]
    table = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").replace("É", "\0E\0").lower().replace("\0e\0", "É"))
    found = {(r.doc_id, r.text): r for r in contamination.phrase_matches(spark, _docs(spark, rows), table).collect()}
    for i, text in rows:
        own, hit, ids = words(text), set(), set()
        for item, phrase in items:
            w = words(phrase)
            n = min(10, len(w))
            for s in range(len(w) - n + 1 if w else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == w[s : s + n]:
                        hit |= set(range(at, at + n))
                        ids.add(str(item))
        row = found[(i, text)]
        assert (row.n_words, row.hit_positions, row.hit_items) == (len(own), sorted(hit), sorted(ids)), i
        assert row.own == "x"


def test_words_near_each_other_are_found_in_any_order(spark):
    items = [(1, "copper orchard signal"), (2, _text(5, 14)), (3, "solo"), (4, "lamp lamp lamp"), (5, _text(6, 30))]
    shuffled = lambda text, seed: " ".join(np.random.default_rng(seed).permutation(text.split()))
    rows = [(1, "a signal of copper in the orchard"), (2, "copper " + "and " * 30 + "orchard signal"), (3, None), (4, ""), (5, "Solo lamp")]
    rows += [(10 + k, "pad " * k + shuffled(_text(5, 14), k) + " pad" * 9) for k in range(20)]
    rows += [(40 + k, f"{_text(k, 40)} {shuffled(' '.join(_text(6, 30).split()[k:k + 10]), k)} {_text(k + 1, 50)}") for k in range(20)]
    found = contamination.phrase_matches(spark, _docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"), slack=5).collect()
    assert len(found) == len(rows)
    for row in found:
        own, near = (row.text or "").lower().split(), set()
        for item, phrase in items:
            w = phrase.split()
            n = min(10, len(w))
            stretches = [set(own[k : k + n + 5]) for k in range(max(1, len(own) - n - 4))]
            if any(set(w[k : k + n]) <= stretch for k in range(len(w) - n + 1) for stretch in stretches):
                near.add(str(item))
        assert row.near_items == sorted(near), row.doc_id
        assert set(row.hit_items) <= near


def test_contamination_of_very_repetitive_texts(spark):
    docs = _docs(spark, [(1, "same " * 100_000), (2, "same other " * 30)])
    items = spark.createDataFrame([(1, "same " * 200), (2, "other same " * 9)], "item_id long, text string")
    found = {r.doc_id: (len(r.hit_positions), r.hit_items) for r in contamination.phrase_matches(spark, docs, items, slack=5).collect()}
    assert found == {1: (100_000, ["1"]), 2: (60, ["2"])}
    assert contamination.phrase_matches(spark, docs.limit(0), items).count() == 0
    assert contamination.phrase_matches(spark, docs, items.limit(0)).where("size(hit_items) = 0").count() == 2


def test_quality_model_on_held_out_texts(spark):
    texts = [(i, _text(i, 40) if i % 3 else " | ".join(_text(i, 40).split())) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, label int")
    docs = _docs(spark, texts + [(900, None), (901, "")])
    model = quality.train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)]) > 0.95
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    only = quality.train_quality_model(docs, labels.where("label = 1"))
    assert docs.select(only.score(F.col("text")).alias("s")).agg(F.min("s")).first()[0] > 0.5
    assert quality.train_quality_model(docs.limit(0), labels).offset == 0


def test_packed_ids_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(1, None), (2, ""), (3, "two  spaces \n\n and a tab\t. "), (4, "é ü  <|endoftext|> it's 12,5"), (5, _text(1, 6000)), (6, " lead"), (7, "\n \nx y"), *((i, _text(i, i)) for i in range(8, 60))]
    docs = _docs(spark, rows)
    packed = packing.pack_documents(spark, docs).toPandas()
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = packed[packed.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids)
        for piece in own.itertuples():
            assert zlib.crc32(np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes()) == piece.ids_crc32
    used = packed.groupby("sequence_id").length.sum()
    assert used.max() <= 2048 and len(used) == -(-packed.length.sum() // 2048)
    whole = packing.sequence_ids(packing.token_pieces(docs), packing.pack_documents(spark, docs)).collect()
    assert sum(len(r.ids) for r in whole) == 4 * packed.length.sum()
    assert packing.pack_documents(spark, docs.limit(0)).count() == 0


def test_many_groups_are_packed_without_overlap(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 20)
    items = spark.range(500).select(F.col("id").alias("item"), (F.col("id") % 37 + 1).alias("length"))
    placed = packing.pack(spark, items, 100).join(items, "item").toPandas().sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert len(placed) == 500 and ((ends - placed.length) == placed.offset).all() and ends.max() <= 100


def test_personal_data_spans(spark):
    # made-up contact data for the test
    text = "Mail a.b@mail.example.com or +1 (212) 555-0188, host 10.0.0.1 and 999.1.1.1, card 4111 1111 1111 1111, not 4111 1111 1111 1112."
    found = [(k, text[s:e]) for k, s, e in personal_data.exact_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0188")]
    docs = _docs(spark, [*ODD, (30, text), (31, "é" * 5000 + " " + text), (32, "x@" * 3000 + "1" * 50_000)])
    model = personal_data.learn_span_model(docs)
    clean = {r[0]: r[1] for r in docs.select("doc_id", model.redact(F.col("text"))).collect()}
    assert clean[1] is None and clean[2] == "" and clean[4] == "word"
    assert clean[30].startswith("Mail <EMAIL> or <PHONE>, host <IP> and 999.1.1.1, card <CARD>")
    assert personal_data.learn_span_model(docs.limit(0)).find("call 212 555 0188") == []


def test_exact_spans_follow_the_plain_patterns():
    # made-up contact data for the test
    draw = np.random.default_rng(7)
    parts = ["a.b", "@", "x@y.z", "@mail.example.com", ".", " ", "10.0.0.1", "+1 212 555 0188", "4111 1111 1111 1111", "-", "é", "\n", "@@", "%+"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card, phone = re.compile(r"[0-9]([ -]?[0-9])+"), re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for _ in range(400):
        text = "".join(draw.choice(parts, 12))
        plain = [("email", *m.span()) for m in email.finditer(text)]
        plain += [("ip", *m.span()) for m in ip.finditer(text) if all(int(n) < 256 for n in m[0].split("."))]
        plain += [("card", *m.span()) for m in card.finditer(text) if 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
        plain += [("phone", *m.span()) for m in phone.finditer(text) if 9 <= len(digits(m)) <= 15]
        assert personal_data.exact_spans(text) == plain


def test_personal_data_takes_time_in_proportion_to_the_text():
    model = personal_data.SpanModel(np.zeros(16))
    begun = time.process_time()
    for text in ("x@" * 2_500_000, "a@b.c " * 300_000, "212 555 0188 " * 100_000):
        model.find(text)
    assert time.process_time() - begun < 60


def test_license_notices(spark):
    mit = dict(licenses.TEMPLATES)["MIT"]
    wrapped = "é text\n" + re.sub(r"(.{60}\S*) ", r"\1\n", mit) + "\nmore"
    docs = _docs(spark, [*ODD, (40, "Intro.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0."), (41, wrapped), (42, _text(3, 9000) + " the license of the river")])
    found = {(r.doc_id, r.license) for r in licenses.scan_licenses(docs).collect()}
    assert found == {(40, "MIT"), (40, "CC-BY-NC-4.0"), (41, "MIT")}


@pytest.mark.parametrize(
    ("notice", "after", "name"),
    [
        ("Licensed under the MIT License", ". See the LICENSE file for details.", "MIT"),
        ("Released under the MIT License", ". You may use the software for any purpose.", "MIT"),
        ("licensed under the Apache License, Version 2.0", ". See the License for the specific terms of the use in the source.", "Apache-2.0"),
        (dict(licenses.TEMPLATES)["MIT"], " The software is provided to you in the hope that the copy is of use.", "MIT"),
    ],
)
def test_license_notices_amid_other_sentences(notice, after, name):
    before = "All of the files in the source form are "
    found = licenses.Scanner().find(pa.array([before + notice + after, f"{notice}{after} {notice}{after}"]))
    assert [[n["license"] for n in own] for own in found] == [[name], [name] * 2]
    assert (found[0][0]["start"], found[0][0]["end"]) == (len(before), len(before + notice.rstrip(".")))


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("This text is distributed under the terms of the Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("It is available under the Creative Commons Attribution-ShareAlike License 4.0 and others.", "CC-BY-SA-4.0"),
        ("Released under the GNU General Public License v3.0", "GPL-3.0"),
        ("Released under the GNU Lesser General Public License v2.1.", "LGPL-2.1"),
    ],
)
def test_license_names_within_sentences(notice, name):
    assert [n["license"] for n in licenses.Scanner().find(pa.array([notice]))[0]] == [name]


def test_related_licenses_are_told_apart():
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    clauses = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n"
    third = "* Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    notices = {
        gnu.format("General", 2): ["GPL-2.0"],
        gnu.format("General", 3): ["GPL-3.0"],
        gnu.format("Lesser General", "2.1"): ["LGPL-2.1"],
        gnu.format("Lesser General", 3): ["LGPL-3.0"],
        gnu.format("Affero General", 3): ["AGPL-3.0"],
        clauses + "THIS SOFTWARE IS PROVIDED AS IS": ["BSD-2-Clause"],
        clauses + third + "THIS SOFTWARE IS PROVIDED AS IS": ["BSD-3-Clause"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        # no template has this version
        "This work is licensed under a Creative Commons Attribution 2.5 Generic License.": [],
    }
    found = licenses.Scanner().find(pa.array(list(notices)))
    assert [[n["license"] for n in own] for own in found] == list(notices.values())
    alone = licenses.Scanner().find(pa.array([text for _, text in licenses.TEMPLATES]))
    assert [[n["license"] for n in own] for own in alone] == [[name] for name, _ in licenses.TEMPLATES]


def test_shards_are_even_and_gapless(spark):
    # a third of the rows share one key
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.xxhash64("id")).alias("key"), (F.col("id") % 50 + 1).alias("size"), "id", F.lit(1).alias("range"), F.lit(9).alias("slot"))
    found = sharding.shard_rows(spark, rows, 16).toPandas()
    assert sorted(found.id) == list(range(3000)) and set(found.range) == {1}
    assert np.ptp(found.groupby("shard")["size"].sum()) <= 50
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in found.groupby("shard"))
    assert sharding.shard_rows(spark, rows.limit(0), 16).count() == 0


@pytest.mark.parametrize("hot_size", [1, 50])
def test_shards_keep_key_order_around_a_common_key(spark, hot_size):
    hot = F.col("id") % 3 == 0
    rows = spark.range(3000).select(F.when(hot, 0).otherwise(F.xxhash64(F.col("id") % 700)).alias("key"), F.when(hot, hot_size).otherwise(50).alias("size"))
    found = sharding.shard_rows(spark, rows, 16).toPandas().sort_values(["shard", "slot"])
    assert len(found) == 3000 and found.key.is_monotonic_increasing


def test_fixity_audit_finds_each_damage(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "x" * (i * 37 % 5000)) for i in range(700)] + [(None, None, None)], "page_id long, url string, html string")
    records = fixity.archive_records(pages, 300)
    broken = records.where("record_id IS NULL OR record_id <> 20").withColumn("record", F.when(F.col("record_id") == 555, F.lit(b"?")).otherwise(F.col("record")))
    places = {r.record_id: (r.archive, r.offset) for r in records.collect()}
    assert {tuple(r) for r in fixity.audit(spark, records, broken).collect()} == {(*places[20], "missing"), (*places[555], "changed")}
    assert {r.finding for r in fixity.audit(spark, broken, records).collect()} == {"extra", "changed"}
    assert fixity.audit(spark, records, records).count() == 0


def test_pages_without_an_id_are_spread_over_archives(spark):
    pages = spark.createDataFrame([(None, f"http://a/{i}", "x" * (i % 50)) for i in range(3000)] + [(7, None, None)], "page_id long, url string, html string")
    records = fixity.archive_records(pages, 300)
    sizes = {r.archive: r["count"] for r in records.groupBy("archive").count().collect()}
    assert sum(sizes.values()) == 3001 and max(sizes.values()) < 400 and sizes[0] == 1
    assert records.select("archive", "offset").distinct().count() == 3001
    assert fixity.audit(spark, records, records).count() == 0


def test_url_rules_and_learned_verdicts(spark):
    urls = [None, "", "no scheme", "HTTP://A.NET/x", "http://net", "http://xnet/a", "http://b.example.net/en/q?z=/de/", "http://example.com/de/1#a", "ftp://q.org/fr/", "http://É.org/FR/"]
    rows = {r.page_id: r for r in url_filter.judge_urls(spark, spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [rows[i].rule for i in range(10)] == [None, None, None, "net/", None, None, "example.net/en/", "example.com/de/", "org/fr/", None]
    assert (rows[3].host, rows[3].path) == ("a.net", "/x") and (rows[2].host, rows[2].path) == ("", "")
    assert rows[6].verdict == "allow" and {r.verdict for r in rows.values()} <= {"allow", "block"}


def test_suffixes_with_labels_of_one_kind_do_not_decide(spark):
    # made-up URLs: long paths are to be blocked, whatever the suffix, but only such .com pages have labels
    url = lambda i, end, long: f"http://site{i}.{end}/" + ("offer/cheap/now/" * 3 if long else "a")
    labelled = [(url(i, end, long), int(long)) for i in range(10, 70) for end in ("net", "rare") for long in (True, False)]
    labelled += [(url(i, "com", True), 1) for i in range(10, 70)] + [(None, 1), ("http://x.net/", None)]
    labels = spark.createDataFrame(labelled, "url string, label int")
    asked = [url(i, end, long) for i in range(70, 90) for end in ("com", "net", "rare", "new") for long in (True, False)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(asked + asked[:3] + [None])], "page_id long, url string, label string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(spark, pages, rules=(), labelled=labels).collect()}
    assert len(found) == len(asked) + 4
    assert all(found[i] == ("block" if "cheap" in u else "allow") for i, u in enumerate(asked))
    assert url_filter.judge_urls(spark, pages.limit(0)).count() == 0


def test_the_threshold_spares_most_full_scores():
    random = np.random.default_rng(1)
    vectors = random.normal(size=(5_000, 64))
    query = vectors[0]
    partial = np.stack([vectors[:, a : a + 16] @ query[a : a + 16] for a in range(0, 64, 16)])
    total = partial.sum(axis=0)
    cutoff = np.sort(total)[-10]
    resolved = top_k.sufficient(partial, cutoff)
    assert len(resolved) < len(vectors) / 2 and set(np.flatnonzero(total >= cutoff)) <= set(resolved)


@pytest.mark.parametrize("size", [3, 60])
def test_top_k_is_exact(spark, size):
    random = np.random.default_rng(size)
    rows = [(i, [float(x) for x in random.normal(size=6)]) for i in range(size)] + [(200 + i, [1.0] * 6) for i in range(15)]
    odd = [(None, [1.0] * 6), (300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = top_k.top_k(spark, table, table.where("vec_id % 3 = 0"), 10).toPandas()
    whole = {r.vec_id: np.floor(np.array(r.embedding, float) * 1024).astype(int) for r in table.where("vec_id < 300").collect()}
    for query in (i for i in whole if i % 3 == 0):
        best = sorted(((-int(whole[query] @ v), i) for i, v in whole.items() if i != query))[:10]
        own = found[found.query_id == query].sort_values("rank")
        assert list(zip(-own.score, own.vec_id)) == best
