"""Every corpus job, and the whole pipeline, over stored tables with odd rows, against plain versions."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from blightwatch.llm import queries
from blightwatch.llm.personal_data import luhn
from tests.llm.test_operators import _components
from tests.llm.test_selection import LOWER, _without_repeats

ODD_TEXTS = [None, "", " \n\t ", "word", "WORD", "...", "same " * 5_000, "é" * 300, "x@y.example.org 10.0.0.1 10.0.0.256 +1 212 555 0188"]
ODD_URLS = [None, "", "no scheme", "HTTP://A.NET/x", "http://b.example.net/en/q?z=/de/", "http://example.com/de/1#a", "ftp://q.org/fr/", "a://b://c.net/"]
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


@pytest.fixture(scope="module")
def tables(sf001, tmp_path_factory):
    """The smallest stored tables with odd rows added: their folder, and the rows of each."""
    folder, rows = tmp_path_factory.mktemp("corpus"), {}
    for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
        table = pq.read_table(f"{sf001}/{name}.parquet")
        own = table.to_pylist()
        if name == "documents":
            texts = [*ODD_TEXTS, own[7]["text"], own[8]["text"] + " end", (own[9]["text"] + " ") * 3]
            own += [{"doc_id": 1_000_000 + i, "text": text} for i, text in enumerate(texts)]
        if name == "benchmark":
            own += [{"item_id": 1_000_000 + i, "text": text} for i, text in enumerate([None, "", "Word", own[0]["text"]])]
        if name == "pages":
            own += [{"page_id": 1_000_000 + i, "url": url} for i, url in enumerate(ODD_URLS)]
        if name == "embeddings":
            size = len(own[0]["embedding"])
            own += [{"vec_id": 1_000_000 + 100 * i, "embedding": v} for i, v in enumerate([None, [None] * size, [float("nan")] * size, own[3]["embedding"]])]
        pq.write_table(pa.Table.from_pylist(own, table.schema.remove_metadata()), f"{folder}/{name}.parquet")
        rows[name] = own
    return str(folder), rows


def _texts(tables, name="documents", key="doc_id"):
    return {row[key]: row["text"] or "" for row in tables[1][name]}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))


def test_near_duplicate_groups(spark, tables):
    sets, root = _components(_texts(tables).items(), 2)
    found = queries.near_duplicate_groups(spark, tables[0]).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == sorted((i, len(sets[i]), root[i], root[i] == i) for i in sets)


def test_benchmark_contamination(spark, tables):
    windows = {}
    for item, text in _texts(tables, "benchmark", "item_id").items():
        words = _words(text)
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    expected = []
    for i, text in _texts(tables).items():
        words, hit, items = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    items |= own
                    hit.update(range(k, k + size))
        expected.append((i, len(words), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit)))
    found = queries.benchmark_contamination(spark, tables[0]).collect()
    assert sorted(tuple(r)[:6] for r in found) == sorted(expected)


def test_quality_scores(spark, tables):
    found = queries.quality_scores(spark, tables[0]).collect()
    assert sorted(r.doc_id for r in found) == sorted(_texts(tables))
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)


def test_packed_sequences(spark, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = queries.packed_sequences(spark, tables[0]).toPandas().sort_values(["doc_id", "piece"])
    for i, text in _texts(tables).items():
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 0], 0
        for place, piece in enumerate(packed[packed.doc_id == i].itertuples()):
            assert (piece.piece, piece.start) == (place, at)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(np.array(ids[piece.start : at], "<u4").tobytes())
        assert at == len(ids)
    _assert_gapless(packed)


def _assert_gapless(packed):
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= 2048


def test_nearest_vectors(spark, tables):
    usable = {r["vec_id"]: r["embedding"] for r in tables[1]["embeddings"] if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()}
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in usable.items()}
    expected = []
    for query in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        expected += [(query, place, i, -minus) for place, (minus, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, tables[0]).select("query_id", "rank", "vec_id", "score").collect())) == sorted(expected)


def test_personal_data(spark, tables):
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    texts = _texts(tables)
    found = queries.personal_data(spark, tables[0]).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for row in found:
        own = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, texts[row.doc_id]) if valid(m[0])] for kind, (pattern, valid) in kinds.items()}
        assert tuple(row)[1:5] == tuple(map(len, own.values()))
        exact = [span for spans in own.values() for span in spans]
        assert row.base_sha256 == _sha(",".join(exact)) and set(exact) <= set(row.spans.split(",")) | {""}


def test_license_scan(spark, tables):
    noted = {r.doc_id for r in queries.license_scan(spark, tables[0]).collect()}
    named = {i for i, text in _texts(tables).items() if re.search("(Licensed|Released) under (the|CC) ", text)}
    assert named and noted == named


def test_document_shards(spark, tables):
    texts = _texts(tables)
    found = queries.document_shards(spark, tables[0]).toPandas()
    assert sorted(zip(found.doc_id, found["size"], found.text_crc32, strict=True)) == sorted((i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items())
    assert set(found.law) == {"bytes"} and found.shard.between(0, 15).all() and found.grown_shard.isna().all()
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in found.groupby("shard"))


def test_url_verdicts(spark, tables):
    found = {r.page_id: r for r in queries.url_verdicts(spark, tables[0]).collect()}
    assert len(found) == len(tables[1]["pages"])
    for page in tables[1]["pages"]:
        after = (page["url"] or "").partition("://")[2]
        host = re.match("[^/?#]*", after)[0]
        path = re.match("[^?#]*", after[len(host) :])[0]
        host = host.translate(LOWER)
        fits = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        row = found[page["page_id"]]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == RULES[rule] if rule else row.verdict in ("allow", "block")


def test_resampled_documents(spark, tables):
    counts = {i: len(_words(text)) for i, text in _texts(tables).items()}
    found = {r.doc_id: r for r in queries.resampled_documents(spark, tables[0]).collect()}
    assert {i: r.n_features for i, r in found.items()} == {i: max(0, 2 * n - 1) for i, n in counts.items()}
    able = sorted((i for i, n in counts.items() if n >= 20), key=lambda i: (-found[i].score, i))
    drawn = able[: 25 * len(able) // 100]
    assert {i: r["rank"] for i, r in found.items() if r["rank"]} == {i: place for place, i in enumerate(drawn, 1)}


def test_passages_removed(spark, tables):
    expected = [(i, n, gone, _sha(kept)) for i, n, gone, kept in _without_repeats(_texts(tables).items())]
    assert sorted((str(r[0]), *r[1:4]) for r in queries.passages_removed(spark, tables[0]).collect()) == expected


def test_pipeline(spark, tables):
    texts = _texts(tables)
    packed = corpus_pipeline.run(spark, tables[0]).toPandas()
    kept = set(packed.doc_id)
    assert kept and kept <= set(texts)
    _assert_gapless(packed)
    # what is left holds no near copies and no benchmark texts
    _, root = _components([(i, texts[i]) for i in kept], 5)
    assert root == {i: i for i in kept}
    assert not {r.doc_id for r in queries.benchmark_contamination(spark, tables[0]).where("contaminated").collect()} & kept
