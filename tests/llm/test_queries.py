"""The jobs over whole tables against plain Python: every column of their results,
with odd rows in the tables. All texts and pages are made up for these tests."""

import base64
import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from tavola.llm import queries

LETTERS = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()


def text_of(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghiß") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with small tables, and their rows."""
    rng = random.Random(11)
    folder = str(tmp_path_factory.mktemp("tables"))
    footer = text_of(rng, 40)
    texts = [text_of(rng, rng.randint(1, 60)) + (f"\n{footer}" if k % 3 == 0 else "") for k in range(90)]
    texts += [texts[0], re.sub("[a-z]", lambda x: x[0].upper(), texts[1]), " ".join(LETTERS), f"x {' '.join(LETTERS[:14])} x", None, "", " \n", "Ω", text_of(rng, 30_000)]
    docs = [(k, text, rng.choice(["en", None]), f"site{k % 2}", len(text or ""), "t") for k, text in enumerate(texts)]
    items = [("b10", " ".join(LETTERS[:12])), ("b9", " ".join(LETTERS[9:20])), ("a,b", "Ω"), ("n", None), (None, "x"), ("e", "")]
    labels = [(k, k % 2, int(k % 4 == 0)) for k in range(0, 90, 2)] + [(None, 1, 1), (3, None, None), (9999, 1, 1)]
    html = [f"<article><h1>Page {k}</h1><p>{text_of(rng, 50)}</p></article><nav>Menu</nav>" for k in range(30)]
    long = "<p>" + rng.randbytes(9 << 20).hex() + "</p>"
    pages = [(k, f"http://a.example/{k}", x, "u") for k, x in enumerate([*html, html[0], html[1], html[0], None, "", long])]
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long, size string"),
        ("benchmark", items, "item_id string, text string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("pages", pages, "page_id long, url string, html string, record_type string"),
    ):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, {r[0]: r[1] for r in docs}, dict(items), {r[0]: r[2] for r in pages}


def test_document_shards(spark, tables):
    folder, texts, *_ = tables
    rows = queries.document_shards(spark, folder).collect()
    data = {k: (text or "").encode() for k, text in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in rows} == {k: (len(x) + 8, zlib.crc32(x), "bytes", None) for k, x in data.items()}
    load, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(load) <= set(range(24))
    # Besides the one very long text, shards are equal up to the longest of the others.
    rest = sorted(load[k] for k in range(24))[:-1]
    assert rest[-1] - rest[0] <= sorted(map(len, data.values()))[-2] + 8


def test_document_repeats(spark, tables):
    folder, texts, *_ = tables
    seen, expected = set(), {}
    for k, text in sorted(texts.items()):
        data, end, kept, spans = (text or "").encode(), 0, bytearray(), 0
        for i in range(len(data)):
            window = data[i : i + 100]
            if len(window) == 100:
                if window in seen:
                    spans += i > end or not end
                    end = i + 100
                seen.add(window)
            if i >= end:
                kept.append(data[i])
        expected[k] = (len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in queries.document_repeats(spark, folder).collect()} == expected
    assert sum(x[2] for x in expected.values()) > 25


def test_benchmark_leaks(spark, tables):
    folder, texts, items, _ = tables
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    windows = {(tuple(w[i : i + 10]), k) for k, text in items.items() if k and (w := words(text)) for i in range(max(1, len(w) - 9))}
    expected = {}
    for k, text in texts.items():
        own, hit, found = words(text), set(), set()
        for x, item in windows:
            for i in range(len(own) - len(x) + 1):
                if own[i] == x[0] and tuple(own[i : i + len(x)]) == x:
                    hit.update(range(i, i + len(x)))
                    found.add(item)
        expected[k] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    assert {r[0]: tuple(r)[1:] for r in queries.benchmark_leaks(spark, folder).collect()} == expected
    assert sum(x[4] for x in expected.values()) == 3


def test_document_toxicity(spark, tables):
    folder, texts, *_ = tables
    rows = queries.document_toxicity(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {k: zlib.crc32(str(k).encode()) % 5 == 0 for k in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_page_archive(spark, tables):
    folder, *_, pages = tables
    data = {k: (x or "").encode() for k, x in pages.items()}
    last = {x: k for k, x in sorted(data.items())}
    expected = {
        k: (len(x), base64.b32encode(hashlib.sha1(x).digest()).decode(), *(("response", None) if last[x] == k else ("revisit", last[x])))
        for k, x in data.items()
    }
    rows = queries.page_archive(spark, folder).collect()
    assert len(rows) == len(pages)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == expected


def test_page_texts(spark, tables):
    folder, *_, pages = tables
    rows = queries.page_texts(spark, folder).collect()
    plain = lambda x: "\n\n".join(re.findall(r"<(?:h1|p)>(.*?)</", x or ""))
    assert {r.page_id: (r.url, r.text, r.n_chars) for r in rows} == {k: (f"http://a.example/{k}", plain(x), len(plain(x))) for k, x in pages.items()}


def test_every_document_stays_in_groups_lines_and_batches(spark, tables):
    folder, texts, *_ = tables
    groups = {r.doc_id: r.component_id for r in queries.document_groups(spark, folder).collect()}
    assert set(groups) == set(texts) and groups[90] == 0 and groups[91] == 1
    for job in (queries.document_lines, queries.document_batches):
        assert sorted(r.doc_id for r in job(spark, folder).collect()) == sorted(texts)
