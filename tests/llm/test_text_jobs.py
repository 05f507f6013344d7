"""The text jobs on small tables against plain Python, with odd rows: nulls, empty
and long texts, repeated rows, columns with clashing names, and empty tables."""

import hashlib
import pickle
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tavola.llm import main_text as pages
from tavola.llm.benchmark_overlap import PassageSet, benchmark_overlap, without_benchmark_documents, without_benchmark_passages
from tavola.llm.components import components
from tavola.llm.length_buckets import best_boundaries, pack_documents
from tavola.llm.repeated_passages import suffix_ranks, without_repeats
from tavola.llm.sharding import SlotMap, balanced, grown, shard_documents
from tavola.llm.similar_documents import dealt, links, shared_shingles, similar_documents
from tavola.llm.site_lines import without_boilerplate
from tavola.llm.text_bytes import slices
from tavola.llm.toxicity import ToxicityModel, design, features, toxicity_scores, train, without_toxic
from tavola.llm.vector_search import nearest_vectors
from tavola.llm.warc import read_warc, write_warc

DOCS = "doc_id long, text string, spans string, hit_spans int, tokens string, source string"


def made_up_texts(n: int = 60) -> list[str | None]:
    """Texts made up for these tests: copies, near copies, shared passages, odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [[word() for _ in range(rng.randint(3, 120))] for _ in range(n // 3)]
    texts: list[str | None] = [" ".join(x) for x in base] + [" ".join(x).upper() for x in base[:5]]
    for x in base:
        near = [word() if rng.random() < 0.03 else w for w in x]
        texts.append(" ".join(near) + "\n" + " ".join(base[0]))
        texts.append("  ".join(near))
    return [*texts, None, "", " \t\n", "one", "One", "x" * 300, "ab" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "s", 1, "t", None if k % 7 == 0 else "a") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda x: x[0].lower(), text)


def test_similar_documents(docs, texts, nothing):
    sets = {}
    for k, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {k: (len(sets[k]), label[k]) for k in sets}
    assert len(set(label.values())) < len(label) - 10
    assert similar_documents(nothing).count() == 0


def test_large_groups_are_compared_in_blocks(spark):
    groups = spark.createDataFrame([(k, 0 if k < 200 else k) for k in range(500)], "doc_id long, group long")
    visits = spark.createDataFrame([(k, 0) for k in range(200, 500)], "group long, host long")
    tasks, met = {}, set()
    for r in dealt(groups, visits, 50).where("host = 0").collect():
        tasks.setdefault((r.block, r.guests), []).append((r.doc_id, r.member))
    for rows in tasks.values():
        assert len(rows) < 150
        met |= {(min(a, b), max(a, b)) for a, member in rows if member for b, _ in rows}
    assert met >= {(a, b) for a in range(200) for b in range(a, 500)}
    # Near copies of one made-up text, compared in blocks of 4.
    text = [f"w{k}" for k in range(100)]
    near = [(k, " ".join([*text[: 3 * k], f"new{k}", *text[3 * k + 1 :]])) for k in range(30)]
    sets = shared_shingles(spark.createDataFrame(near, "doc_id long, text string"), 5, 75).where("tokens is not null")
    assert {tuple(r) for r in components(links(sets, 75, 4)).collect()} == {(k, 0) for k in range(30)}


def test_without_repeats(docs, texts, nothing):
    seen, expected = set(), {}
    for k, text in sorted(texts.items()):
        data = text.encode()
        off = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                off[i : i + 100] = True
            seen.add(data[i : i + 100])
        spans = int(np.count_nonzero(np.diff(np.concatenate(([0], off.view(np.int8)))) == 1))
        expected[k] = (len(data), int(off.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~off]))
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in without_repeats(docs).collect()} == expected
    assert without_repeats(nothing).count() == 0


def test_suffix_ranks_follow_the_order_of_the_bytes():
    data = b"abracadabra" * 20 + random.Random(6).randbytes(50) + b"abracadabra" * 20
    for width in (1, 5, 8, 13, 100):
        starts = range(len(data) - width + 1)
        ranks = suffix_ranks(np.frombuffer(data, np.uint8), width)[: len(starts)]
        order = {x: k for k, x in enumerate(sorted({data[i : i + width] for i in starts}))}
        assert np.array_equal(np.unique(ranks, return_inverse=True)[1], [order[data[i : i + width]] for i in starts])


@pytest.mark.parametrize("broadcast_bytes", [1 << 24, 40])
def test_benchmark_overlap(spark, docs, texts, nothing, broadcast_bytes):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    items = {"a": texts[1], "b": "one", "c": " ".join(texts[2].split()[:12]), "d": "..", "e": texts[2]}
    benchmark = spark.createDataFrame([*items.items(), ("f", None), (None, "one")], "item_id string, text string")
    windows = {k: {tuple(w[i : i + min(10, len(w))]) for i in range(max(1, len(w) - 9))} for k, t in items.items() if (w := words(t))}
    got = {r.doc_id: r for r in benchmark_overlap(docs, benchmark, broadcast_bytes=broadcast_bytes).collect()}
    for k, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item, all_windows in windows.items():
            for x in all_windows:
                for i in range(len(own) - len(x) + 1):
                    if tuple(own[i : i + len(x)]) == x:
                        hit.update(range(i, i + len(x)))
                        found.add(item)
        assert (got[k].n_words, sum(s["last"] - s["first"] + 1 for s in got[k].spans), got[k]["items"]) == (len(own), len(hit), sorted(found))
    kept = {r.doc_id for r in without_benchmark_documents(docs, benchmark).collect()}
    assert 1 not in kept and {3, 4} <= kept
    cut = without_benchmark_passages(docs, benchmark)
    assert cut.columns == docs.columns
    cut = {r.doc_id: r.text for r in cut.collect()}
    assert cut[1].strip() == "" and cut[3] == texts[3]
    assert benchmark_overlap(nothing, benchmark).count() == 0
    assert benchmark_overlap(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


def test_repeated_rows_and_all_parts_of_a_benchmark(spark):
    # Ids repeat or are null; the items fit into one part or take several.
    letters = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()
    texts = [" ".join(letters), " ".join(letters[:15]), "x " * 40, None]
    docs = spark.createDataFrame([(k, text, n) for k in (1, 1, None) for n, text in enumerate(texts)], "doc_id long, text string, items int")
    items = [("p", " ".join(letters[:12])), ("q", " ".join(letters[8:20])), ("r", "x " * 30), ("r", "x " * 30), ("s", "Z")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    plain = lambda rows: sorted(map(repr, rows.collect()))
    one, many = (benchmark_overlap(docs, benchmark, broadcast_bytes=size) for size in (1 << 24, 30))
    assert plain(one) == plain(many)
    hits = Counter((tuple((x["first"], x["last"]) for x in r.spans), tuple(r["items"])) for r in one.collect())
    assert hits == {(((0, 19), (25, 25)), ("p", "q", "s")): 3, (((0, 11),), ("p",)): 3, (((0, 39),), ("r",)): 3, ((), ()): 3}


def test_benchmark_windows_take_little_memory():
    rng = np.random.default_rng(4)
    items = [(str(k), " ".join(map(str, rng.integers(10**5, 10**6, 3000)))) for k in range(100)]
    size = len(pickle.dumps(PassageSet(items, 10)))
    assert size < 6 * sum(len(text) for _, text in items) + (1 << 22)


def test_site_lines(spark, nothing):
    rows = [(k, f"menu\nStory {k} is told here at length.\n\n menu ", "s", 1, "t", "site") for k in range(20)]
    rows += [(k, "A copied article that many pages hold.\nmenu", "s", 1, "t", "site") for k in range(20, 40)]
    rows += [(40, "menu\nA page of another site.", "s", 1, "t", None), (41, None, "s", 1, "t", "site"), (42, "", "s", 1, "t", "site")]
    got = {r.doc_id: r for r in without_boilerplate(spark.createDataFrame(rows, DOCS), counts=True).collect()}
    assert got[3].text == "Story 3 is told here at length.\n" and (got[3].n_lines, got[3].n_dropped) == (4, 2)
    assert got[25].text == "A copied article that many pages hold."
    assert got[40].text.startswith("menu") and got[41].text is None and got[42].text == ""
    assert without_boilerplate(nothing).count() == 0


def test_rare_site_lines_go_and_near_copies_stay(spark):
    # All texts are made up for this test.
    rng = random.Random(8)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    article = [line(15) for _ in range(8)]
    own = {k: line(60) for k in range(400)}
    rows = [(k, f"Site head\n{x}\nSite foot" if k < 12 else x, "s", 1, "t", "site") for k, x in own.items()]
    rows += [(400 + k, "\n".join(article[: k % 8] + [f"edit{k} {article[k % 8]}"] + article[k % 8 + 1 :]), "s", 1, "t", "site") for k in range(40)]
    got = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == own | {r[0]: r[1] for r in rows if r[0] >= 400}


def test_long_menus_go_and_the_stories_beside_them_stay(spark):
    # All texts are made up for this test.
    rng = random.Random(9)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    menu, article = [line(8) for _ in range(40)], [line(15) for _ in range(8)]
    stories = {k: line(25) for k in range(200)}
    copies = {200 + k: [*article[: k % 8], article[k % 8].replace(" ", f" edit{k} ", 1), *article[k % 8 + 1 :]] for k in range(30)}
    rows = [(k, "\n".join([*menu, x]), "s", 1, "t", "site") for k, x in stories.items()]
    rows += [(k, "\n".join([*menu, *x]), "s", 1, "t", "site") for k, x in copies.items()]
    cut = without_boilerplate(spark.createDataFrame(rows, DOCS))
    got = {r.doc_id: r.text for r in cut.collect()}
    assert got == stories | {k: "\n".join(x) for k, x in copies.items()}
    groups = {r.doc_id: r.component_id for r in similar_documents(cut).collect()}
    assert all(groups[k] == k for k in stories)


def test_pages_that_are_mostly_site_lines_lose_them(spark):
    rows = [(k, f"Home and news and sport and weather\nStory {k} of {k * k}.\nAll about this site", "s", 1, "t", "site") for k in range(20)]
    got = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {k: f"Story {k} of {k * k}." for k in range(20)}


def test_sharding(spark, docs, texts, nothing, scratch):
    rows = shard_documents(docs, 4, map_path=f"{scratch}/map").collect()
    assert {r.doc_id: r.size for r in rows} == {k: len(t.encode()) + 8 for k, t in texts.items()}
    for shard in range(4):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    first = SlotMap.load(spark, f"{scratch}/map")
    assert all(first.shard_of[r.virtual_slot] == r.shard for r in rows)
    sizes = [random.Random(k).randint(0, 100) for k in range(1000)]
    old = balanced(sizes, 5)
    new = grown(old, sizes)
    assert new.version == 2 and all(b in (a, 5) for a, b in zip(old.shard_of, new.shard_of, strict=True))
    load = Counter()
    for shard, size in zip(new.shard_of, sizes, strict=True):
        load[shard] += size
    assert max(load.values()) < 1.02 * min(load.values())
    new.save(spark, f"{scratch}/map")
    assert SlotMap.load(spark, f"{scratch}/map") == new and SlotMap.load(spark, f"{scratch}/map", 1) == first
    assert shard_documents(nothing).count() == 0


def test_packing(docs, texts, nothing):
    lengths, counts = [2, 3, 7, 8, 20], [5, 1, 4, 2, 1]
    cost = lambda bounds: sum(c * next(b for b in bounds if b >= n) for n, c in zip(lengths, counts, strict=True))
    every = [[*x, 20] for x in ([a, b] for a in lengths[:-1] for b in lengths[:-1] if a < b)]
    assert cost(best_boundaries(lengths, counts, 3)) == min(map(cost, every))
    rows = pack_documents(docs, 4, 256).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {k: len(t.split()) for k, t in texts.items()}
    batches = Counter(r.batch_id for r in rows)
    assert all(r.n_tokens <= r.padded_length and (batches[r.batch_id] * r.padded_length <= 256 or batches[r.batch_id] == 1) for r in rows)
    assert pack_documents(nothing).count() == 0


def test_vector_search(spark):
    rng = np.random.default_rng(3)
    vectors = {k: rng.normal(size=8).round(1).tolist() for k in range(300)}
    vectors |= {k: vectors[0] for k in range(300, 340)}
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = {k: np.floor(64 * np.array(v)).astype(int) for k, v in vectors.items()}
    expected = []
    for q in range(0, 340, 20):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:20]
        expected += [(q, rank + 1, k, -score) for rank, (score, k) in enumerate(best)]
    asks = F.col("vec_id") % 20 == 0
    assert sorted(map(tuple, nearest_vectors(table, asks).collect())) == expected
    assert nearest_vectors(table.where("vec_id in (0, 1)"), asks).collect()[0].vec_id == 1
    assert nearest_vectors(table.limit(0), asks).count() == 0


def test_toxicity_is_fair_to_group_mentions(spark, nothing):
    # Insults and group terms are made up or neutral; in these labels the term "women"
    # occurs mostly in toxic texts.
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choice("tree river house music garden bread cloud stone light road".split()) for _ in range(12))
    rows, labels = [], []
    for k in range(400):
        toxic = k % 4 == 0
        term = " women" if rng.random() < (0.8 if toxic else 0.02) else ""
        rows.append((k, plain() + (" blorghead" if toxic and rng.random() < 0.9 else "") + term, "s", 1, "t", None))
        labels.append((k, int(toxic)))
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    mention = plain()
    test = spark.createDataFrame([(1, f"{mention} women", "", 1, "", ""), (5, f"{mention} men", "", 1, "", ""), (2, "you blorghead", "", 1, "", ""), (3, None, "", 1, "", ""), (4, "", "", 1, "", "")], DOCS)
    scores = lambda model: {r.doc_id: r.score for r in toxicity_scores(test, model).collect()}
    fair, unfair = scores(train(docs, labels, fairness=10.0)), scores(train(docs, labels, fairness=0.0))
    gap = lambda x: abs(np.log(x[1] / (1 - x[1])) - np.log(x[5] / (1 - x[5])))
    assert gap(fair) < 0.2 * gap(unfair)
    assert fair[1] < 0.5 < fair[2] and fair[3] == fair[4] < 0.5
    kept = without_toxic(test, train(docs, labels))
    assert kept.columns == test.columns and {r.doc_id for r in kept.collect()} >= {3, 4}
    assert scores(train(nothing, labels))[2] == 0.5


def test_group_terms_are_swapped_within_their_language(spark):
    rows = spark.createDataFrame([("Die Frauen, sagt er", 0), ("les femmes!", 1), ("no hay nada", 0), (None, 0)], "text string, toxic int")
    hashes = np.unique(features(next(slices(pa.array(["frauen männer schwule femmes hommes jóvenes senioren"]))))[1])
    known = ToxicityModel(hashes, np.zeros(len(hashes)), 0.0)
    twins = [twin for _, own, twin in design(rows, known, [["frauen", "männer"], ["femmes", "hommes"], []])]
    held = lambda text: known.present(next(slices(pa.array([text]))))[1].tolist()
    assert twins == [held("männer"), held("hommes"), None, None]


def test_archives_round_trip(spark, scratch):
    rng = random.Random(2)
    html = [f"<p>{rng.random()} é</p>" * rng.randint(1, 400) for _ in range(50)]
    rows = [(k, f"http://a.example/{k} x", text) for k, text in enumerate(html)]
    rows += [(60, None, html[0]), (61, "http://b.example/", html[0]), (62, "u", None), (63, "u", "")]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), f"{scratch}/warc")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = {r.record_id: r for r in read_warc(spark, f"{scratch}/warc").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert len(got) == len(rows)
    for k, _, text in rows:
        r, data = got[f"<urn:page:{k}>"], (text or "").encode()
        last = max(x[0] for x in rows if (x[2] or "") == (text or ""))
        assert r.payload_bytes == len(data)
        assert r.refers_to == (None if last == k else f"<urn:page:{last}>")
        assert r.warc_type == "revisit" or bytes(r.payload) == data


def test_members_cut_by_a_magic_inside_them():
    from tavola.llm import warc

    member = warc.gzip.compress(hashlib.sha512(b"x").digest() * 2, 0)
    inner = warc.gzip.compress(b"a" + warc.MAGIC + b"b", 0)
    pieces = (b"tail" + member + inner + member).split(warc.MAGIC)
    found = list(warc.assembled(pieces))
    assert [x for x, _ in found if x is not None] == [hashlib.sha512(b"x").digest() * 2, b"a" + warc.MAGIC + b"b", hashlib.sha512(b"x").digest() * 2]


def test_main_text():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><ul><li><a>Home</a></li></ul></nav>"
        f"<article><header><h1>A &amp; B</h1></header><p>First\n part<br>goes on {'and on ' * 20}</p><div class='ad-box'>Buy</div><p>Last.</p></article>"
        "<section id=comments><p>Nice!</p></section><footer>Imprint</footer><script>var a='<p>x</p>'</script></body></html>"
    )
    assert pages.main_text(page) == f"A & B\n\nFirst part goes on {'and on ' * 20}".strip() + "\n\nLast."
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p></p>") == ""
    assert pages.main_text("<nav>never closed<p>Short text.") == "never closed\n\nShort text."


def test_main_text_inside_layout_wrappers():
    text = "A long story is told here. " * 8
    for names in ("content right-sidebar", "layout has-sidebar", "post no-comments", "has-sidebar"):
        assert pages.main_text(f"<div class='{names}'><p>{text}</p></div>") == text.strip()
    for wrapper in ("div class=sidebar", "form", "div id=nav-page"):
        for part in ("article", "main", "h1"):
            page = f"<{wrapper}><{part}>Title</{part}><p>{text}</p></{wrapper.split()[0]}>"
            assert pages.main_text(page) == f"Title\n\n{text.strip()}"
    comments = f"<div class='widget comments'><article>{text}</article></div>"
    assert pages.main_text(f"<article><p>{text}</p></article>{comments}") == text.strip()


def test_letters_that_grow_in_lower_case_do_not_move_the_menu():
    text = "A long story is told here. " * 8 + "İ" * 40
    page = f"<article><p>{text}</p><NAV><li>Home</li><li>News</li></NAV><p>The end.</p></article>"
    assert pages.main_text(page) == f"{text}\n\nThe end."


def test_names_are_judged_by_what_the_element_holds():
    text = "A long story is told here. " * 8
    inside = lambda names, part: pages.main_text(f"<article><p>{text}</p><section class='{names}'>{part}</section></article>")
    for names in ("related-work", "social-history"):
        assert inside(names, f"<p>{text} <a>One source</a></p>") == f"{text.strip()}\n\n{text}One source"
    teasers = "<p><a>Another story of the day</a> It begins here and goes on for some more words.</p>" * 4
    for names in ("related-posts", "related", "user-comments", "widget ad-box", "card sponsored-story"):
        assert inside(names, teasers) == text.strip()
    assert inside("card ad-free", f"<p>{text}</p>") == f"{text.strip()}\n\n{text.strip()}"


def test_long_broken_pages_take_linear_time():
    # Markup broken on purpose: each page has about a megabyte of parts that never end.
    text = "A long story is told here. " * 8
    for part in ("<div class=ad>", "<a ", "<script>", "a > b <a ", "<a '>'", "<div class=related-x>"):
        start = time.process_time()
        got = pages.main_text(f"<article><p>{text}</p></article>" + part * (1_000_000 // len(part)))
        assert text.strip() in got and time.process_time() - start < 10
    nested = "<div class=ad>" * 30_000 + f"<h1>Title</h1>{text}" + "</div>" * 30_000
    assert pages.main_text(nested) == f"Title\n\n{text.strip()}"


def test_main_text_keeps_short_lines_of_an_article():
    text = "A long story is told here. " * 8
    skipped = f"<nav>{'<li>Part</li>' * 5}</nav>"
    for name in ("article", "main"):
        page = f"<p>Welcome</p>{skipped}<{name}><h1>Short title</h1>{skipped}<p>{text}</p>{skipped}<p>The end.</p></{name}>{skipped}<p>Imprint</p>"
        assert pages.main_text(page) == f"Short title\n\n{text.strip()}\n\nThe end."
    assert pages.main_text(f"<article><h1>Title</h1>{skipped}<p>Short text.</p></article>") == "Title\n\nShort text."
