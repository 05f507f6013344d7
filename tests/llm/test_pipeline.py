"""Every stage of the corpus pipeline on small tables with odd rows. All texts and
labels are made up for these tests."""

import random

import pytest

import corpus_pipeline
from tavola.llm.benchmark_overlap import without_benchmark_documents

# The last columns have names that the stages use for columns of their own.
DOCS = "doc_id long, text string, source string, site_key int, score double, items string, component_id string, count int, line string"
EXTRA = (1, 0.5, "i", "c", 2, "l")
LEAK, COPY, NEAR, TOXIC = 500, 501, 502, 503


def sentence(rng: random.Random, n: int = 40) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out = {k: f"Home | About\n{sentence(rng)}" for k in range(100)}
    leak = sentence(rng)
    out |= {LEAK: f"{sentence(rng)} {leak} {sentence(rng)}", COPY: out[3], NEAR: out[4] + " more", TOXIC: f"{sentence(rng)} blorghead snarfing {sentence(rng)}"}
    return out, leak


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts, leak = rows
    rng = random.Random(12)
    labelled = {k: sentence(rng) + (" blorghead snarfing" if k % 2 else "") for k in range(1000, 1200)}
    table = [(k, x, "site", *EXTRA) for k, x in texts.items()]
    table += [(k, x, None, *EXTRA) for k, x in labelled.items()]
    table += [(600, None, None, *[None] * 6), (601, "", "site", *EXTRA), (602, " \n\t", "site", *EXTRA), (603, "one", None, *EXTRA)]
    table += [(604, sentence(rng, 60_000), "long", *EXTRA)]
    spark.createDataFrame(table, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in labelled] + [(None, 1), (5, None)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", leak), ("b", "one"), ("c", None), (None, leak)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_only_what_it_looks_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)
    after = {}
    for name in list(stages)[:-1]:
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns
        after[name] = {r.doc_id: r for r in kept.collect()}
    gone = {name: set(before) - set(kept) for name, kept in after.items()}
    assert gone == {
        "toxicity": {TOXIC, *range(1001, 1200, 2)}, "line dedup": set(), "near copies": {COPY, NEAR}, "benchmark decontamination": {LEAK},
    }
    lines = after["line dedup"]
    assert all(lines[k].text == before[k].text.removeprefix("Home | About\n") for k in before if k < 100)
    assert all(lines[k] == before[k] for k in before if k >= 600)


def test_whole_run(spark, folder):
    batches = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(batches) == {*range(100), *range(600, 605), *range(1000, 1200, 2)}
    assert batches[600].n_tokens == batches[601].n_tokens == 0 and batches[604].n_tokens == 60_000


def test_repeated_rows_and_rows_without_an_id(spark, folder, rows):
    texts, leak = rows
    twice = [(k, texts[k], "site", *EXTRA) for k in (1, COPY, 3, TOXIC)] * 2
    docs = spark.createDataFrame([*twice, (None, f"blorghead snarfing {leak}", None, *[None] * 6), (None, None, None, *[None] * 6)], DOCS)
    left = {name: sorted(r.doc_id or -1 for r in stage(spark, docs, folder).collect()) for name, stage in corpus_pipeline.STAGES}
    everything = sorted([-1, -1, *[1, 3, COPY, TOXIC] * 2])
    # No row here has a label, so nothing is known to be toxic.
    assert left == {
        "toxicity": everything, "line dedup": everything, "near copies": [-1, -1, 1, 1, 3, 3, TOXIC, TOXIC],
        "benchmark decontamination": everything[1:], "packing": everything,
    }
    labelled = docs.union(spark.read.parquet(f"{folder}/documents.parquet").where("doc_id >= 1000"))
    kept = corpus_pipeline.drop_toxic(spark, labelled, folder).where("doc_id < 1000 or doc_id is null")
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 1, 3, 3, COPY, COPY]


def test_empty_tables(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0, name


def test_a_benchmark_in_several_parts(spark, folder):
    docs, benchmark = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "benchmark"))
    ids = lambda kept: sorted(r.doc_id for r in kept.select("doc_id").collect())
    assert ids(without_benchmark_documents(docs, benchmark, broadcast_bytes=100)) == ids(docs.where(f"doc_id != {LEAK}"))
