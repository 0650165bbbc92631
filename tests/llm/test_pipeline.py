"""The pipeline's stages on small made-up corpora, one planted case for each decision."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from gridtrace.llm.tables import written

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 150) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["th", "en", "er", "on", "ti"], k=draw.randrange(1, 5))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with good and bad documents; the personal data is made up."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i) if i % 3 else " | ".join(prose(i).split()) for i in range(300)}
    texts |= {400: texts[1], 401: texts[2] + " Mail a.b@example.org now.", 402: prose(402) + " " + prose(999, 40), 403: prose(403) + " Call +1 (913) 555-3797."}
    rows = [(i, t, "en", "x", len(t)) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[4]], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_decision_takes_effect(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = written(stage(spark, docs, folder), "stage")
        left[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
        assert name == "encoding" or docs.columns == columns
    good = [i for i in range(300) if i % 3]
    assert left["quality"] == sorted([*good, 4, 400, 401, 402, 403])
    assert set(left["near-duplicates"]) >= set(good) and 400 not in left["near-duplicates"]
    assert len(left["near-duplicates"]) == len(set(left["near-duplicates"]))
    assert set(left["near-duplicates"]) - set(left["decontamination"]) == {402}
    assert left["personal data"] == left["encoding"] == left["decontamination"]
    rows = {r.doc_id: r for r in docs.collect()}
    assert rows[403].text.endswith("Call [PHONE].") and rows[403].n_chars == len(rows[403].text) and rows[403].n_tokens == len(rows[403].ids)


def test_missing_and_repeated_ids_decide_nothing(spark, folder):
    texts = [(None, prose(1)), (None, prose(1)), (None, prose(2)), (7, prose(2)), (8, prose(4)), (8, prose(5)), (None, prose(999, 40)), (8, prose(999, 40) + " End.")]
    docs = written(spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in texts], COLUMNS), "documents")
    rows = lambda found: sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    kept = [texts[i] for i in (0, 3, 4, 5)]
    assert rows(corpus_pipeline.distinct_documents(spark, docs.where("n_chars > 300"), folder)) == sorted(kept, key=str)
    assert rows(corpus_pipeline.uncontaminated_documents(spark, docs, folder)) == sorted(texts[:6], key=str)


def test_run_gives_the_last_stage(spark, folder):
    assert corpus_pipeline.run(spark, folder).columns == [*(c.split()[0] for c in COLUMNS.split(", ")), "ids", "n_tokens"]


def test_extra_columns_come_through_whatever_their_names(spark, folder):
    extra = {"_row": "long", "row": "string", "Score": "string", "spans": "int", "_pii": "int", "a.b`c": "string", "key": "int", "fingerprint": "string"}
    kind = COLUMNS + "".join(f", `{name.replace('`', '``')}` {type_}" for name, type_ in extra.items())
    texts = [prose(1), None, "", prose(2)]
    docs = written(spark.createDataFrame([(i, t, None, None, len(t or ""), i, "r", "s", 5, 6, "x", 7, "f") for i, t in enumerate(texts)], kind), "documents")
    given = {r.doc_id: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.schema == docs.schema
        assert all(r == given[r.doc_id] for r in found.collect())
    assert corpus_pipeline.masked_documents(spark, docs, folder).count() == 4
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
