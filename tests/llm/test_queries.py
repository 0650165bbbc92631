"""The columns that queries derive from the operators' results, against plain Python. All rows are made up."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from gridtrace.llm import queries

TEXTS = {
    1: "Mail jo.doe@example.org or call +1 (913) 555-3797 from 10.0.0.255 now.", 2: None, 3: "",
    4: "4111 1111 1111 1111 is a card, 300.1.2.3 no address. Größe 🙂 a@b.c", 5: "Mail jo.doe@example.org or call +1 (913) 555-3797 from 10.0.0.255 now.",
    6: "the quick brown fox jumps over the lazy dog near the old river bank today and rests",
}
ITEM = "quick brown fox jumps over the lazy dog near the old river bank today"


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    save("documents", [(i, t, "en", "s", len(t or "")) for i, t in TEXTS.items()], "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(1, 1, 0), (4, 0, 1)], "doc_id long, quality int, toxic int")
    save("benchmark", [("q7", ITEM), ("q8", "of no match")], "item_id string, text string")
    save("embeddings", [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    return folder


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_ids_and_counts(spark, folder):
    sentencepiece = pytest.importorskip("sentencepiece")
    tiktoken = pytest.importorskip("tiktoken")
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    from gridtrace.llm import byte_codec

    ranks = byte_codec.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_RANKS)).ranks
    library = tiktoken.Encoding("bytes", pat_str=byte_codec.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces, counts, coded = (by_id(query(spark, folder)) for query in (queries.piece_ids, queries.token_totals, queries.byte_ids))
    for i, text in TEXTS.items():
        ids = model.encode(text or "")
        assert tuple(pieces[i])[1:] == (len(ids), digest(",".join(map(str, ids))), digest(model.decode(ids)))
        assert tuple(counts[i])[1:] == (len((text or "").encode()), len(ids), False)
        ids = library.encode_ordinary(text or "")
        assert tuple(coded[i])[1:] == (len(ids), digest(",".join(map(str, ids))), digest(text or ""))


def test_personal_data(spark, folder):
    found = by_id(queries.personal_data(spark, folder))
    place = lambda i, kind, text: f"{kind}:{TEXTS[i].index(text)}:{TEXTS[i].index(text) + len(text)}"
    base = ",".join([place(1, "email", "jo.doe@example.org"), place(1, "phone", "+1 (913) 555-3797"), place(1, "ip", "10.0.0.255")])
    assert tuple(found[1])[1:] == (1, 1, 0, 1, digest(base), base)
    assert tuple(found[2])[1:] == tuple(found[3])[1:] == (0, 0, 0, 0, digest(""), "")
    assert found[4].n_card == 1 and found[4].n_ip == 0 and found[4].n_email == 1


def test_groups_hits_and_scores(spark, folder):
    groups = by_id(queries.near_duplicate_documents(spark, folder))
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in groups.values())
    assert groups[2].fingerprint == "0" * 16 and [groups[i].component_id for i in (1, 5, 2, 3)] == [1, 1, 2, 2]
    hits = by_id(queries.benchmark_hits(spark, folder))
    assert tuple(hits[6])[1:] == (17, 14, 1, digest("q7"), True)
    assert tuple(hits[2])[1:] == (0, 0, 0, digest(""), False)
    scores = by_id(queries.quality_scores(spark, folder))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores.values()) and len(scores) == len(TEXTS)


def test_interactions_and_phrases(spark, folder):
    rows = queries.filter_interactions(spark, folder).collect()
    assert len(rows) == 600 and {r.part for r in rows} == {"en"}
    # All texts are short; two are copies of an earlier one.
    last = {r.filter_order: r for r in rows if r.step == 5}
    assert last["ABCDE"].kept == 0 and last["ABCDE"].redundant == 2 and last["ABCDE"].removed == 0
    assert queries.phrase_collocations(spark, folder).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
