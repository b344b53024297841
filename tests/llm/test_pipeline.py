import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from holdfast.llm.corpus import DOCUMENT_COLUMNS
from holdfast.llm.queries import WORD_VOCABULARY_FILE
from holdfast.llm.tokens import resolve_tokenizer_path
from holdfast.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    table,
    unpack_sequences,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_only_injected_bad_data(spark, data):
    high_quality_ids = {
        label["doc_id"] for label in table(data, "labels") if label["quality"]
    }
    texts = [
        doc["text"]
        for doc in table(data, "documents")
        if doc["doc_id"] in high_quality_ids
    ]
    clean_texts = [
        text
        for text in texts
        if len(text) > 2000 and "=" not in text and "AKIA" not in text
    ]
    # The spam text and the password are synthetic.
    injected_texts = [
        "BUY!! NOW!! CHEAP!! " * 60,
        clean_texts[0],
        mutate_text(clean_texts[1], 2, seed=0),
    ]
    input_texts = [
        *clean_texts[:3],
        f"{clean_texts[3]} password=made-up-1",
        *injected_texts,
    ]
    docs_df = make_documents_df(spark, input_texts)
    rows_by_stage = {}
    for name, stage in STAGES.items():
        docs_df = materialize(stage(spark, docs_df, data))
        rows_by_stage[name] = docs_df.orderBy("doc_id").collect()
    ids_by_stage = {
        name: sorted({row.doc_id for row in rows})
        for name, rows in rows_by_stage.items()
    }
    assert ids_by_stage["quality"] == ids_by_stage["language"] == [0, 1, 2, 3, 5, 6]
    assert (
        ids_by_stage["near_dedup"]
        == ids_by_stage["secrets"]
        == ids_by_stage["packing"]
        == [0, 1, 2, 3]
    )
    assert [row.text for row in rows_by_stage["secrets"]] == [
        *clean_texts[:3],
        f"{clean_texts[3]} [SECRET]",
    ]
    assert all(
        (row.n_chars, row.lang) == (len(row.text), None)
        for row in rows_by_stage["secrets"]
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_data, name):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, "x", "the and"],
        [*range(len(EDGE_CASE_TEXTS)), 3, None],
    )
    result_df = STAGES[name](spark, docs_df, small_data)
    assert (
        name == "packing"
        or result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
    )
    ids = [row.doc_id for row in result_df.collect()]
    if name == "language":
        assert None in ids and not {0, 1, 2} & set(ids)
    elif name == "quality":
        assert ids.count(0) == ids.count(1) and ids.count(3) in (0, 2)
    else:
        assert set(ids) == {*range(len(EDGE_CASE_TEXTS)), None}
        assert ids.count(3) == (1 if name == "near_dedup" else 2)
    assert STAGES[name](spark, docs_df.limit(0), small_data).collect() == []


def test_full_pipeline_deduplicates_and_drops_low_quality_documents(spark, small_data):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small_data).collect()
    }
    texts = {doc["doc_id"]: doc["text"] for doc in table(small_data, "documents")}
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )
    low_quality_ids = {
        label["doc_id"] for label in table(small_data, "labels") if not label["quality"]
    }
    assert not low_quality_ids & packed_ids


def test_export_contains_redacted_documents_and_all_tokens(spark, data, tmp_path):
    corpus_pipeline.export(spark, data, str(tmp_path))
    texts = {doc["doc_id"]: doc["text"] for doc in table(tmp_path, "documents")}
    assert any("[SECRET]" in text for text in texts.values())
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_VOCABULARY_FILE)))
    assert unpack_sequences(tmp_path) == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
