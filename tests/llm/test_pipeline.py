import pytest

import corpus_pipeline
from plumecast.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.support import collect_by_id, create_df, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Fake credential used only for testing.
SECRET = "password=4be1f09c7d3a62e8b5"


@pytest.fixture
def item(spark, prose, tmp_path) -> str:
    text = prose.text(30)
    create_df(spark, [(1, text)], "item_id BIGINT, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return text


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, prose, tmp_path, item
):
    clean_texts = {
        doc_id: prose.text(120, ["north", "south"][doc_id % 2]) for doc_id in range(100)
    }
    dirty_texts = {
        100: clean_texts[0],
        101: prose.reworded(clean_texts[1], 1),
        102: f"{prose.text(100)} {item}",
        103: f"{clean_texts[3][::-1][:20]} {prose.text(100, 'south')} {SECRET} end",
        104: "Съешь же ещё этих мягких французских булок",
        105: None,
    }
    labels = {doc_id: ["north", "south"][doc_id % 2] for doc_id in clean_texts}
    rows = [
        (doc_id, text, labels.get(doc_id), "web", 0)
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encoded = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    redacted = dirty_texts[103].replace(SECRET, "password=[SECRET]")
    assert {doc_id: row.text for doc_id, row in encoded.items()} == clean_texts | {
        103: redacted
    }
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded.values())


@pytest.mark.parametrize(
    ("name", "ids_left"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 3, 4]),
        ("decontamination", [None, 1, 2, 3]),
        ("secrets", [None, 1, 2, 3, 3, 4]),
        ("bpe", [None, 1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, prose, tmp_path, item, name, ids_left
):
    rows = [
        (1, None, None, None, None),
        (2, "", "north", "web", 0),
        (None, prose.text(50), None, "web", None),
        *[(3, f"{prose.text(50)} {SECRET}", "north", None, 0)] * 2,
        (4, f"{prose.text(50_000)} {item}", "north", "web", 0),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, str(tmp_path)).orderBy("doc_id")
    actual = result.collect()
    assert [row.doc_id for row in actual] == ids_left
    assert name == "bpe" or result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    assert name != "secrets" or (actual[1].text, actual[3].n_chars) == (
        None,
        len(actual[3].text),
    )
    assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
