"""What each stage of the corpus pipeline keeps and changes, on small documents made up for these tests."""

import pytest

import corpus_pipeline as pipeline
from meridian.sources.tables import table_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = " ".join(f"word{i}" for i in range(60))
NOTICE = "This notice stands in every document."


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(table_path(str(tmp_path), "labels"))
    return str(tmp_path)


def documents(spark, *rows):
    return spark.createDataFrame([(i, text, "en", "made up", len(text or "")) for i, text in rows], COLUMNS)


def kept(stage, spark, docs, folder):
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns and stage(spark, docs.where("false"), folder).count() == 0
    rows = result.collect()
    assert all(r["n_chars"] == len(r["text"]) for r in rows if r["text"] is not None)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=repr)


def test_poor_documents_go_even_if_they_share_an_id(spark, folder):
    docs = documents(spark, (1, PROSE), (2, "too short"), (3, None), (None, PROSE), (None, "short"), (4, PROSE), (4, "same words " * 40))
    assert kept(pipeline.good_quality, spark, docs, folder) == [(1, PROSE), (4, PROSE), (None, PROSE)]


def test_shared_lines_stay_once(spark, folder):
    docs = documents(spark, (1, f"{NOTICE}\na"), (2, f"b\n{NOTICE}"), (3, f"c\n{NOTICE}"), (4, None))
    assert kept(pipeline.without_repeated_lines, spark, docs, folder) == [(1, "a"), (2, "b"), (3, f"c\n{NOTICE}"), (4, None)]


def test_one_of_each_group_of_copies_stays(spark, folder):
    docs = documents(spark, (5, PROSE), (2, PROSE), (9, PROSE.upper()), (3, "something else entirely " + PROSE[:200]), (None, PROSE), (None, PROSE))
    assert [i for i, _ in kept(pipeline.without_near_duplicates, spark, docs, folder)] == [2, 3, None, None]


def test_shared_passages_stay_in_the_first_document(spark, folder):
    docs = documents(spark, (1, f"x  {PROSE}"), (2, f"before {PROSE} after"), (3, "own\n text"), (4, None))
    assert kept(pipeline.without_repeated_passages, spark, docs, folder) == [(1, f"x  {PROSE}"), (2, "before after"), (3, "own\n text"), (4, None)]


def test_every_token_has_a_place_and_all_stages_run_in_order(spark, folder):
    docs = documents(spark, *[(i, f"{NOTICE}\n" + " ".join(f"w{i}x{k}" for k in range(20 + i))) for i in range(30)], (30, PROSE), (31, PROSE), (32, "short"))
    packed = pipeline.packed(spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == set(range(33)) and all(r["sequence_id"] is not None for r in packed)
    docs.write.parquet(table_path(folder, "documents"))
    assert {r["doc_id"] for r in pipeline.run(spark, folder).collect()} == set(range(31))
