"""Stages of the corpus pipeline on small invented documents."""

import corpus_pipeline as pipeline

SHAPE = "doc_id long, text string, n_chars int, source string"


def test_line_stage_keeps_repeated_rows_and_null_texts(spark):
    line = "this whole line of twelve words stands in two of the documents"
    rows = [(1, f"{line}\nfirst", 0, "a"), (2, f"{line}\nsecond", 0, "a"), (2, f"{line}\nsecond", 0, "a"),
            (2, f"{line}\nsecond", 0, "a"), (3, None, None, "b"), (4, line, 0, None)]
    found = pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, SHAPE), "").collect()
    assert sorted((r.doc_id, r.text) for r in found) == [
        (1, rows[0][1]), (2, "second"), (2, "second"), (2, "second"), (3, None)]


def test_near_duplicate_stage_keeps_one_of_a_group(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(5, text, 0, "a"), (3, text.replace("word59", "other"), 0, "b"), (7, "something else", 0, "a"),
            (8, None, None, None), (9, None, None, None)]
    found = pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SHAPE), "").collect()
    assert sorted(r.doc_id for r in found) == [3, 7, 8, 9]
