from newslens.functions.scores import parse_score
from newslens.sources.feedback import feedback_file_names, read_feedback_files


def test_files_are_read_by_their_own_header(spark, tmp_path):
    for k, name in enumerate(feedback_file_names()):
        header, row = ("IDLink,TS1,TS2", f"{k},5,6") if k else ("TS2,IDLink,TS1", "6,0,5")
        (tmp_path / f"{name}.csv").write_text(f"{header}\n{row}\n")
    rows = read_feedback_files(spark, str(tmp_path), n_slices=2).collect()
    assert {(r.IDLink, r.TS1, r.TS2) for r in rows} == {(k, 5, 6) for k in range(12)}


def test_a_score_with_a_line_break_is_malformed(spark):
    df = spark.createDataFrame([("0.5\n",), ("0.5",)], "s string")
    assert [r[0] for r in df.select(parse_score("s")).collect()] == [None, 0.5]
