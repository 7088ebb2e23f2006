import datetime
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tablecraft.plans import survey
from tests.oracle import duckdb_frame

REPAIRS = {"02292014": datetime.date(2014, 2, 28), "09312014": datetime.date(2014, 9, 30)}


def _date(raw):
    if raw in REPAIRS:
        return REPAIRS[raw], False
    if not re.fullmatch("[0-9]{8}", raw):
        return None, True
    try:
        return datetime.date(int(raw[4:]), int(raw[:2]), int(raw[2:4])), False
    except ValueError:
        return None, True


def decode_by_hand(folder):
    """Straightforward per-line decoder used as the reference for the Spark plan."""
    layout = duckdb_frame(folder, "SELECT * FROM survey_layout WHERE keep = 'Yes' ORDER BY question")
    lines = duckdb_frame(folder, "SELECT line_id, record FROM survey_lines ORDER BY line_id")
    docs, rejects = [], []
    for line_id, record in lines.itertuples(index=False):
        out, bad = {"line_id": line_id}, False
        for f in layout.itertuples(index=False):
            raw = record[f.start_column - 1 : f.start_column - 1 + f.field_length].strip(" ") or None
            value = raw
            if raw is not None and f.value_type in ("integer", "decimal"):
                if re.fullmatch("[0-9]+", raw):
                    value = int(raw) if f.value_type == "integer" else int(raw) / 10 ** f.implied_decimals
                else:
                    value, bad = None, True
            elif raw is not None and f.value_type == "date":
                value, is_bad = _date(raw)
                bad = bad or is_bad
            out[f.variable_name] = value
        (rejects if bad else docs).append(out)
    for i, d in enumerate(docs, start=1):
        d["doc_id"] = i
    return docs, rejects


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_decode_matches_hand_decoder(spark, request, which):
    folder = request.getfixturevalue(which)
    want, rejects = decode_by_hand(folder)
    target = tempfile.mkdtemp(prefix="survey-")
    got = survey.decode_survey_documents(spark, folder, target)
    rows = {r.line_id: r.asDict() for r in got.collect()}
    assert len(rows) == len(want)
    for d in want:
        g = rows[d["line_id"]]
        for k, v in d.items():
            if isinstance(v, float):
                assert g[k] == pytest.approx(v, rel=1e-12), (d["line_id"], k)
            else:
                assert g[k] == v, (d["line_id"], k, g[k], v)
    assert spark.read.json(os.path.join(target, "rejects")).count() == len(rejects)


def ids_of(loaded):
    return sorted((r.line_id, r.doc_id) for r in loaded.collect())


def test_incremental_load_resumes_midway(spark, mid_dir, tmp_path):
    # The table is cut anew into seven chunks, so that a stop can fall between them.
    lines = spark.read.parquet(f"{mid_dir}/survey_lines.parquet")
    first, last = lines.agg(F.min("line_id"), F.max("line_id")).first()
    chunk = F.concat(F.lit("chunk"), F.floor((F.col("line_id") - first) * 7 / (last - first + 1)))
    lines.withColumn("source_file", chunk).write.parquet(str(tmp_path / "survey_lines.parquet"))
    spark.read.parquet(f"{mid_dir}/survey_layout.parquet").write.parquet(str(tmp_path / "survey_layout.parquet"))
    want = sorted((d["line_id"], d["doc_id"]) for d in decode_by_hand(mid_dir)[0])
    part = ids_of(survey.survey_incremental_load(spark, str(tmp_path), stop_after_chunks=3))
    assert 0 < len(part) < len(want) and part == want[: len(part)]
    assert ids_of(survey.survey_incremental_load(spark, str(tmp_path))) == want
    assert ids_of(survey.survey_incremental_load(spark, str(tmp_path))) == want


def test_chunks_finished_before_a_failure_are_not_decoded_again(spark, small_dir, tmp_path, monkeypatch):
    lines = spark.read.parquet(f"{small_dir}/survey_lines.parquet")
    lines.withColumn("source_file", F.concat(F.lit("chunk"), F.col("line_id") % 5)).write.parquet(f"{tmp_path}/survey_lines.parquet")
    spark.read.parquet(f"{small_dir}/survey_layout.parquet").write.parquet(f"{tmp_path}/survey_layout.parquet")
    load, loaded = survey._load_chunks, []

    def failing(lines, fields, chunks, next_id, target):
        if len(loaded) == 2:
            raise OSError("made-up failure")
        loaded.append(chunks)
        return load(lines, fields, chunks, next_id, target)

    monkeypatch.setattr(survey, "_load_chunks", failing)
    with pytest.raises(OSError):
        survey.survey_incremental_load(spark, str(tmp_path), f"{tmp_path}/out", chunks_at_once=2)
    assert loaded == [("chunk0", "chunk1"), ("chunk2", "chunk3")]
    loaded.clear()
    rows = survey.survey_incremental_load(spark, str(tmp_path), f"{tmp_path}/out", chunks_at_once=2)
    assert loaded == [("chunk4",)]
    assert sorted(r.doc_id for r in rows.collect()) == list(range(1, len(decode_by_hand(small_dir)[0]) + 1))


def test_incremental_loads_of_two_folders_stay_apart(spark, small_dir, mid_dir):
    for folder in (small_dir, mid_dir, small_dir):
        want = sorted((d["line_id"], d["doc_id"]) for d in decode_by_hand(folder)[0])
        assert ids_of(survey.survey_incremental_load(spark, folder)) == want


def test_column_names(spark, mid_dir):
    rows = {r.variable_name: r for r in survey.survey_column_names(spark, mid_dir).collect()}
    assert rows["INCOMEGT"].column_name == "Income_GT50k__year"
    assert rows["FRUIT"].column_name == "Fruit_intake_per_day__times"
    assert not rows["STATE"].collision


def test_dates_recode_and_lookup(spark, odd_dir):
    lines = duckdb_frame(odd_dir, "SELECT line_id, record FROM survey_lines")
    by_id = dict(lines.itertuples(index=False))
    for r in survey.survey_interview_dates(spark, odd_dir).collect():
        raw = by_id[r.line_id][18:26].strip(" ") or None
        assert r.raw_date == raw
        if raw is None:
            assert r.valid is None and r.interview_date is None
        else:
            d, _ = _date(raw)
            assert r.interview_date == d and r.valid == (d is not None)
    for r in survey.survey_recode(spark, odd_dir).collect():
        code = by_id[r.line_id][64:65].strip(" ") or None
        assert r.genhlth_code == code
        labels = {"1": "Excellent", "2": "Very good", "3": "Good", "4": "Fair", "5": "Poor", "7": None, "9": None}
        assert r.general_health == (labels[code] if code in labels else code)
    nations = dict(duckdb_frame(odd_dir, "SELECT n_nationkey, n_name FROM nation").itertuples(index=False))
    rows = survey.survey_state_lookup(spark, odd_dir).collect()
    assert len(rows) == len(by_id)
    for r in rows:
        raw = by_id[r.line_id][0:2].strip(" ")
        code = int(raw) if re.fullmatch("[0-9]+", raw) else None
        assert r.state_code == code and r.state_name == nations.get(code)


def test_searches(spark, mid_dir):
    want, _ = decode_by_hand(mid_dir)
    exact = {d["line_id"] for d in want if d["CITYNAME"] == "Zürlingen" and d["AGE"] == 45}
    assert {r.line_id for r in survey.survey_exact_search(spark, mid_dir).collect()} == exact
    boolean = {
        d["line_id"] for d in want
        if d["STATE"] == 6 and d["SEX"] == 2 and d["AGE"] is not None and 30 <= d["AGE"] <= 50
        and d["BMI"] is not None and d["BMI"] >= 25
    }
    assert {r.line_id for r in survey.survey_bool_search(spark, mid_dir).collect()} == boolean
    assert boolean
