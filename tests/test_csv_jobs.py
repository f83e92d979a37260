"""The CSV jobs against Python's csv module."""

from __future__ import annotations

import csv
import io
import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.functions import preset
from riskloom.plans import csv_jobs
from riskloom.plans import queries as q
from riskloom.sources import csv_text
from riskloom.sources.csv_files import SOURCE_NAMES, read_applicant_csv
from riskloom.sources.schemas import APPLICANTS

OWN = {t: n for n, t in SOURCE_NAMES.items()} | {"id": "", "sex_num": "Sex_num"}
MISSING = {"", "NA", "N/A", "NaN", "null"}


def parsed_files(tables: str, name: str):
    for f in pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist():
        lines = [r for r in csv.reader(io.StringIO(f["content"].removeprefix("﻿"), newline="")) if r]
        yield f["file_id"], lines[0], lines[1:]


def value_of(header: list[str], fields: list[str], name: str) -> str | None:
    at = header.index(name) if name in header else len(fields)
    text = fields[at].strip() if at < len(fields) else ""
    return None if text in MISSING else text


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_import_equals_csv_module(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    out = csv_jobs.import_applicant_csv(spark, tables, str(tmp_path / "out"))
    assert out.columns == ["file_id", "line_no", *APPLICANTS.fieldNames()]
    whole = {f.name for f in APPLICANTS.fields if f.dataType.typeName() != "double"}
    want, rejected, counts = {}, {}, {}
    for file_id, header, lines in parsed_files(tables, "applicant_csv"):
        counts[file_id] = [len(lines), 0, 0]
        for n, fields in enumerate(lines):
            row = []
            try:
                assert len(fields) <= len(header)
                for c in APPLICANTS.fieldNames():
                    text = value_of(header, fields, OWN[c])
                    number = None if text is None else float(text)
                    assert number is None or c not in whole or number == int(number)
                    row.append(number)
                want[file_id, n] = tuple(row)
                counts[file_id][1] += 1
            except (AssertionError, ValueError):
                rejected[file_id, n] = ",".join(fields)
                counts[file_id][2] += 1
    assert {(r[0], r[1]): tuple(r)[2:] for r in out.collect()} == want
    aside = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert {(r.file_id, r.line_no): r.text for r in aside} == rejected and len(rejected) > 0 and all(r.reason for r in aside)
    assert {r[0]: list(r)[1:] for r in spark.read.parquet(str(tmp_path / "out/file_counts")).collect()} == counts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_uploads_are_scored_or_rejected_whole(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    out = csv_jobs.score_csv_upload(spark, tables, str(tmp_path / "out"))
    assert out.columns == ["file_id", "line_no", *preset.MODEL_FEATURES, "prob_default", "prediction"]
    model = q.prod_model(spark, tables)
    want, rejected = {}, set()
    for file_id, header, lines in parsed_files(tables, "upload_csv"):
        rows = {}
        try:
            for n, fields in enumerate(lines):
                assert len(fields) <= len(header)
                texts = [value_of(header, fields, OWN[f]) for f in model.feature_order]
                values = [0.0 if t is None or not math.isfinite(float(t)) else float(t) for t in texts]
                if "Sex_num" not in header:
                    values[-1] = float("Sex" in header and fields[header.index("Sex")] == "male")
                rows[file_id, n] = values
            want |= rows
        except (AssertionError, ValueError):
            rejected.add(file_id)
    got = {(r.file_id, r.line_no): r for r in out.collect()}
    assert {k: list(r)[2:-2] for k, r in got.items()} == want
    assert {r.file_id for r in spark.read.parquet(str(tmp_path / "out/rejected_files")).collect()} == rejected and rejected
    stats = model.stats()
    h = (np.array(list(want.values())) - [stats[f][0] for f in model.feature_order]) / [stats[f][1] or 1 for f in model.feature_order]
    for k, (w, b) in enumerate(model.layers):
        h = h @ w.T + b
        h = np.maximum(h, 0) if k < len(model.layers) - 1 else h
    for key, z in zip(want, h[:, 0]):
        assert math.isclose(got[key].prob_default, 1 / (1 + math.exp(-z)), rel_tol=1e-9)
        assert got[key].prediction == (got[key].prob_default >= model.threshold)
    exported = pd.concat(pd.read_csv(p) for p in (tmp_path / "out/predictions_csv").glob("*.csv"))
    assert list(exported.columns) == out.columns and len(exported) == len(want)
    log = spark.read.parquet(str(tmp_path / "out/inference_log"))
    assert log.count() == len(want) and log.select("timestamp").distinct().count() == 1


def test_quotes_line_ends_and_separators_inside_fields(spark):
    # a file made up for the test
    text = '﻿"a",b,\r\n\r\n"x, ""y""\nz",\u001e1\u001e,"",\n"",2.0\n1,,"'
    rows = csv_text.file_lines(spark.createDataFrame([(1, text), (2, "a,b"), (3, ""), (4, None)], "file_id int, content string")).orderBy("line_no").collect()
    assert rows[0].header == ["a", "b", ""] and [r.file_id for r in rows] == [1, 1, 1]
    assert [r.fields for r in rows] == [['x, "y"\nz', "\u001e1\u001e", "", ""], ["", "2.0"], ["1", "", '"']]
    assert rows[0].text == '"x, ""y""\nz",\u001e1\u001e,"",'


def test_numbers(spark):
    texts = ["1", "2.0", "2.7", "1e3", "-5.", ".5", "1d", "0x1p3", "inf", "-Infinity", "nan", "12345678901234567", "99999999999999999999", "1 2", "٣"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(csv_text.number(F.col("t"), "double"), csv_text.number(F.col("t"), "bigint")).collect()
    assert [r[0] for r in rows] == [1, 2, 2.7, 1000, -5, 0.5, None, None, math.inf, -math.inf, None, 12345678901234567.0, 1e20, None, None]
    assert [r[1] for r in rows] == [1, 2, None, 1000, -5, None, None, None, None, None, None, 12345678901234567, None, None, None]


def test_files_bind_their_own_headers_and_damaged_lines_are_errors(spark, tmp_path):
    # files made up for the test: the same columns in two orders
    names = ["", "SeriousDlqin2yrs", *[OWN[f] for f in preset.FEATURES]]
    values = dict(zip(names, ["7", "1", "0.5", "45", "1", "0.25", "4000", "6", "2", "3", "4", "2.0"]))
    for i, order in enumerate([names, names[::-1]]):
        (tmp_path / f"{i}.csv").write_text(",".join(order) + "\n" + ",".join(values[n] for n in order) + "\n")
    rows = read_applicant_csv(spark, str(tmp_path)).collect()
    assert len(rows) == 2 and rows[0] == rows[1] == (7, 1, 0.5, 45, 1, 0.25, 4000.0, 6, 2, 3, 4, 2)
    (tmp_path / "0.csv").write_text(",".join(names) + "\n" + ",".join({**values, "age": "45.5"}[n] for n in names) + "\n")
    with pytest.raises(Exception, match="age is not a whole number: 45.5"):
        read_applicant_csv(spark, str(tmp_path)).collect()
