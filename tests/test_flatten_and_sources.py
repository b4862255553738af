"""Export shapes, name normalisation and the scans' edge cases, on made-up files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fixtures import ENVELOPE, FLAT, json_lines, write
from logsieve.functions.schemas import ENVELOPE_SCHEMA
from logsieve.operators import enrich, flatten
from logsieve.sources import readers


def test_envelope_flattens_to_event_timestamp_and_log_fields(spark, tmp_dir):
    write(tmp_dir, "e.json", ENVELOPE)
    flat = flatten.flatten_logs(readers.scan_json(spark, tmp_dir))
    assert flat.schema.simpleString() == (
        "struct<event_timestamp:string,http:struct<status.code:bigint>,k8s_pod_name:string,level:string,"
        "log_id:string,message:string,time:string>"
    )
    assert flat.count() == 2


def test_flat_export_only_renames(spark, tmp_dir):
    write(tmp_dir, "f.json", FLAT)
    flat = flatten.flatten_logs(readers.scan_json(spark, tmp_dir))
    assert flat.columns == ["k8s_pod_name", "level", "log_id", "message", "time"]
    assert flat.count() == 2


def test_json_lines_under_whole_document_reading_keeps_first_record(spark, tmp_dir):
    write(tmp_dir, "l.json", json_lines(FLAT))
    assert readers.scan_json(spark, tmp_dir).count() == 1
    assert readers.scan_json_lines(spark, tmp_dir).count() == 2


def test_malformed_file_is_a_corrupt_row_in_flat_input_and_dropped_in_envelopes(spark, tmp_dir):
    flat_dir, env_dir = os.path.join(tmp_dir, "flat"), os.path.join(tmp_dir, "env")
    write(flat_dir, "f.json", FLAT)
    # A made-up truncated document.
    write(flat_dir, "bad.json", '[{"log_id": "x"')
    write(env_dir, "e.json", ENVELOPE)
    write(env_dir, "bad.json", '{"results": [')
    flat = readers.scan_json(spark, flat_dir)
    assert "_corrupt_record" in flat.columns and flat.count() == 3
    env = flatten.flatten_logs(readers.scan_json(spark, env_dir))
    assert env.count() == 2
    with pytest.raises(Exception):
        readers.scan_json(spark, flat_dir, mode="FAILFAST").collect()


def test_missing_and_empty_folders_raise(spark, tmp_dir):
    with pytest.raises(Exception):
        readers.scan_json(spark, os.path.join(tmp_dir, "absent"))
    os.makedirs(os.path.join(tmp_dir, "empty"))
    with pytest.raises(Exception):
        readers.scan_json(spark, os.path.join(tmp_dir, "empty"))


def test_plain_subfolders_are_not_read(spark, tmp_dir):
    write(tmp_dir, "f.json", FLAT)
    write(os.path.join(tmp_dir, "sub"), "f.json", FLAT)
    assert readers.scan_json(spark, tmp_dir).count() == 2


def test_mixed_folder_chooses_envelope_shape_once(spark, tmp_dir):
    write(tmp_dir, "e.json", ENVELOPE)
    write(tmp_dir, "f.json", FLAT)
    write(tmp_dir, "empty.json", {"results": []})
    assert flatten.flatten_logs(readers.scan_json(spark, tmp_dir)).count() == 2


def test_all_empty_results_raise_clearly_unless_a_schema_is_given(spark, tmp_dir):
    write(tmp_dir, "empty.json", {"results": []})
    with pytest.raises(ValueError, match="explicit schema"):
        flatten.flatten_logs(readers.scan_json(spark, tmp_dir))
    flat = flatten.flatten_logs(readers.scan_json(spark, tmp_dir, ENVELOPE_SCHEMA))
    assert flat.count() == 0 and "k8s_pod_name" in flat.columns


def test_null_element_and_element_without_log_give_null_rows(spark, tmp_dir):
    doc = {"results": ENVELOPE["results"] + [None, {"timestamp": "t"}]}
    write(tmp_dir, "e.json", doc)
    flat = flatten.flatten_logs(readers.scan_json(spark, tmp_dir))
    assert flat.count() == 4
    assert flat.filter(F.col("log_id").isNull()).count() == 2


def test_nested_dotted_names_are_left_alone(spark, tmp_dir):
    write(tmp_dir, "e.json", ENVELOPE)
    flat = flatten.flatten_logs(readers.scan_json(spark, tmp_dir))
    assert flat.schema["http"].dataType.fieldNames() == ["status.code"]


def test_clashing_names_raise_with_their_names(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, A_b int")
    with pytest.raises(flatten.ColumnClashError, match="a_b: A_b, a.b"):
        flatten.normalize_column_names(df)


def test_log_field_named_event_timestamp_clashes(spark, tmp_dir):
    write(tmp_dir, "e.json", {"results": [{"timestamp": "t", "log": {"event_timestamp": "x", "level": "INFO"}}]})
    with pytest.raises(flatten.ColumnClashError):
        flatten.flatten_logs(readers.scan_json(spark, tmp_dir))


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([(1, 2)], "`k8s.pod.name` int, level int")
    once = flatten.normalize_column_names(df)
    assert flatten.normalize_column_names(once).columns == once.columns == ["k8s_pod_name", "level"]


def test_existing_stamp_and_flag_columns_are_replaced_in_place(spark):
    df = spark.createDataFrame([("b1", "old", "refused", "x")], "log_id string, processed_at string, message string, has_critical_pattern string")
    out = enrich.enrich(df)
    assert out.columns == ["log_id", "processed_at", "message", "has_critical_pattern", "processing_date"]
    row = out.first()
    assert row["has_critical_pattern"] is True and row["processed_at"] is not None


def test_file_uris_read_like_paths(spark, tmp_dir):
    write(tmp_dir, "f.json", FLAT)
    assert readers.scan_json(spark, "file://" + tmp_dir).count() == readers.scan_json(spark, tmp_dir).count()


def test_unknown_file_format_is_refused(spark, tmp_dir):
    with pytest.raises(ValueError, match="unsupported file format"):
        readers.scan_files(spark, tmp_dir, "orc")


def test_tier_names_outside_the_allow_list_are_refused(spark, tmp_dir):
    for name in ("ALL_LOGS", " all_logs", "logs"):
        with pytest.raises(ValueError, match="allowed tables are all_logs, critical_logs, warning_logs, sample_logs"):
            readers.scan_tier(spark, tmp_dir, name)


def test_schema_of_many_documents_is_inferred_in_several_tasks(spark, tmp_path):
    # Made-up exports: an array, single documents, a byte order mark, and a number that turns into text.
    bodies = ['[{"a": 1}, {"a": 2, "b": {"c": [1.5]}}]', '{"a": null,\n "d": "x"}', '\ufeff{"e": 5}', '{"e": "five"}'] * 25
    for k, body in enumerate(bodies):
        (tmp_path / f"{k:03d}.json").write_text(body, encoding="utf-8")
    context = spark.sparkContext
    context.setJobGroup("schema", "schema of many documents")
    try:
        found = readers.scan_json(spark, str(tmp_path)).schema
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert found == spark.read.json(str(tmp_path), multiLine=True).schema
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("schema") for s in tracker.getJobInfo(job).stageIds]
    assert min(tracker.getStageInfo(s).numTasks for s in stages) > 1
