import json
from datetime import datetime

from boxframe.operators.status import ENTRY_KEY, fold_training_status
from boxframe.plans import status, streams
from boxframe.sources.stored_tables import UpsertTable
from tests.support.tables import (
    assert_same_rows,
    load,
    local,
    make_table,
    read_output_rows,
)

TIMESTAMPS = [datetime(2025, 1, 1, hour) for hour in range(4)]


def apply_transitions(spark, *transitions):
    updates = [
        (seq, "account", 1, TIMESTAMPS[seq], *transition, ["n", str(seq)])
        for seq, transition in enumerate(transitions)
    ]
    entries_df = fold_training_status(make_table(spark, "status_updates", updates))
    return entries_df.select("step", "status", "payload", "started_at", "ended_at")


def test_repeated_step_overwrites_payload_and_keeps_start_time(spark):
    expected = [
        ("a", "b", {"n": "0"}, TIMESTAMPS[0], TIMESTAMPS[1]),
        ("b", "b", {"n": "2"}, TIMESTAMPS[1], None),
    ]
    assert_same_rows(apply_transitions(spark, "aa", "bb", "bb"), expected)


def test_updating_step_while_transitioning_to_another_clears_its_start_time(spark):
    expected = [
        ("a", "done", {"n": "0"}, TIMESTAMPS[0], TIMESTAMPS[1]),
        ("b", "done", {"n": "3"}, None, TIMESTAMPS[3]),
    ]
    assert_same_rows(
        apply_transitions(spark, "aa", "bb", "bb", ("b", "done")), expected
    )


def test_publishing_updates_only_model_uris_and_status(spark, odd_dir, output):
    def read_status_entries():
        return {
            row[:3]: row.asDict()
            for row in UpsertTable(spark, f"{output}/status", ENTRY_KEY)
            .read()
            .collect()
        }

    status.fold_training_status(spark, odd_dir, output)
    expected = read_status_entries()
    results = status.publish_model_uris(spark, odd_dir, output).collect()
    published = {row[:2]: row for row in results if row.published}
    for key, entry in expected.items():
        if export := published.get(key[:2]):
            entry["status"] = "done"
            if entry["step"] == "done":
                entry["payload"] |= {
                    "deploymentUri": export.deployment_uri,
                    "tfliteUri": export.tflite_uri,
                }
    assert published and read_status_entries() == expected
    assert len(read_output_rows(spark, output, "reports/not_done")) == len(
        results
    ) - len(published)

    for job in (
        status.fold_training_status,
        streams.stream_training_status,
        status.publish_model_uris,
    ):
        job(spark, odd_dir, output)
        assert read_status_entries() == expected


def expected_status_documents(data_dir):
    documents = {}
    updates = {(row["ts"], row["seq"]): row for row in load(data_dir, "status_updates")}
    for (ts, _), update in sorted(updates.items()):
        empty_document = {
            "namespace": update["namespace"],
            "trainingStatus": None,
            "trainingData": {},
        }
        document = documents.setdefault(
            (update["namespace"], update["version_id"]), empty_document
        )
        training_data = document["trainingData"]
        previous_step = document["trainingStatus"]
        new_step, args = update["new_step"], update["args"] or []
        started_at = training_data.get(new_step, {}).get("startedAt", ts.isoformat())
        training_data[update["step"]] = dict(
            pair for pair in zip(args[::2], args[1::2]) if None not in pair
        )
        if new_step is not None:
            training_data.get(new_step, {})["startedAt"] = started_at
            if previous_step != new_step:
                training_data.get(previous_step, {})["endedAt"] = ts.isoformat()
            document["trainingStatus"] = new_step
    for request in sorted(
        load(data_dir, "job_requests"),
        key=lambda row: (row["requested_at"], row["run_id"]),
    ):
        document = documents.get((request["namespace"], request["version_id"]))
        if (
            request["kind"] == "convert"
            and document
            and "done" in document["trainingData"]
        ):
            document["trainingData"]["done"] |= {
                "deploymentUri": request["tf_url"],
                "tfliteUri": request["tflite_url"],
            }
            document["trainingStatus"] = "done"
    return documents


def test_exported_documents_match_replayed_updates(spark, data_dir, output):
    expected = expected_status_documents(data_dir)
    rows = status.export_status_documents(spark, data_dir, output).collect()
    assert {row[:2]: json.loads(row.document) for row in rows} == expected
    for row in rows:
        training_data = expected[row[:2]]["trainingData"]
        start_times, end_times = (
            [entry[key] for entry in training_data.values() if key in entry]
            for key in ("startedAt", "endedAt")
        )
        summary = (
            min(start_times, default=None),
            max(end_times, default=None),
            training_data.get("done", {}).get("deploymentUri"),
        )
        assert row[2:6] == (expected[row[:2]]["trainingStatus"], *summary)
    files = read_output_rows(spark, output, "documents/index")
    assert {
        file[:2]: json.loads(local(file.path).read_bytes()) for file in files
    } == expected
