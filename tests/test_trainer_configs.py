import re

import pytest

from boxframe.formats.config_text import parse_config
from boxframe.plans.training_requests import write_trainer_configs
from tests.support.tables import (
    assert_same_rows,
    load,
    local,
    write_tables,
    read_output_rows,
)

# Synthetic template used only for testing.
TEMPLATE = """
# input_path: "in a comment"
model { ssd { num_classes: 90  note: "100% # { kept }" scales: [0.5, -1e-3] } }
train_config: { optimizer < num_steps: 77 > num_steps: 5, fine_tune_checkpoint: 'old' }
train_input_reader { tf_record_input_reader { input_path: ["old-a", "old-b"] input_path: "old-c" } }
eval_input_reader { label_map_path: "old" shuffle: false tf_record_input_reader { input_path: "old" } }
eval_input_reader { tf_record_input_reader { input_path: "old-second" } }
"""

EXPECTED_CONFIG = """
model { ssd { num_classes: 2  note: "100% # { kept }" scales: 0.5 scales: -1e-3 } }
train_config { optimizer { num_steps: 77 } num_steps: 135 fine_tune_checkpoint: "it\\'s/ssd_mobilenet" batch_size: 8 }
train_input_reader {
  tf_record_input_reader { input_path: "1/records/train-?????-of-?????.tfrecords" }
  label_map_path: "1/pipeline/label_map.pbtxt"
}
eval_input_reader {
  label_map_path: "1/pipeline/label_map.pbtxt" shuffle: false
  tf_record_input_reader { input_path: "1/records/val-?????-of-?????.tfrecords" }
}
eval_config { num_examples: 0 }
graph_rewriter { quantization { weight_bits: 8 activation_bits: 8 delay: 50 } }
"""


def test_retrain_config_keeps_template_settings_and_overrides_paths(
    spark, tmp_path, output
):
    for family in ("ssd", "ssd_mobilenet", "faster_rcnn"):
        (tmp_path / f"{family}.config").write_text(TEMPLATE)
    tables_dir = write_tables(
        tmp_path,
        job_requests=[
            (1, "train", "a", 1, None, "balanced", "edge", 100),
            (2, "retrain", "b", 2, None, None, None, 40, 1),
        ],
        version_tags=[("a", 1, 0, "x"), ("a", 1, 1, "y")],
        run_checkpoints=[(1, "ckpt-95")],
    )
    configs_df = write_trainer_configs(
        spark, tables_dir, output, templates=str(tmp_path), checkpoint="it's/{family}"
    )
    retrain_row = configs_df.filter("run_id = 2").first()
    assert (
        parse_config(retrain_row.config_text) == parse_config(EXPECTED_CONFIG)
        and "old" not in retrain_row.config_text
    )
    assert (retrain_row.fine_tune_checkpoint, retrain_row.total_steps) == (
        "it's/ssd_mobilenet",
        135,
    )


@pytest.mark.parametrize(
    "template", ["model {", "model { } }", "model { x: [1 }", "42: 1"]
)
def test_rejects_malformed_template(template):
    with pytest.raises(ValueError, match="template"):
        parse_config(template)


def test_configs_follow_retrain_lineage(spark, data_dir, output):
    requests = {
        row["run_id"]: row
        for row in load(data_dir, "job_requests")
        if row["kind"] in ("train", "retrain")
    }
    tag_version_keys = [
        (row["namespace"], row["version_id"]) for row in load(data_dir, "version_tags")
    ]
    last_step_by_run = {None: 0}
    for row in load(data_dir, "run_checkpoints"):
        for step in re.findall(r"ckpt-(\d{1,18})\Z", row["path"]):
            last_step_by_run[row["run_id"]] = max(
                last_step_by_run.get(row["run_id"], 0), int(step)
            )

    def resolve_config(run_id, visited=()):
        request = requests.get(run_id)
        if (
            not request
            or run_id in visited
            or request["prev_run_id"] not in last_step_by_run
        ):
            return None
        start_step = last_step_by_run[request["prev_run_id"]]
        num_steps = request["num_steps"]
        if request["kind"] == "retrain":
            parent_config = num_steps is not None and resolve_config(
                request["prev_run_id"], (*visited, run_id)
            )
            return parent_config and (*parent_config[:-1], start_step + num_steps)
        family = (
            "ssd" if request["optimization"] == "faster-prediction" else "faster_rcnn"
        )
        return (
            f"pretrained/{'ssd_mobilenet' if request['train_method'] == 'edge' else family}/ckpt-0",
            tag_version_keys.count((request["namespace"], request["version_id"])),
            *(
                f"{run_id}/records/{split}-?????-of-?????.tfrecords"
                for split in ("train", "val")
            ),
            f"{run_id}/pipeline/label_map.pbtxt",
            start_step + (20_000 if num_steps is None else num_steps),
        )

    rows = write_trainer_configs(spark, data_dir, output).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            (run_id, *resolve_config(run_id))
            for run_id in requests
            if resolve_config(run_id)
        ],
    )
    written_configs = {
        row.run_id: local(row.path).read_text()
        for row in read_output_rows(spark, output, "configs/index")
    }
    assert written_configs == {row.run_id: row.config_text for row in rows} != {}
    assert {
        row.run_id for row in read_output_rows(spark, output, "quarantine/requests")
    } == requests.keys() - written_configs.keys()
