"""Tests for the totals that a build computes by reading back its TFRecords."""

from boxframe.plans import record_builds
from boxframe.sources.tfrecords import EXAMPLE_SCHEMA
from tests.support.files import encode_csv, parse_example, decode_tfrecords
from tests.support.manifests import MANIFEST_HEADER
from tests.support.odd_tables import IMAGE_PATHS
from tests.support.tables import assert_same_rows, get_local_output_path


def test_records_contain_all_features_but_totals_decode_only_bytes_and_boxes(
    spark, odd_dir, tmp_path, output, capsys
):
    labeled_row = [IMAGE_PATHS[0], "", "cat", 1, 0, 0.5, 0, 1]
    unlabeled_row = [IMAGE_PATHS[1], *[""] * 7]
    folder = tmp_path / "splits" / "split=train"
    folder.mkdir(parents=True)
    (folder / "rows.csv").write_bytes(
        encode_csv(
            MANIFEST_HEADER,
            labeled_row,
            labeled_row,
            unlabeled_row,
            ["", *labeled_row[1:]],
        )
    )
    totals_df = record_builds.split_folder_to_records(
        spark, odd_dir, str(folder.parent), output, partitions=""
    )
    assert_same_rows(
        totals_df.select("n_records", "n_boxes", "area_sum"), [(3, 2, 1.0)]
    )

    shards = [
        decode_tfrecords(file.read_bytes())[0]
        for file in get_local_output_path(spark, output).glob("records/*.tfrecords")
    ]
    assert sorted(map(len, shards)) == [0, 0, 3]
    assert all(
        set(parse_example(record)) == set(EXAMPLE_SCHEMA.names)
        for records in shards
        for record in records
    )

    totals_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "image/encoded" in plan
        and "image/filename" not in plan
        and "image/source_id" not in plan
    )
