from collections import defaultdict

import numpy as np

from boxframe.llm.holders import PACKED_SCHEMA, find_shared_entries


def test_shared_keys_retain_probes_and_first_indexed_entry_per_tag(spark):
    rng = np.random.default_rng(0)
    index_entries = np.stack(
        [
            rng.integers(-400, 400, 2000) << 9,
            *rng.integers(-3, 3, (3, 2000)),
            np.zeros(2000, int),
        ]
    )
    entries = rng.permutation(
        np.hstack([index_entries, index_entries[:, :700] + [[0], [0], [0], [0], [1]]]),
        axis=1,
    )

    def build_packed_df(pack):
        packed = (
            zip(*pack(partition)) for partition in np.array_split(entries, 3, axis=1)
        )
        return spark.createDataFrame(
            [(int(a), bool(b), c) for rows in packed for a, b, c in rows], PACKED_SCHEMA
        )

    entries_by_key = defaultdict(list)
    allowed_rows = set()
    required_rows = {}
    for entry in sorted(map(tuple, entries.T.tolist())):
        entries_by_key[entry[0]].append(entry)
    for group in entries_by_key.values():
        if any(
            is_probe and doc_id > group[0][1] for _, doc_id, _, _, is_probe in group
        ):
            for entry in group:
                allowed_rows.add(row := (*entry, *group[0][1:3]))
                required_rows.setdefault(
                    entry if entry[4] else (entry[0], entry[3]), row
                )
    assert (
        required_rows
        and set(required_rows.values())
        <= set(map(tuple, find_shared_entries(build_packed_df, 2700).collect()))
        <= allowed_rows
    )
