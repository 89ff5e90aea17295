"""Record files that arrive over several runs.  All lines are made up for this test, some of
them corrupted on purpose."""

from __future__ import annotations

import json
import os
import random

from basketry.streaming.record_files import file_lines, read_record, take_in_records


def test_only_whole_objects_are_records():
    good = '{"occ_id": 9007199254740993, "version": 1, "taxon_id": 3.0, "region_code": " X ", "status": 5, "other": [1]}'
    assert read_record(good) == {"occ_id": 2**53 + 1, "version": 1, "taxon_id": None, "region_code": " X ",
                                 "observed_on": None, "status": None}
    for bad in ("", "{", '{"occ_id": 1}', '{"occ_id": "1", "version": 1}', '{"occ_id": 1, "version": 1.0}', "[1]",
                '{"occ_id": 1, "version": true}', '{"occ_id": 1, "version": 1} x', '{"occ_id": 1, "version": 9223372036854775808}',
                '{"occ_id": 1, "version": NaN}', "[" * 100_000):
        assert read_record(bad) is None


def test_newest_versions_over_several_runs(spark, tmp_path):
    draw = random.Random(3)
    drop, base = tmp_path / "a drop+", str(tmp_path / "state")
    newest, bad = {}, set()
    for run in range(3):
        for number in range(3):
            name = f"night {run}/part-{number}+%.txt"
            lines = [json.dumps({"occ_id": draw.randrange(12) + 2**53, "version": draw.randrange(5), "region_code": draw.choice("ab"),
                                 "status": draw.choice(["present", "present", "deleted"])}) for _ in range(12)]
            lines[3:3] = ["not a record", "  "]
            os.makedirs(drop / f"night {run}", exist_ok=True)
            (drop / name).write_bytes(draw.choice([b"\n", b"\r\n", b"\r"]).join(x.encode() for x in lines))
            bad.add((name, 4, "not a record"))
            for at, line in enumerate(lines, 1):
                if line.startswith("{"):
                    found = json.loads(line)
                    key = found["version"], name, at
                    newest[found["occ_id"]] = max(newest.get(found["occ_id"], ((-1,), None)), (key, found), key=lambda x: x[0])
        rows = take_in_records(spark, str(drop), base, files_per_batch=2).collect()
        assert {(r.occ_id, r.version, r.region_code, r.status) for r in rows} == {
            (i, f["version"], f["region_code"], f["status"]) for i, (_, f) in newest.items() if f["status"] != "deleted"}
        assert len(rows) == len({r.occ_id for r in rows})
    assert {tuple(r) for r in spark.read.parquet(f"{base}/rejected").collect()} == bad
    again = take_in_records(spark, str(drop), base)
    assert sorted(again.collect()) == sorted(rows)


def test_lines_are_parsed_once(spark, tmp_path, capsys):
    file_lines(spark, str(tmp_path)).where("record IS NOT NULL").select("file_name", "record.*").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
