"""Checklists in folders of text files."""

from __future__ import annotations

from pathlib import Path

from basketry.plans import folder_jobs
from basketry.plans.folder_jobs import folder_rule_runs, folder_rules, ingest_folder


def test_lines_of_nested_files(spark, tmp_path):
    files = {"a/list 1+2%.txt": "x,b,c\r\n\r\ny,b,", "a/list 10.txt": "", "b.txt": "z\n", "a é/n.txt": "w,c,b\n\n"}
    for name, text in files.items():
        Path(tmp_path, name).parent.mkdir(exist_ok=True)
        Path(tmp_path, name).write_bytes(text.encode())
    # A space sorts before a slash.
    want = [("a é/n.txt", 1, 0, "w", ["c", "b"]), ("a é/n.txt", 2, 1, "", []),
            ("a/list 1+2%.txt", 1, 2, "x", ["b", "c"]), ("a/list 1+2%.txt", 2, 3, "", []),
            ("a/list 1+2%.txt", 3, 4, "y", ["b", ""]), ("b.txt", 1, 5, "z", [])]
    for folder in (str(tmp_path), f"file://{tmp_path}/"):
        assert sorted(map(tuple, ingest_folder(spark, folder).collect()), key=lambda r: r[2]) == want
    rules = {(*r["antecedent"], *r["consequent"]): (r["confidence"], r["freq"], round(r["interest"], 9))
             for r in folder_rules(spark, str(tmp_path), 0.3, 0.6).collect()}
    assert rules == {("b", "c"): (2 / 3, 2, round(2 / 3 - 2 / 6, 9)), ("c", "b"): (1.0, 3, 0.5)}


def test_several_thresholds_are_mined_once(spark, tmp_path, monkeypatch):
    Path(tmp_path, "list.txt").write_text("".join(f"n{i},{'a,b,c,d'[:1 + 2 * (i % 4)]}\n" for i in range(20)))
    thresholds = [(0.5, 0.3), (0.2, 0.6), (0.25, 0.9)]
    want = [(run, *r) for run, (s, c) in enumerate(thresholds, 1) for r in folder_rules(spark, str(tmp_path), s, c).collect()]
    calls, mine = [], folder_jobs.mine_itemsets
    monkeypatch.setattr(folder_jobs, "mine_itemsets", lambda rows, s: calls.append(s) or mine(rows, s))
    got = folder_rule_runs(spark, str(tmp_path), thresholds).collect()
    assert sorted(map(tuple, got)) == sorted(want) and {r[0] for r in want} == {1, 2, 3}
    assert calls == [0.2]
