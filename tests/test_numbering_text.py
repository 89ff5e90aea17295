"""Dense numbering, text reading and report text formatting."""

from __future__ import annotations

import os
import tempfile


from basketry.functions.text import float_text, list_text, python_list_text
from basketry.operators.numbering import dense_index
from basketry.sources.checklists import read_basket_text


def test_dense_index_ignores_partitioning(spark):
    # Invented keys in shuffled order, with several partitionings.
    rows = [(f"f{i % 7}", (i * 7919) % 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint").dropDuplicates()
    want = {k: i for i, k in enumerate(sorted({(f, n) for f, n in rows}))}
    for parts in (1, 3, 17):
        got = {(r["file_name"], r["line_no"]): r["id"]
               for r in dense_index(df.repartition(parts), ["file_name", "line_no"], partitions=parts).collect()}
        assert got == want


def test_read_text_files_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Invented checklist text: 5,000 lines over two files, split into many small splits.
    for f in ("a.txt", "b.txt"):
        with open(os.path.join(folder, f), "w") as out:
            for i in range(2500):
                out.write(f"plant {f} {i},aa,bb\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows = read_basket_text(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 5000
    for r in rows:
        name = os.path.basename(r["file_name"])
        assert r["value"] == f"plant {name} {r['line_no'] - 1},aa,bb"


def test_python_text_of_values(spark):
    values = [0.75, 1e-05, 0.1 + 0.2, 1 / 3, 0.0001, 123456789.0, 1e16, 0.16666666666666663]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(float_text("v")).collect()]
    assert got == [repr(v) for v in values]
    lists = spark.createDataFrame([(["a", "b c"],), ([],)], "items array<string>")
    assert [r[0] for r in lists.select(list_text("items")).collect()] == ["['a', 'b c']", "[]"]


def test_list_text_is_pythons_own(spark):
    odd = ["x'y", 'a"b', """both ' and " """, "back\\slash", "tab\t", "\x00\x7f\x85\xad", "\u200b\u2028", "é ñ", "", "\U0001f33f", "a\u00a0b", "\U000e0001"]
    lists = [[], ["a", "b c"], *[[x, "z"] for x in odd], odd, ["a", None]]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "id int, items array<string>")
    found = {r.id: r.line for r in rows.select("id", python_list_text("items").alias("line")).collect()}
    assert found == {i: str(x) for i, x in enumerate(lists)}
