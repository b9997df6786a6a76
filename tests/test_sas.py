"""The SAS reader against files written by the test's own minimal writer."""

from __future__ import annotations

import math

from starweave.schemas import ARRIVALS
from starweave.sources.tables import read_sas, read_table
from tests.sas_files import write_sas7bdat


def _as_sas_sees_it(row) -> tuple:
    """SAS has one missing value per type: NaN and blank text read back as NULL,
    and text loses trailing spaces."""
    out = []
    for v in row:
        if isinstance(v, float) and math.isnan(v):
            v = None
        if isinstance(v, str):
            v = v.rstrip(" ") or None
        out.append(v)
    return tuple(out)


def test_read_sas_files_as_one_table(spark, sf_small, scratch):
    arrivals = read_table(spark, sf_small, "arrivals")
    rows = [tuple(r) for r in arrivals.collect()]
    kinds = [("d" if f.dataType.typeName() == "double" else "s") for f in ARRIVALS.fields]
    columns = list(zip(ARRIVALS.fieldNames(), kinds))
    half = len(rows) // 2
    # Two export files holding the test tables' arrival records.
    write_sas7bdat(f"{scratch}/a.sas7bdat", columns, rows[:half])
    write_sas7bdat(f"{scratch}/b.sas7bdat", columns, rows[half:])
    got = read_sas(spark, [f"{scratch}/a.sas7bdat", f"{scratch}/b.sas7bdat"], ARRIVALS,
                   chunk_rows=500)
    assert got.schema == ARRIVALS
    def key(r):
        return tuple((x is None, x if x is not None else 0) for x in r)
    assert sorted((_as_sas_sees_it(r) for r in got.collect()), key=key) == \
        sorted((_as_sas_sees_it(r) for r in rows), key=key)


def test_read_sas_selects_and_fills_columns(spark, scratch):
    # Three made-up arrival records with one column the schema does not ask for.
    write_sas7bdat(f"{scratch}/c.sas7bdat", [("cicid", "d"), ("i94port", "s"), ("extra", "d")],
                   [(1.0, "AAA", 5.0), (2.0, None, None), (3.0, "BBB", 7.0)])
    got = read_sas(spark, f"{scratch}/c.sas7bdat", ARRIVALS)
    rows = sorted((r["cicid"], r["i94port"], r["arrdate"]) for r in got.collect())
    assert rows == [(1.0, "AAA", None), (2.0, None, None), (3.0, "BBB", None)]


def test_read_sas_from_file_bytes(spark, scratch):
    # Made-up arrival records spread over three export files.
    for i in range(3):
        write_sas7bdat(f"{scratch}/f{i}.sas7bdat", [("cicid", "d"), ("i94port", "s")],
                       [(float(i * 10 + j), f"P{j}") for j in range(4)])
    by_path = read_sas(spark, f"{scratch}/*.sas7bdat", ARRIVALS)
    by_bytes = read_sas(spark, f"{scratch}/*.sas7bdat", ARRIVALS, from_content=True)
    want = sorted((float(i * 10 + j), f"P{j}") for i in range(3) for j in range(4))
    assert sorted((r["cicid"], r["i94port"]) for r in by_path.collect()) == want
    assert sorted((r["cicid"], r["i94port"]) for r in by_bytes.collect()) == want
    assert by_path.rdd.getNumPartitions() == 3
