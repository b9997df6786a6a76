"""Properties over the test tables and generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starweave.plans import immigration as imm
from starweave.plans import music
from starweave.sources.code_lists import port_code_list
from starweave.sources.tables import read_table
from tests.compare import normalise


def test_fact_never_loses_a_play(spark, sf_small):
    log, songs = read_table(spark, sf_small, "listen_log"), read_table(spark, sf_small, "song_files")
    plays = music.play_events(log)
    for whole in (False, True):
        fact = music.songplays(log, songs, whole_seconds=whole)
        assert fact.count() >= plays.count()
        per_play = fact.groupBy("playid").count().withColumnRenamed("count", "fact_rows")
        played = (plays.select(F.md5(F.concat(F.col("sessionId").cast("int").cast("string"),
                                              F.timestamp_seconds(F.floor(F.col("ts") / 1000))
                                              .cast("timestamp_ntz").cast("string"))).alias("playid"))
                  .groupBy("playid").count())
        missing = played.join(per_play, "playid", "left")\
            .where(F.col("fact_rows").isNull() | (F.col("fact_rows") < F.col("count")))
        assert missing.count() == 0


def test_city_link_does_not_depend_on_partitioning(spark, sf_small):
    temps = read_table(spark, sf_small, "city_temps")
    ports = port_code_list(read_table(spark, sf_small, "label_lines"))
    base = sorted(tuple(r) for r in imm.city_port_link(temps, ports).collect())
    for n in (1, 7):
        again = sorted(tuple(r) for r in
                       imm.city_port_link(temps.repartition(n), ports.repartition(n)).collect())
        assert again == base


# Port codes and labels as they appear in code lists; labels may hold quotes,
# commas and inner spaces. Made up for the test.
codes = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", min_size=1, max_size=4)
labels = st.text(alphabet="ABCDEFGHIJ ,.-'()/", min_size=0, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(codes, labels, st.sampled_from(["\t=\t", " = ", "="]),
                          st.integers(0, 6)), min_size=1, max_size=20))
def test_port_lines_round_trip(spark, entries):
    lines = []
    for code, label, sep, pad in entries:
        lines.append(f"'{code}'{sep}'{label.replace(chr(39), chr(39) * 2)}{' ' * pad}'")
    df = spark.createDataFrame([("port_list", i + 1, t) for i, t in enumerate(lines)],
                               "file string, line_no int, line string")
    got = [tuple(r) for r in port_code_list(df).orderBy("ordinal").collect()]
    want = [(i + 1, code, label.strip()) for i, (code, label, _, _) in enumerate(entries)]
    assert got == want
