"""Parsing device lines and topic records against SQL statements and hand-built lines."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck
from tidemark.plans import ingest

CASES = [
    ("parse_sensor_lines", ingest.PARSE_SENSOR_LINES_SQL),
    ("topic_sensor_readings", ingest.TOPIC_SENSOR_READINGS_SQL),
    ("union_all", ingest.UNION_ALL_SQL),
    ("udtf_process", ingest.UDTF_PROCESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(ingest, name)(spark, folder)
    assert_same(df, duck(folder), sql)


def test_line_rules(spark):
    lines = [
        (1, "sensor1,1780000000,12.5"),
        (2, "  sensor2 1780000001 3\t"),
        (3, "sensor3,1780000002,NaN,unit=C"),
        (4, "sensor4,178000000x,1.0"),
        (5, ""),
        (6, "sensor,ts,value"),
        (7, "sensor5,,"),
        (8, "Sensor6,1780000003123,-0.5,,"),
        (9, "sensor7,+17,.5"),
        (10, "sensor8, 17,5"),
        (11, ",17,5"),
        (12, "sensor9,17,1e3"),
    ]
    df = spark.createDataFrame(lines, "seq long, line string")
    got = {r.seq: (r.id, r.ts, r.value) for r in ingest.parsed_lines(df).filter("valid").collect()}
    assert set(got) == {1, 2, 3, 8, 9}
    assert got[2] == ("sensor2", 1780000001, 3.0)
    assert got[8] == ("Sensor6", 1780000003123, -0.5)
    assert got[9] == ("sensor7", 17, 0.5)
