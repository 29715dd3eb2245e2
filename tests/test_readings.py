from fixtures import PH, make_tables, t
from siltwave.operators.readings import project_readings


def test_readings_are_not_sorted_to_find_their_messages(spark, capsys):
    tables = make_tables(spark, [(20, "Bed")], [(1, PH)], [(1, 20, t(1, 0))], [(1, 1, 9.0), (2, 1, 4.0)])
    joined = project_readings(tables)
    joined.explain()
    assert "ShuffledHashJoin [dataid" in capsys.readouterr().out
    assert [r.value for r in joined.collect()] == [9.0]
