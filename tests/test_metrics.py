import pytest

from stormlens.operators.labels import class_weights

PAIRS = [(0, 0.0)] * 3 + [(0, 3.0)] + [(1, 1.0)] * 2 + [(1, 0.0)] + [(3, 3.0)] * 3


def _pred(spark):
    return spark.createDataFrame([("r", l, p) for l, p in PAIRS], "run_id string, label int, prediction double")


def test_class_weights_example(spark):
    labels = [0] * 4 + [1] + [3] * 11
    df = spark.createDataFrame([(l,) for l in labels], "label int")
    got = {r.label: r.weight for r in class_weights(df).collect()}
    assert set(got) == {0, 1, 3}
    assert got[0] == pytest.approx(1.0)
    assert got[1] == pytest.approx(2.0)
    assert got[3] == pytest.approx(0.603023, abs=1e-6)
