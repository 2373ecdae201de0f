import math

from pyspark.sql import functions as F

from stormlens.operators.labels import stratified_label_sample, with_labels
from stormlens.plans.inputs import prepared


def test_sample_is_reproducible_and_within_binomial_bounds(spark, sf_mid):
    labelled = with_labels(prepared(spark, sf_mid))
    a = stratified_label_sample(labelled, 0.2, seed=3).collect()
    b = stratified_label_sample(labelled, 0.2, seed=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len({r.id for r in a}) == len(a)
    latest = (labelled.groupBy("id").agg(F.max_by(F.struct("label", "text_full"), "received_at").alias("r"))
              .select("id", "r.label", "r.text_full"))
    truth = {r.id: (r.label, r.text_full) for r in latest.collect()}
    for r in a:
        assert truth[r.id] == (r.label, r.text_full)
    per_label = {}
    for lab, _ in truth.values():
        per_label[lab] = per_label.get(lab, 0) + 1
    kept = {}
    for r in a:
        kept[r.label] = kept.get(r.label, 0) + 1
    for lab, n in per_label.items():
        sd = math.sqrt(n * 0.2 * 0.8)
        assert abs(kept.get(lab, 0) - n * 0.2) <= 4 * sd
    other = {r.id for r in stratified_label_sample(labelled, 0.2, seed=4).collect()}
    assert other != {r.id for r in a}
