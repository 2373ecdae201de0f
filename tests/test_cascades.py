from pyspark.sql import functions as F

from stormlens.plans.inputs import prepared


def test_repost_latency_against_plain_python(spark, sf_mid):
    from stormlens.functions.timestamps import parse_created_at
    from stormlens.operators.users import repost_latency

    p = prepared(spark, sf_mid)
    rows = (p.where(F.col("retweeted_status.id").isNotNull() & F.col("ts").isNotNull())
            .select(F.col("retweeted_status.id").alias("root"),
                    (F.unix_seconds("ts") - F.unix_seconds(parse_created_at(F.col("retweeted_status.created_at"))))
                    .alias("d"))
            .where(F.col("d").isNotNull()).collect())
    delays = {}
    for r in rows:
        delays.setdefault(r.root, []).append(r.d)
    got = {r.root_id: r for r in repost_latency(p).collect()}
    assert set(got) == set(delays)
    for root, ds in delays.items():
        ds.sort()
        g = got[root]
        assert (g.reposts, g.first_delay_seconds, g.last_delay_seconds) == (len(ds), ds[0], ds[-1])
        rank = ds.index(g.median_delay_seconds) + 1
        assert abs(rank - 0.5 * len(ds)) <= max(1, 0.01 * len(ds)) or ds[int(0.5 * len(ds))] == g.median_delay_seconds
