"""Results do not depend on how the work is partitioned."""

import pytest

from courtside.plans import ratings, rosters


def rows(df):
    out = [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("job", [rosters.national_rosters, rosters.rank_squad_candidates,
                                 ratings.calibration_fits])
def test_same_result_under_other_partition_counts(spark, data_dir, job):
    root = f"{data_dir}/sf0.01"
    base = rows(job(spark, root))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert rows(job(spark, root)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
